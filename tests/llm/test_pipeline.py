"""End-to-end tests for the corpus pipeline with injected bad records. All texts and the credential are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from intakeboard.session import run_concurrently
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, 900)
CLEAN_DOCS = {doc_id: generate_text(200, doc_id) for doc_id in range(10)}
BAD_DOCS = {
    20: "1234 5678 !!!",
    21: None,
    30: CLEAN_DOCS[1],
    31: replace_random_words(CLEAN_DOCS[2], 2, 1),
    40: f"{generate_text(100, 40)} {BENCHMARK_ITEM}",
    50: f"{generate_text(100, 50)} password = hunter2hunter2hunter2",
}


def write_source(spark, source_dir, rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_applies_every_stage_and_resumes_after_failure(
    spark, tmp_path, library_ids, monkeypatch
):
    source = write_source(
        spark, tmp_path, [(*row, "north") for row in (CLEAN_DOCS | BAD_DOCS).items()]
    )
    stages = corpus_pipeline.STAGES
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stage_names[2], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(stage_names[0], failing_stage), (stage_names[1], failing_stage), *stages[2:]],
    )
    pieces = corpus_pipeline.run(spark, source, f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}/*") for name in stage_names[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{source}/documents.parquet").dtypes
        for df in stage_dfs
    )
    remaining_ids = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    assert remaining_ids == [
        {*CLEAN_DOCS, *bad_ids} for bad_ids in ([30, 31, 40, 50], [40, 50], [50], [50])
    ]
    expected_texts = CLEAN_DOCS | {
        50: f"{generate_text(100, 50)} password = [REDACTED]"
    }
    assert {(row.doc_id, row.text, row.n_chars) for row in stage_dfs[-1].collect()} == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    token_ids = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert token_ids == {
        doc_id: [*library_ids(text), 2] for doc_id, text in expected_texts.items()
    }


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    source = write_source(spark, tmp_path, make_edge_case_rows())
    docs_df = spark.read.parquet(f"{source}/documents.parquet")

    def collect_output_ids(stage):
        return [
            row.doc_id
            for row in stage[1](spark, docs_df, source).collect()
            if row.start in (0, "extra")
        ]

    language_filtered, deduplicated, decontaminated, masked, packed = run_concurrently(
        spark, collect_output_ids, corpus_pipeline.STAGES
    )
    all_ids = {doc_id for doc_id, _ in make_edge_case_rows(0)}
    assert all_ids - {*language_filtered} == {0, 1, 2, 5}
    assert all_ids - {*deduplicated} == {None, 4, 2**63 - 1}
    assert (
        all_ids - {*decontaminated} == all_ids - {*packed} == {None}
        and {*masked} == all_ids
    )
    assert [
        ids.count(70)
        for ids in (language_filtered, deduplicated, decontaminated, masked, packed)
    ] == [2, 1, 2, 2, 2]


def test_handles_empty_table_and_cleans_up_intermediate_results(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("interim-*"))
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
    assert set(checkpoint_dir.glob("interim-*")) == paths_before
