"""Pipeline that turns raw documents into packed training sequences.

Run it with `spark-submit corpus_pipeline.py SOURCE DESTINATION`, where SOURCE contains `documents.parquet` and
`benchmark.parquet`. Each stage reads the full output of the previous stage, and all but the last preserve the input
columns. Empty input produces empty output. Stages can be called independently, so each one limits the session's Arrow
batch size.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from intakeboard.llm.corpus import read_table, limit_arrow_batch_size
from intakeboard.llm.decontamination import drop_contaminated
from intakeboard.llm.languages import filter_known_languages, train_language_model
from intakeboard.llm.near_duplicates import drop_near_duplicates
from intakeboard.llm.packing import split_into_pieces, pack_pieces
from intakeboard.llm.secret_scan import redact_secrets
from intakeboard.session import get_or_create_session
from intakeboard.sources.folders import interim_scope, glob_paths, create_scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep those confidently matched to a known language.

    Rows whose text is null or has no letters are dropped. A null `lang` only excludes a row from training, and
    duplicate rows are preserved. If there are no labelled rows to train on, every text containing a letter is kept.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(docs)
    return (
        filter_known_languages(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest id from each cluster.

    Texts with no words are kept. Rows with a null id are dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id. Null texts and duplicate rows are preserved."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, preserving all rows including duplicates. Rows with null text or no secrets are unchanged."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece with its token ids, sequence id and offset.

    `packing.assemble_sequences` builds the sequences from this output. A null or empty text yields only the
    end-of-document token. Rows with a null id are dropped, and duplicate rows are packed once per occurrence.
    """
    limit_arrow_batch_size(spark)
    pieces = split_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes to a new folder under `destination/<stage>`; `destination` defaults to a scratch folder. Rerunning
    with the same destination resumes after the last completed stage, so use a new destination when the input changes.
    A stage's intermediate results are deleted as soon as its output is written.
    """
    destination = destination or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        success_marker_glob = f"{destination}/{stage_name}/attempt-*/_SUCCESS"
        if not glob_paths(spark, success_marker_glob):
            attempt = len(glob_paths(spark, f"{destination}/{stage_name}/attempt-*"))
            with interim_scope():
                stage_fn(spark, docs, sf_dir).write.parquet(
                    f"{destination}/{stage_name}/attempt-{attempt}"
                )
        docs = spark.read.parquet(
            glob_paths(spark, success_marker_glob)[0].removesuffix("/_SUCCESS")
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="folder for the result of every stage")
    options = parser.parse_args()
    print(
        f"{run(get_or_create_session(), options.source, options.destination).count()} pieces packed"
    )
