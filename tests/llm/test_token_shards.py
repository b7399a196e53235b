"""Tests that token shards round-trip the reference tokenizer's IDs through the Spark and PyArrow ORC readers."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from intakeboard.llm import queries
from intakeboard.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from tests.comparing import options, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

MULTI_SHARD_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_rows(rows, library_ids):
    encoded = sorted(
        (doc_id, [*library_ids(text), 2]) for doc_id, text in drop_null_ids(rows)
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(encoded, offsets, strict=False)
    ]


def test_snapshot_tokens_match_reference_tokenizer(spark, snapshot, library_ids):
    with options(spark, MULTI_SHARD_CONF):
        result = sorted(map(tuple, queries.stored_tokens(spark, snapshot).collect()))
    expected = expected_rows(read_stored_rows(snapshot), library_ids)
    assert result == [
        (*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected
    ]


def test_edge_case_rows_are_written_in_doc_id_order(spark, tmp_path, library_ids):
    rows = make_edge_case_rows()
    with options(spark, MULTI_SHARD_CONF):
        write_token_shards(create_documents_df(spark, rows), str(tmp_path))
    expected = expected_rows(rows, library_ids)
    assert (
        sorted(map(tuple, read_token_shards(spark, str(tmp_path)).collect()))
        == expected
    )
    orc_rows = [
        row
        for file in sorted(tmp_path.glob("tokens/*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in orc_rows] == [
        (row[0], row[-1]) for row in expected
    ]
    assert read_manifest(spark, str(tmp_path)).count() > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(create_documents_df(spark, rows), str(tmp_path))


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(spark, tmp_path):
    rows = [(2 * i, generate_text(40, i)) for i in range(20_000)]
    with options(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_shards(
            create_documents_df(spark, rows), str(tmp_path), stripe_bytes=1 << 20
        )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000
    with options(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert (
            spark.read.orc(str(file))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID is absent but within a row group's min/max statistics, so only the Bloom filter can rule it out.
    assert (count_scanned_rows(5000), count_scanned_rows(5001)) == (1000, 0)
    assert "EqualTo(doc_id,5000)" in get_physical_plan(
        read_token_shards(spark, str(tmp_path)).filter("doc_id = 5000")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_shards(create_documents_df(spark, []), str(tmp_path))
    assert read_token_shards(spark, str(tmp_path)).collect() == []
