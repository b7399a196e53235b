"""Tests for the corpus query CLI."""

from __future__ import annotations

from intakeboard.llm import queries
from intakeboard.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, snapshot, tmp_path):
    main(["secret_findings", snapshot, f"{tmp_path}/found"])
    output_df = spark.read.parquet(f"{tmp_path}/found")
    assert sorted(output_df.collect()) == sorted(
        queries.secret_findings(spark, snapshot).collect()
    )
