"""Tests for stored tables and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from intakeboard.sources import tables
from intakeboard.sources.folders import (
    interim_scope,
    materialize,
    release_materialized,
    create_scratch_folder,
)
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.tables import DailyTable, StoredTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)"
    )


def content(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_replaces_rows_by_key_and_deletes_dropped_keys(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "a"), (1, "b"), (2, "a"), (3, "a")))
    written_df = table.upsert(pairs((1, "c"), (4, "a")), drop=pairs((1, ""), (2, "")))
    table.upsert(pairs((4, "b"), (4, "c")))
    assert content(written_df) == [(1, "c"), (4, "a")]
    assert content(StoredTable(spark, str(tmp_path), ["key"]).read()) == [
        (1, "c"),
        (3, "a"),
        (4, "b"),
        (4, "c"),
    ]
    assert content(
        table.read(among=IdSet(pairs((1, ""), (2, ""), (3, "")), "key"))
    ) == [(1, "c"), (3, "a")]
    with pytest.raises(ValueError, match="opened with its key"):
        StoredTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    ("key", "write"), [([], StoredTable.append), (["key"], StoredTable.upsert)]
)
def test_replayed_batch_returns_originally_written_rows(
    spark, tmp_path, pairs, key, write
):
    table = StoredTable(spark, str(tmp_path), key)
    for batch_id in (0, 1):
        write(table, pairs((batch_id, "first")), batch_id)
        assert content(write(table, pairs((batch_id, "again")), batch_id)) == [
            (batch_id, "first")
        ]
    assert content(table.read()) == [(0, "first"), (1, "first")]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=10).select(
                (1 / (col("id") - 99)).cast("long").alias("id")
            )
        )
    assert content(table.read()) == [(0,), (1,)]
    assert table.superseded() == []
    table.replace(table.read().filter("id = 1"))
    assert content(table.read()) == [(1,)]
    assert len(table.superseded()) == 2


def test_upserts_are_compacted_without_deleting_superseded_files(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    for batch_id in range(3):
        table.upsert(pairs((batch_id, "own"), (9, str(batch_id))), batch_id)
    assert content(spark.read.parquet(*table.current_paths())) == [
        (0, "own"),
        (1, "own"),
        (2, "own"),
        (9, "2"),
    ]
    assert len(table.superseded()) == 2
    assert len(list(tmp_path.iterdir())) == 4


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert (
        StoredTable(spark, str(tmp_path), schema=spark.range(1).schema).read().collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_overwrites_single_date_partition_even_with_empty_input(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path))
    days = [date(2024, 1, 30), date(2024, 1, 31)]
    df = spark.range(1).select(explode(lit(days)).alias("report_date"), "id")
    for day in days:
        table.replace(day, df)
    table.replace(days[0], df.filter("id > 0"))
    assert table.dates() == days
    assert content(table.read()) == [(days[1], 0)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_only_interim_results_are_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source = spark.read.parquet(f"{tmp_path}/given")
    retained = materialize(source)
    released = materialize(source)
    with interim_scope():
        scoped = materialize(source)
    release_materialized(source, released, retained.filter("id > 0"))
    exists = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (source, retained, released, scoped)
    ]
    assert exists == [True, True, False, False]


def test_multipart_write_commits_only_after_last_part(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1), spark.range(1, 2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(5),
            spark.range(1).select((1 / col("id")).cast("long").alias("id")),
        )
    assert content(table.read()) == [(0,), (1,)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "interim"
        )
