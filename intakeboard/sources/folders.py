"""Hadoop file system utilities and scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It is deleted when the application exits."""
    folder = f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def move_folder(spark: SparkSession, folder: str, target_parent: str) -> None:
    """Move `folder` into `target_parent`, keeping its name."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    _, target = _resolve_hadoop_path(spark, f"{target_parent}/{path.getName()}")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(path, target)
    ):
        raise OSError(f"Cannot move {folder} into {target_parent}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    Use this when a result is reused by several branches or in a loop. Unlike a cache, the data survives executor
    loss, and its accurate size statistics let Spark choose downstream join strategies.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "interim")
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_folder_by_df[materialized_df] = folder
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch folders backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        if folder := _scratch_folder_by_df.pop(df, None):
            file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
            file_system.delete(path, True)


@contextmanager
def interim_scope() -> Iterator[None]:
    """On exit, release all DataFrames that the current thread materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _materialized_in_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        release_materialized(*materialized_dfs)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Return `df` unchanged if it fits the broadcast threshold, otherwise materialize it to get accurate size stats.

    Adaptive query execution also detects a small join side, but only after it has shuffled the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of `rows` is within spark.sql.autoBroadcastJoinThreshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_OPTION} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="intakeboard-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
