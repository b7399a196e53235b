"""Helpers for reading documents and processing them in Python in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intakeboard.llm.arrays import lengths_to_offsets, is_run_start
from intakeboard.session import distribute_library
from intakeboard.sources.folders import materialize

MAX_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ColumnBatch = dict[str, np.ndarray | pa.Array | list] | pa.Table


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the `source` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "". Rows with a null ID can't be referenced, so drop them."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )
    return texts.where(col("doc_id").isNotNull())


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but delete the shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `MAX_BATCH_BYTES` for the rest of the session.

    Each batch passes through several off-heap buffers whose memory is rarely returned to the OS, so large batches
    drive up memory usage in an executor that runs several operators in sequence.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def iter_batch_slices(texts: pa.Array, size: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each covering at most `size` bytes plus its last text.

    Python workers are reused across tasks, and Arrow and NumPy would each retain their peak memory allocation. To
    avoid this, both share the system allocator, and unused memory is released before and after each batch.
    """
    pa.set_memory_pool(pool := pa.system_memory_pool())
    pool.release_unused()
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // size)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    pool.release_unused()


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    size: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Map each batch of about `size` bytes of `text` to zero or more rows matching `schema`."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], size):
                yield from _to_arrow_table(
                    function(batch[batch_slice]), arrow_schema
                ).to_batches()

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Map each group to zero or more rows matching `schema`. The caller must ensure that group sizes are bounded."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return _to_arrow_table(
            function(pa.concat_batches(group.to_batches())), arrow_schema
        )

    return rows.groupBy(*keys).applyInArrow(run, schema)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `function` to `text` as a scalar Arrow UDF in size-bounded batches. Nulls are passed as empty strings."""
    distribute_library(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return arrow_udf(run, return_type)(coalesce(text, lit("")))


def _to_arrow_table(columns: ColumnBatch, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
