"""Helpers for reading feeds and processing their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from intakeboard.sources.folders import interim_scope, materialize
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import BIGINT, SCHEMAS, columns
from intakeboard.sources.tables import StoredTable

BatchFunction = Callable[[DataFrame, int], object]

MAX_BATCH_BYTES = 64 * 2**30


def read_feed(spark: SparkSession, feeds: str, table: str) -> DataFrame:
    """Read a table's feed as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # By default, Spark skips files that are more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{feeds}/{table}")


def read_feeds(spark: SparkSession, feeds: str, first: str, second: str) -> DataFrame:
    """Union two feeds into one stream so that they share a checkpoint. Use `select_feed_rows` to split them again."""
    left, right = (
        read_feed(spark, feeds, table).withColumn("feed", lit(table))
        for table in (first, second)
    )
    return left.unionByName(right, allowMissingColumns=True)


def select_feed_rows(batch_df: DataFrame, table: str) -> DataFrame:
    column_names = [
        name for name in SCHEMAS[table].fieldNames() if name in batch_df.columns
    ]
    return batch_df.filter(col("feed") == table).select(column_names)


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: BatchFunction
) -> None:
    """Run `process_batch` on all available data, resuming from the checkpoint under `folder`.

    After a failure, the last batch is replayed with the same batch ID. Stored tables skip batch IDs that are already
    committed, so processing is exactly-once as long as `process_batch` passes the ID to every write. A batch's
    intermediate results are removed when it ends.
    """
    writer = stream.writeStream.foreachBatch(interim_scope()(process_batch)).trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", f"{folder}/progress").start().awaitTermination()


def deduplicate_across_batches(
    rows: DataFrame, key: str, folder: str, batch_id: int, ids: IdSet | None = None
) -> DataFrame:
    """Return one row for each `key` value not seen in an earlier batch. Seen IDs are stored in a table under `folder`.

    Pass the rows' `ids`, if already available, to avoid an extra scan.
    """
    seen_ids_table = _get_seen_ids_table(rows.sparkSession, key, folder)
    new_rows = rows.dropna(subset=key)
    if seen_ids_table.exists():
        new_rows = IdSet(
            seen_ids_table.read_before(batch_id, ids or IdSet(rows, key)), key
        ).drop(new_rows)
    seen_ids_table.append(new_rows.select(key), batch_id)
    return new_rows.dropDuplicates([key])


def filter_unseen_references(
    rows: DataFrame, key: str, folder: str, ids: IdSet | None
) -> DataFrame:
    """Return the rows that reference an ID not yet seen by `deduplicate_across_batches`.

    If the rows' `ids` are provided, all other seen IDs are filtered out before the shuffle.
    """
    seen_ids_table = _get_seen_ids_table(rows.sparkSession, key, folder)
    return IdSet(seen_ids_table.read(ids), key).drop(rows)


def add_to_totals(
    totals_table: StoredTable,
    deltas: DataFrame,
    batch_id: int,
    size: str,
    maxima: Sequence[str] = (),
) -> None:
    """Add the non-key columns of `deltas` to the stored totals, and delete rows whose `size` column falls to 0.

    Columns listed in `maxima` are aggregated with max instead of sum.
    """
    metrics = [name for name in deltas.columns if name not in totals_table.key]
    agg_exprs = [
        (F.max if name in maxima else F.sum)(name).alias(name) for name in metrics
    ]
    updated_totals = materialize(deltas.groupBy(totals_table.key).agg(*agg_exprs))
    if totals_table.exists():
        existing_totals = totals_table.read().join(
            updated_totals, totals_table.key, "left_semi"
        )
        updated_totals = (
            updated_totals.unionByName(existing_totals)
            .groupBy(totals_table.key)
            .agg(*agg_exprs)
        )
    totals_table.upsert(
        updated_totals.filter(col(size) > 0),
        batch_id,
        drop=updated_totals.filter(col(size) == 0),
    )


def _get_seen_ids_table(spark: SparkSession, key: str, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/seen", schema=columns(**{key: BIGINT}))
