"""Window functions for skewed groups that may be too large for one task.

A standard window sends an entire group to one task. `with_window_measures` range-partitions each large group into
slices, evaluates the window within each slice, and then adjusts the results using one summary row per slice. Slice
boundaries are chosen by sampling, but the result is exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from intakeboard.sources.folders import materialize

MIN_SLICE_ROWS = 2000
MAX_SLICES = 16384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 8
_CUTS = "_cuts"
_SLICE = "_slice"
_ACROSS = "_across"


class WindowMeasure(NamedTuple):
    """A window function decomposed into four parts so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the window function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates one slice, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's adjustment from the summaries of its group's slices."""
    merge: Callable[[Column, Column], Column]
    """Combines `within` and `across` into the final value. `across` is null if the group was not sliced."""


def row_number() -> WindowMeasure:
    return WindowMeasure(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        _sum_preceding,
        _add_offset,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda _: F.sum(value),
        _sum_preceding,
        _add_offset,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return WindowMeasure(
        lambda window: _sum_over_partition(value, window),
        lambda _: F.sum(value),
        _sum_over_partition,
        lambda within, across: coalesce(across, within),
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        lambda window: _last_preceding(value, window),
        lambda place: max_by(value, when(value.isNotNull(), place)),
        _last_preceding,
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct, which is null for the last row of a group."""
    row = struct(*columns)
    return WindowMeasure(
        lambda window: lead(row).over(window),
        lambda place: min_by(row, place),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioning by `keys` and sorting by `order_by` in ascending order.

    Keys should not be null, and the ordering must have no ties within a group. Detecting large groups eagerly counts
    and samples `rows`. If `rows` is expensive to compute, materialize it first, or pass as `sample_from` a cheaper
    DataFrame with the same key and sort columns and a similar distribution.
    """
    bounds, max_bounds = _compute_slice_bounds(
        rows if sample_from is None else sample_from, keys, order_by
    )
    if bounds is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    sort_key = struct(*order_by)
    sliced = _assign_slices(
        rows.join(broadcast(bounds), list(keys), "left"), sort_key, max_bounds
    )
    summaries = (
        sliced.filter(col(_CUTS).isNotNull())
        .groupBy(*keys, _SLICE)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    adjustment_columns = [
        measure.across(col(name), summary_window).alias(name)
        for name, measure in measures.items()
    ]
    adjustments = summaries.select(
        *keys, _SLICE, struct(*adjustment_columns).alias(_ACROSS)
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    partial_results = sliced.drop(_CUTS).withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    merged_columns = [
        measure.merge(col(name), col(_ACROSS)[name]).alias(name)
        for name, measure in measures.items()
    ]
    # Both broadcast tables have at most two rows per boundary, and MAX_SLICES limits the number of boundaries.
    return partial_results.join(broadcast(adjustments), [*keys, _SLICE], "left").select(
        *rows.columns, *merged_columns
    )


def top_n_per_group(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the first `count` rows of each group, with their row number in the column named by `rank`.

    Spark applies the limit in each task before the shuffle, so large groups do not need slicing.
    """
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= count).withColumn(rank, col(rank).cast("bigint"))


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Return the `count`, `mean` and linearly interpolated quantiles of a non-null column for each group.

    The built-in `percentile` would collect all of a group's values in a single task.
    """
    value_counts = materialize(
        rows.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    )
    ranked = with_window_measures(
        value_counts,
        keys,
        [value],
        through=running_sum("copies"),
        total=group_sum("copies"),
    )
    first_rank = col("through") - col("copies")

    def interpolate_quantile(fraction: float) -> Column:
        rank = fraction * (col("total") - 1)
        lower = F.max(when(first_rank <= floor(rank), col(value)))
        upper = F.max(when(first_rank <= ceil(rank), col(value)))
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("count"),
        (F.sum(col(value) * col("copies")) / F.sum("copies")).alias("mean"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def _compute_slice_bounds(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each group larger than one slice, and an upper limit on their number.

    Returns `(None, 0)` if no group needs slicing.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    row_count = rows.count()
    num_slices = min(
        num_partitions * SLICES_PER_PARTITION, row_count // MIN_SLICE_ROWS, MAX_SLICES
    )
    if num_slices < 2:
        return None, 0
    max_bounds = 4 * num_slices
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
    sample = (
        rows.select(*keys, *order_by)
        .sample(fraction, seed=0)
        .limit(max_bounds * SAMPLES_PER_SLICE)
    )
    sort_keys = sort_array(collect_list(struct(*order_by)))
    boundary_keys = F.filter(
        sort_keys, lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0)
    )
    bounds = materialize(
        sample.groupBy(*keys).agg(boundary_keys.alias(_CUTS)).filter(size(_CUTS) > 0)
    )
    return (None, 0) if bounds.isEmpty() else (bounds, max_bounds)


def _assign_slices(rows: DataFrame, place: Column, max_bounds: int) -> DataFrame:
    """Assign each row a slice index by binary searching its group's boundaries for the sort key `place`."""
    rows = rows.withColumn(_SLICE, lit(0))
    slice_index = col(_SLICE)
    for power in reversed(range(max_bounds.bit_length())):
        step = 2**power
        is_at_or_after_bound = get(_CUTS, slice_index + (step - 1)) <= place
        rows = rows.withColumn(
            _SLICE, slice_index + when(is_at_or_after_bound, step).otherwise(0)
        )
    return rows


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_over_partition(value: Column | str, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _last_preceding(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_offset(within: Column, across: Column) -> Column:
    return within + coalesce(across, lit(0))
