"""Skew-tolerant joins and counts for tables dominated by a single cohort, user, step or application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, bool_or, col, count_if
from pyspark.sql.types import StringType

_JOIN_KEY = "_join_key"


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join `rows`, whose keys may be skewed, to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partitions of `rows` across tasks, but only if both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. Aggregating on the key before or after the join prevents this. The join
    therefore uses a one-to-one encoding of the key, so Spark cannot share its partitioning with adjacent operators.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    is_string_key = isinstance(lookup_table.schema[key].dataType, StringType)
    encoded_key = col(key).cast("binary") if is_string_key else bitwise_not(key)
    keyed_table = lookup_table.withColumn(_JOIN_KEY, encoded_key).drop(key)
    return (
        rows.withColumn(_JOIN_KEY, encoded_key)
        .join(keyed_table, [_JOIN_KEY, *other_keys], how)
        .drop(_JOIN_KEY)
    )


def count_distinct_users(
    rows: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the exact number of distinct users per group that have a row matching each condition.

    Pre-aggregating by user spreads a large group across all tasks. It also needs only one pass, whereas multiple
    `count_distinct` calls would duplicate every row once per count.
    """
    flags = [bool_or(condition).alias(name) for name, condition in conditions.items()]
    per_user = rows.groupBy(*keys, "user_id").agg(*flags)
    return per_user.groupBy(*keys).agg(
        *(count_if(name).alias(name) for name in conditions)
    )
