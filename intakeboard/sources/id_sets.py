"""Large id sets stored as bitmaps, with one bit mask per block of 64 consecutive ids.

Database ids are nearly sequential, so there are far fewer masks than ids. Sparse ids need one mask each, but
membership tests are still exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, col, expr, isnotnull, shiftright

from intakeboard.sources.folders import materialize_unless_small


def block_index(key: str) -> Column:
    """Return the index of the 64-id block that contains the id."""
    return shiftright(key, 6)


def bit_mask(key: str) -> Column:
    """Return a mask with only the id's bit set within its block."""
    return expr(f"shiftleft(1L, int({key} & 63))")


class IdSet:
    """A bitmap of the integer `key` values in `members_df`, used to filter other DataFrames on the same column.

    The masks are often small enough to broadcast when the raw ids are not. If they are still too large, the joins
    shuffle, and skewed keys are split as in `operators.joins.lookup_join`.
    """

    def __init__(self, members_df: DataFrame, key: str):
        blocks = members_df.groupBy(block_index(key).alias("_block"))
        self._masks = materialize_unless_small(
            blocks.agg(bit_or(bit_mask(key)).alias("_mask"))
        )
        self._key = key

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._join(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._join(df, "left_anti")

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id is in the set."""
        return (
            self._join(df, "left")
            .withColumn(flag_column, isnotnull("_mask"))
            .drop("_block", "_mask")
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        same_block = bitwise_not(block_index(self._key)) == bitwise_not("_block")
        return df.join(
            self._masks,
            same_block & (col("_mask").bitwiseAND(bit_mask(self._key)) != 0),
            how,
        )
