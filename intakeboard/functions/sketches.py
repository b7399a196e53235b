"""HyperLogLog sketches for approximate distinct user counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def user_sketch(user_id: Column | str = "user_id") -> Column:
    """Aggregate the distinct non-null ids into an HLL sketch. Sketches can be merged without double counting."""
    return hll_sketch_agg(user_id, HLL_LG_CONFIG_K)
