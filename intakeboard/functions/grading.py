"""Rates and RAG (red/amber/green) statuses. A status is null when its underlying metric is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, try_divide, when

from intakeboard.settings import Bands

RED, YELLOW, GREEN = "red", "yellow", "green"


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half to even at one decimal place, or null if `denominator` is 0.

    Rounding the ratio in tenths of a percent keeps every tie exactly representable, which
    `numerator / denominator * 100` does not.
    """
    return rint(try_divide(col(numerator) * 1000.0, denominator)) / 10


def red_below(bands: Bands) -> Column:
    """Return the number of completed applicants below which the target status is red."""
    return rint(col("target_count") / bands.target_red_divisor).cast("int")


def target_light(bands: Bands) -> Column:
    completed = col("completed")
    return _rag_status(
        red=completed < red_below(bands), green=completed >= col("target_count")
    )


def capacity_light(bands: Bands) -> Column:
    fill_pct = col("fill_pct")
    return _rag_status(
        red=fill_pct < bands.fill_red_below, green=fill_pct >= bands.fill_green_from
    )


def conversion_light(bands: Bands) -> Column:
    conversion_pct = col("conversion_pct")
    return _rag_status(
        red=conversion_pct < bands.conversion_red_below,
        green=conversion_pct > bands.conversion_green_above,
    )


def _rag_status(red: Column, green: Column) -> Column:
    return when(red, RED).when(green, GREEN).when(~green, YELLOW)
