"""Admissions funnel reporting and analytics on Apache Spark."""

from intakeboard.functions.families import STANDARD_FAMILIES, Family
from intakeboard.settings import Bands, Settings, StallRule
from intakeboard.sources.admissions import Admissions

__all__ = [
    "STANDARD_FAMILIES",
    "Admissions",
    "Bands",
    "Family",
    "Settings",
    "StallRule",
]
