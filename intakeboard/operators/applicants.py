"""Exclude staff, incomplete accounts and unknown users from the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from intakeboard.functions.families import NO_FAMILY
from intakeboard.functions.rules import all_not_null
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.admissions import Admissions


def counted_applications(data: Admissions) -> DataFrame:
    """Return applications, excluding those from staff, incomplete accounts and unknown users."""
    return data.applicants.keep(data.applications)


def cohort_applications(data: Admissions) -> DataFrame:
    """Return non-staff applications with a non-null product_id, whether or not it is in the catalogue."""
    return counted_applications(data).filter(all_not_null("product_id"))


def product_families(data: Admissions, *columns: str) -> DataFrame:
    """Return each product's id, the family_code derived from its name (default 'none'), and any extra `columns`."""
    family_code = coalesce(data.families.code("product_name"), lit(NO_FAMILY))
    return data.products.select(
        "product_id", family_code.alias("family_code"), *columns
    )


def family_applications(data: Admissions) -> DataFrame:
    """Return non-staff applications with their product's family_code, which is 'none' for unknown products."""
    with_family = lookup_join(
        counted_applications(data), product_families(data), "product_id", "left"
    )
    return with_family.fillna({"family_code": NO_FAMILY})
