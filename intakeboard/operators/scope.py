"""Pre-filter source tables so that irrelevant rows are dropped before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from intakeboard.sources.admissions import Admissions
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet


def filter_by_cohorts(data: Admissions, cohorts: DataFrame) -> Admissions:
    """Filter applications to the given cohorts."""
    return data.using(application=IdSet(cohorts, "product_id").keep(data.applications))


def filter_by_applications(data: Admissions, applications: DataFrame) -> Admissions:
    """Filter step submissions and forms to the given applications."""
    application_ids = IdSet(applications, "application_id")
    return data.using(
        application_step_submission=application_ids.keep(data.submissions),
        application_form_submission=application_ids.keep(data.forms),
    )


def filter_by_cohorts_and_applications(
    data: Admissions, cohorts: DataFrame, condition: Column
) -> Admissions:
    """Keep only the given cohorts' applications that match `condition`, along with their step submissions and forms."""
    applications = materialize(
        filter_by_cohorts(data, cohorts).applications.filter(condition)
    )
    return filter_by_applications(data.using(application=applications), applications)
