"""Test that the report's physical plans scale to large tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from intakeboard.jobs.quality import source_validation
from intakeboard.plans import figures, report, steps
from tests.comparing import options, get_physical_plan


@pytest.fixture
def plan_lines(spark, messy, monkeypatch):
    """Provide a function that returns the physical plan lines of a query's Parquet writes and its result.

    Auto-broadcast is disabled to simulate large tables.
    """
    lines = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        lines.extend(get_physical_plan(writer._df).splitlines())
        original_write(writer, *args, **kwargs)

    def run(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with options(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            result_plan = get_physical_plan(query(spark, messy))
        return lines + result_plan.splitlines()

    return run


def find_scan_lines(lines, table):
    return [index for index, line in enumerate(lines) if f"/{table}.parquet" in line]


def first_join_above(lines, index):
    depth = len(lines[index]) - len(lines[index].lstrip(" :+-"))
    for line in reversed(lines[:index]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            if "Join" in line or "Aggregate" in line:
                return line


def test_scorecard_semi_joins_submissions_and_forms_before_other_joins_or_aggregations(
    plan_lines,
):
    lines = plan_lines(report.cohort_scorecard)
    assert len(find_scan_lines(lines, "application")) == 2
    for table in ("application_step_submission", "application_form_submission"):
        (scan,) = find_scan_lines(lines, table)
        assert "LeftSemi" in first_join_above(
            lines, scan
        ) and "application_id" in first_join_above(lines, scan)


@pytest.mark.parametrize(
    ("query", "table", "count"),
    [
        (source_validation, "application_step_submission", 1),
        (source_validation, "application", 2),
        (report.cohort_funnel_counts, "application", 2),
        (report.report_restatement, "application", 2),
        (steps.ordered_step_funnel, "application_step_submission", 2),
    ],
)
def test_number_of_scans(plan_lines, query, table, count):
    assert len(find_scan_lines(plan_lines(query), table)) == count


def test_cutoff_filter_is_pushed_down_and_unused_tables_are_not_read(spark, snapshot):
    with options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(figures.started(spark, snapshot))
    assert "LessThan(created_at,2024-01-31T01:00)" in plan
    assert "application_step" not in plan and "payment_type" not in plan


def test_spark_job_count_does_not_grow_with_cohort_count(spark, snapshots):
    def count_cohorts_and_jobs(scale):
        spark.sparkContext.setJobGroup(scale, "scorecard")
        cohort_count = len(report.cohort_scorecard(spark, snapshots / scale).collect())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return cohort_count, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(scale)
        )

    (small_cohort_count, small_job_count), (large_cohort_count, large_job_count) = (
        count_cohorts_and_jobs("sf0.001"),
        count_cohorts_and_jobs("sf0.1"),
    )
    assert large_cohort_count > 20 * small_cohort_count
    assert large_job_count < 1.25 * small_job_count
