"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from intakeboard.jobs.summaries import approx_monthly_reach
from intakeboard.plans import estimates
from tests.comparing import SQL, connect_duckdb, options


@pytest.fixture(params=["large", "messy", "empty"])
def source(request, snapshots):
    """Return a source path. The largest snapshot exceeds the sizes at which the sketches are exact."""
    return (
        str(snapshots / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def index_by_key(rows, num_key_columns=1):
    return {row[:num_key_columns]: row[num_key_columns:] for row in map(tuple, rows)}


def assert_close_counts(estimated, exact):
    """Assert that the first count for each key matches exactly and the rest are within 3%."""
    assert estimated.keys() == exact.keys()
    for key, (first_count, *other_counts) in exact.items():
        assert estimated[key] == (
            first_count,
            *(pytest.approx(count, rel=0.03) for count in other_counts),
        )


def test_funnel_counts(spark, source):
    sql = f"""
        SELECT product_id, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (status = 'submitted'),
               count(DISTINCT user_id) FILTER (status = 'cancelled')
        FROM ({SQL["counted_applications"]}) WHERE product_id IS NOT NULL GROUP BY product_id
    """
    estimated = estimates.approx_funnel_counts(spark, source).collect()
    assert_close_counts(
        index_by_key(estimated),
        index_by_key(connect_duckdb(source).sql(sql).fetchall()),
    )


def test_monthly_reach_is_idempotent(spark, source, tmp_path):
    sql = f"""
        SELECT coalesce(family_code, 'ALL'), coalesce(month, 'ALL'), count(DISTINCT day), count(DISTINCT user_id)
        FROM (SELECT *, active_at::DATE AS day, strftime(active_at, '%Y-%m') AS month FROM ({SQL["activity"]}))
        JOIN ({SQL["family_applications"]}) USING (application_id)
        GROUP BY CUBE (family_code, month) HAVING count(*) > 0
    """
    approx_monthly_reach(spark, source, str(tmp_path))
    estimated = approx_monthly_reach(spark, source, str(tmp_path)).collect()
    assert_close_counts(
        index_by_key(estimated, 2),
        index_by_key(connect_duckdb(source).sql(sql).fetchall(), 2),
    )


def test_completion_quantiles(spark, source):
    sql = f"""
        SELECT product_id, list(hours ORDER BY hours)
        FROM (SELECT *, date_diff('microsecond', created_at, completed_at) / 1e6 / 3600 AS hours
              FROM ({SQL["application_progress"]}))
        WHERE hours >= 0 GROUP BY product_id
    """
    durations = dict(connect_duckdb(source).sql(sql).fetchall())
    rows = estimates.approx_completion_quantiles(spark, source).collect()
    assert {row.product_id: row.completions for row in rows} == {
        product_id: len(hours) for product_id, hours in durations.items()
    }
    for row in rows:
        for column, quantile in estimates.QUANTILES.items():
            min_rank, max_rank = (
                math.ceil((quantile + error) * row.completions)
                for error in (-0.001, 0.001)
            )
            assert (
                pytest.approx(row[column])
                in durations[row.product_id][min_rank - 1 : max_rank]
            )


def test_heavy_submitters_with_many_input_partitions(spark, source):
    id_rows = (
        connect_duckdb(source)
        .sql("SELECT application_id FROM application_form_submission")
        .fetchall()
    )
    form_counts = Counter(
        application_id for (application_id,) in id_rows if application_id is not None
    )
    total = form_counts.total()
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.enabled": "false",
    }
    with options(spark, small_partition_conf):
        rows = estimates.approx_heavy_submitters(spark, source).collect()
    assert {row.application_id for row in rows} >= {
        app_id for app_id, count in form_counts.items() if count > 0.002 * total
    }
    for row in rows:
        assert form_counts[row.application_id] >= 0.001 * total
        assert (row.forms, row.total_forms) == (
            pytest.approx(form_counts[row.application_id], abs=0.0005 * total),
            total,
        )
