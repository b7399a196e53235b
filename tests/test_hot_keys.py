"""Test that the skew-handling operators return exact results and distribute hot keys across partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from intakeboard.jobs.changes import application_status_history
from intakeboard.operators import ordering, routes
from intakeboard.operators.joins import lookup_join
from intakeboard.plans import (
    audiences,
    cancellations,
    catalogue,
    forms,
    people,
    report,
    steps,
    trends,
)
from intakeboard.sources.id_sets import IdSet
from tests.comparing import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    options,
    get_physical_plan,
)
from tests.samples import make_students, write_tables

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and the same time value."""
    is_hot = col("id") % 3 == 0
    return spark.range(NUM_ROWS, numPartitions=12).select(
        "id",
        when(is_hot, 0).otherwise(col("id") % 5000).alias("key"),
        when(is_hot, 7).otherwise(xxhash64("id") % 4).alias("time"),
        when(xxhash64("id") % 5000 == 0, col("id")).alias("rare"),
        xxhash64("id").alias("noise"),
    )


def max_partition_share(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    return max(row.size for row in sizes_df.collect()) / NUM_ROWS


def test_sliced_windows_match_native_windows(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy("key")),
        last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead(struct("id", "rare")).over(window),
    )
    sliced_df = ordering.with_window_measures(
        skewed,
        ["key"],
        ["time", "id"],
        number=ordering.row_number(),
        so_far=ordering.running_sum("id"),
        total=ordering.group_sum("id"),
        carried=ordering.last_non_null_before(col("rare")),
        following=ordering.next_row("id", "rare"),
    )
    assert sliced_df.count() == NUM_ROWS
    assert sliced_df.exceptAll(expected_df).isEmpty()


def test_sliced_window_distributes_hot_key_across_partitions(spark, skewed):
    with options(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered_df = ordering.with_window_measures(
            skewed, ["key"], ["time", "id"], number=ordering.row_number()
        )
        assert max_partition_share(numbered_df) < 0.15


def test_exact_quantiles_match_numpy(skewed):
    df = skewed.select(
        (col("key") % 7).alias("key"), (col("noise") % 20_000 / 7).alias("value")
    )
    groups = df.toPandas().groupby("key")["value"]
    expected = [
        (
            key,
            len(values),
            float(values.mean()),
            *np.quantile(values, [0.5, 0.9]).tolist(),
        )
        for key, values in groups
    ]
    assert_same_rows(
        ordering.exact_quantiles(df, ["key"], "value", median=0.5, p90=0.9).collect(),
        expected,
    )


def test_lookup_join_enables_aqe_skew_join_between_aggregations(spark, skewed):
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("highest"))

    def uses_skew_join(joined_df):
        result = joined_df.groupBy("key").agg(F.max("highest"), F.max("noise"))
        result.collect()
        return "skew=true" in get_physical_plan(result)

    with options(spark, large_cluster_conf):
        assert not uses_skew_join(skewed.join(lookup_df, "key"))
        assert uses_skew_join(lookup_join(skewed, lookup_df, "key"))


def test_id_set_membership_at_bitmask_and_int64_boundaries(spark):
    ids = [-(2**63), -(2**63) + 1, *range(-130, 130), 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in [*ids, *ids, None]], "id long")
    for members in (ids[::2], ids[1::2]):
        members_df = spark.createDataFrame(
            [(value,) for value in [*members, *members, None]], "id long"
        )
        assert sorted(
            row.id for row in IdSet(members_df, "id").keep(df).collect()
        ) == sorted(members * 2)
        assert {row.id for row in IdSet(members_df, "id").drop(df).collect()} == {
            *ids,
            None,
        } - {*members}
        assert all(
            row.held == (row.id in members)
            for row in IdSet(members_df, "id").flag(df, "held").collect()
        )


@pytest.mark.parametrize(
    "query",
    [
        report.cohort_scorecard,
        report.report_restatement,
        trends.target_projection,
        people.reminder_list,
        audiences.exclusive_completions,
    ],
)
def test_prefiltering_queries_match_sql_with_auto_broadcast_disabled(
    spark, messy, query
):
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, messy), messy, SQL[query.__name__])


@pytest.mark.parametrize(
    "query",
    [
        report.report_feed,
        catalogue.cohort_lineage,
        steps.completion_queue,
        steps.step_wait_times,
        trends.target_projection,
        people.reapplications,
        people.family_switches,
        forms.form_before_step,
        forms.form_paths,
        cancellations.cancellation_points,
        application_status_history,
    ],
)
def test_queries_match_sql_when_small_groups_are_sliced(
    spark, messy, monkeypatch, query
):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(ordering, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(ordering, "SLICES_PER_PARTITION", 1000)
    assert_matches_sql(query(spark, messy), messy, SQL[query.__name__])


def test_form_path_ranking_is_unchanged_with_small_chunk_size(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(routes, "PIECE_CHARACTERS", 2)
    assert_matches_sql(forms.form_paths(spark, messy), messy, SQL["form_paths"])


def test_long_form_paths_that_differ_only_in_suffix(spark, tmp_path):
    suffixes = [
        [],
        ["c"],
        ["a > c"],
        ["a", "c"],
        *([f"end {number}"] for number in range(30)),
    ]
    submissions = [
        (app_id, title)
        for app_id, suffix in enumerate(suffixes)
        for title in [*["a", "b"] * 1500, *suffix]
    ]
    source = write_tables(
        tmp_path,
        app_user=make_students(1),
        application=[(app_id, 1, *[None] * 5) for app_id in range(len(suffixes))],
        application_form_submission=[
            (form_id, *form, "2024-01-01") for form_id, form in enumerate(submissions)
        ],
    )
    assert_matches_sql(forms.form_paths(spark, source), source, SQL["form_paths"])
