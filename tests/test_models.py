"""Test that the models score the expected rows, perform well on held-out data and do not leak future data."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from intakeboard.models import outcomes, segments
from intakeboard.models.recommendations import next_family_recommendation
from tests.comparing import SQL, assert_matches_sql, connect_duckdb
from tests.samples import generate_edge_case_tables, make_students, write_tables

TRAINING_END = datetime(2023, 11, 1)
SUBMISSIONS = "application_step_submission"
FORMS = "application_form_submission"


def area_under_curve(labels, scores):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def collect_approx_predictions(df, num_key_columns):
    return {
        row[:num_key_columns]: pytest.approx(row[-1], abs=1e-6) for row in df.collect()
    }


def test_completion_propensity(spark, on_every_school, snapshot):
    @on_every_school
    def check(source):
        result = outcomes.completion_propensity(spark, source)
        assert_matches_sql(
            result.drop("probability"), source, SQL["scored_applications"]
        )
        scored = result.toPandas()
        assert scored.probability.between(0, 1).all()
        if source == snapshot:
            closed = scored[scored.closed]
            assert area_under_curve(closed.submitted, closed.probability) > 0.75
            assert closed.probability.mean() == pytest.approx(
                closed.submitted.mean(), abs=0.03
            )


def test_propensity_stays_accurate_with_many_duplicate_examples(spark, snapshots):
    closed = (
        outcomes.completion_propensity(spark, snapshots / "sf0.1")
        .where("closed")
        .toPandas()
    )
    assert area_under_curve(closed.submitted, closed.probability) > 0.75
    assert closed.probability.mean() == pytest.approx(closed.submitted.mean(), abs=0.03)


def test_stall_return_model(spark, on_every_school, snapshot):
    @on_every_school
    def check(source):
        result = outcomes.stall_return_model(spark, source)
        assert_matches_sql(result.drop("probability"), source, SQL["scored_silences"])
        scored = result.toPandas()
        assert scored.probability.between(0, 1).all()
        if source == snapshot:
            labeled = scored.dropna()
            assert area_under_curve(labeled.came_back, labeled.probability) > 0.75


def test_cohort_outcome_forecast(spark, on_every_school, snapshot):
    @on_every_school
    def check(source):
        result = outcomes.cohort_outcome_forecast(spark, source)
        cohorts_sql = SQL["cohort_outcomes"]
        assert_matches_sql(
            result.drop("forecast"),
            source,
            f"SELECT * EXCLUDE past FROM ({cohorts_sql}) WHERE NOT past",
        )
        scored = result.toPandas()
        assert scored.forecast.between(0, 1e9).all()
        if source == snapshot:
            [(median,)] = (
                connect_duckdb(source)
                .sql(f"SELECT median(submitted_users) FROM ({cohorts_sql}) WHERE past")
                .fetchall()
            )
            actual, forecast = np.log1p(
                scored[scored.closed][["submitted_users", "forecast"]].to_numpy().T
            )
            assert (
                np.abs(forecast - actual).mean()
                < 0.4 * np.abs(np.log1p(median) - actual).mean()
            )


def test_propensity_does_not_leak_later_activity_or_scoring_set_labels(
    spark, messy, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    training_product_ids = {
        row[0] for row in tables["product"] if row[3] and row[3] < TRAINING_END
    }
    feature_cutoffs = {
        row[0]: row[6] + timedelta(days=1) for row in tables["application"] if row[6]
    }

    def is_within_cutoff(application_id, event_time):
        return event_time and event_time <= feature_cutoffs.get(
            application_id, datetime.min
        )

    tables["application"] = [
        row if row[2] in training_product_ids else (*row[:5], "applying", row[6])
        for row in tables["application"]
    ]
    tables[SUBMISSIONS] = [
        row for row in tables[SUBMISSIONS] if is_within_cutoff(row[0], row[2])
    ]
    tables[FORMS] = [row for row in tables[FORMS] if is_within_cutoff(row[1], row[3])]
    masked_df = outcomes.completion_propensity(
        spark, write_tables(tmp_path, **tables), str(tmp_path)
    )
    assert collect_approx_predictions(masked_df, 1) == {
        row[:1]: row[-1]
        for row in outcomes.completion_propensity(spark, messy).collect()
    }
    assert len(list(tmp_path.glob("completion_model/*/metadata"))) == 1


def test_return_model_does_not_leak_statuses_or_events_after_inactive_week(
    spark, messy, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    cutoff = datetime(2024, 1, 24)
    tables["application"] = [(*row[:5], None, row[6]) for row in tables["application"]]
    for table in (SUBMISSIONS, FORMS):
        tables[table] = [row for row in tables[table] if row[-1] and row[-1] < cutoff]
    masked_df, full_df = (
        outcomes.stall_return_model(spark, source).where(
            "last_active_date <= '2024-01-16'"
        )
        for source in (write_tables(tmp_path, **tables), messy)
    )
    assert (
        collect_approx_predictions(masked_df, 2)
        == {row[:2]: row[-1] for row in full_df.collect()}
        != {}
    )


def test_forecast_does_not_leak_data_after_first_two_weeks(spark, messy, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    holdout_products = [
        row for row in tables["product"] if row[2] and row[3] and row[3] >= TRAINING_END
    ]
    feature_cutoffs = {row[0]: row[2] + timedelta(days=14) for row in holdout_products}
    product_by_application = {row[0]: row[2] for row in tables["application"]}

    def is_within_cutoff(application_id, event_time):
        cutoff = feature_cutoffs.get(product_by_application.get(application_id))
        return cutoff is None or (event_time and event_time < cutoff)

    visible_applications = [
        row for row in tables["application"] if is_within_cutoff(row[0], row[6])
    ]
    tables["application"] = [
        (*row[:5], None, row[6]) if row[2] in feature_cutoffs else row
        for row in visible_applications
    ]
    tables[SUBMISSIONS] = [
        row for row in tables[SUBMISSIONS] if is_within_cutoff(row[0], row[2])
    ]
    tables[FORMS] = [row for row in tables[FORMS] if is_within_cutoff(row[1], row[3])]
    masked_df = outcomes.cohort_outcome_forecast(
        spark, write_tables(tmp_path, **tables)
    )
    full_df = outcomes.cohort_outcome_forecast(spark, messy)
    assert (
        collect_approx_predictions(masked_df, 1)
        == {row[:1]: row[-1] for row in full_df.collect()}
        != {}
    )


def test_segments(spark, on_every_school, snapshot):
    @on_every_school
    def check(source):
        result = segments.applicant_segments(spark, source)
        assert_matches_sql(result.drop("segment"), source, SQL["behaviour_counts"])
        applicants = result.toPandas()
        assert (applicants.groupby(segments.COUNTS).segment.nunique() == 1).all()
        assert set(applicants.segment) == (set(range(5)) if len(applicants) else set())
        if source == snapshot:
            features = np.log1p(applicants[segments.COUNTS])
            within_variance_ratio = (
                features - features.groupby(applicants.segment).transform("mean")
            ).var() / features.var()
            assert within_variance_ratio.mean() < 0.37


@pytest.mark.parametrize("kinds", [2, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, kinds):
    applications = [
        (10 * user + n, user, *[None] * 5)
        for user in range(kinds)
        for n in range(user + 1)
    ]
    source = write_tables(
        tmp_path, app_user=make_students(*range(kinds)), application=applications
    )
    assert {
        row.segment for row in segments.applicant_segments(spark, source).collect()
    } == set(range(min(kinds, 5)))


def test_recommendations(spark, on_every_school, snapshot):
    @on_every_school
    def check(source):
        connection = connect_duckdb(source)
        connection.register(
            "advice", next_family_recommendation(spark, source).toArrow()
        )
        connection.execute(f"""
            CREATE TABLE tried AS
            SELECT user_id, family_code, min(created_at) < '{TRAINING_END}' AS past
            FROM ({SQL["family_applications"]}) WHERE family_code <> 'none' AND created_at IS NOT NULL GROUP BY 1, 2
        """)

        def fetch_sorted(sql):
            return sorted(connection.sql(sql).fetchall())

        expected_sql = "SELECT user_id, unnest(generate_series(1, least(2, 7 - count(*)))) FROM tried WHERE past GROUP BY 1"
        assert fetch_sorted("SELECT user_id, choice FROM advice") == fetch_sorted(
            expected_sql
        )
        assert (
            fetch_sorted(
                "FROM advice JOIN tried USING (user_id, family_code) WHERE past"
            )
            == []
        )
        assert (
            fetch_sorted(
                "FROM advice QUALIFY score > lag(score) OVER (PARTITION BY user_id ORDER BY choice)"
            )
            == []
        )
        if source == snapshot:
            holdout_users = fetch_sorted(
                "SELECT DISTINCT user_id FROM tried JOIN advice USING (user_id) WHERE NOT past"
            )
            hits = fetch_sorted(
                "SELECT DISTINCT user_id FROM tried JOIN advice USING (user_id, family_code)"
            )
            assert len(hits) > 0.75 * len(holdout_users)
