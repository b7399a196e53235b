"""Round-trip ingestion tests using an embedded database and text dumps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from intakeboard import STANDARD_FAMILIES, Admissions, Settings
from intakeboard.jobs import ingest
from intakeboard.jobs.daily import daily_admissions_report
from intakeboard.plans.report import cohort_funnel_counts
from intakeboard.sources.database import Database
from intakeboard.sources.schemas import OPERATIONAL_TABLES, SchemaError
from intakeboard.sources.tables import StoredTable
from tests.comparing import SQL, assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def database(spark, messy):
    """Load the messy dataset into an in-memory Derby database, using the admissions site's table and column names."""
    database = Database(
        "jdbc:derby:memory:site;create=true", connections=3, site_names=True
    )
    for table in OPERATIONAL_TABLES:
        df = Admissions(spark, messy).table(table)
        df = df.toDF(
            *(database.column_name(table, name).strip('"') for name in df.columns)
        )
        sql_types = {
            "bigint": "BIGINT",
            "int": "SMALLINT",
            "string": "VARCHAR(200)",
            "timestamp_ntz": "TIMESTAMP",
        }
        connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
        statement, name = connection.createStatement(), database.table_name(table)
        columns = ", ".join(
            f'"{column}" {sql_types[data_type]}' for column, data_type in df.dtypes
        )
        statement.execute(f"CREATE TABLE {name} ({columns})")
        insert = connection.prepareStatement(
            f"INSERT INTO {name} VALUES ({', '.join('?' * len(df.columns))})"
        )
        for row in df.collect():
            for index, value in enumerate(row, 1):
                insert.setString(index, None if value is None else str(value))
            insert.execute()
        connection.close()
    return database


def test_copy_matches_database_and_is_usable_as_source(
    spark, messy, database, tmp_path
):
    ingest.copy_database(spark, database, str(tmp_path))
    profile_df = ingest.copy_database(spark, database, str(tmp_path))
    expected = []
    for table in OPERATIONAL_TABLES:
        original_df = Admissions(spark, messy).table(table)
        rows = original_df.collect()
        assert_same_rows(Admissions(spark, tmp_path).table(table).collect(), rows)
        for column, values in zip(
            original_df.columns, zip(*rows, strict=True), strict=True
        ):
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(profile_df.collect(), expected)
    assert_matches_sql(
        cohort_funnel_counts(spark, tmp_path), messy, SQL["cohort_funnel_counts"]
    )
    assert tuple(Admissions(spark, tmp_path).families) == STANDARD_FAMILIES


def test_large_table_is_split_into_more_ranges_within_connection_limit(
    spark, messy, database
):
    rows = Admissions(spark, messy).forms.collect()
    small_range_db = replace(database, range_rows=300)
    batches = small_range_db.read_in_waves(spark, "application_form_submission")
    partition_counts = [batch.rdd.getNumPartitions() for batch in batches]
    assert (
        sum(partition_counts)
        == -(-len(rows) // 300)
        > max(partition_counts)
        == database.connections
    )
    assert_same_rows([row for batch in batches for row in batch.collect()], rows)
    assert (
        small_range_db.read(spark, "application_form_submission").rdd.getNumPartitions()
        == database.connections
    )


def test_each_shard_is_range_partitioned_independently(spark):
    ids_by_shard = {"large": [None, *range(9)], "small": [3, 2**62], "bare": []}
    urls = [f"jdbc:derby:memory:{name};create=true" for name in ids_by_shard]
    for url, shard_ids in zip(urls, ids_by_shard.values(), strict=True):
        connection = spark._jvm.java.sql.DriverManager.getConnection(url)
        statement = connection.createStatement()
        statement.execute(
            'CREATE TABLE "application_step" ("step_id" BIGINT, "product_id" BIGINT, "step_order" INT)'
        )
        for step_id in shard_ids:
            statement.execute(
                f'INSERT INTO "application_step" VALUES ({"NULL" if step_id is None else step_id}, 1, 1)'
            )
        connection.close()
    settings = {
        "URL": urls[0],
        "SHARD_URLS": "\n".join(urls[1:]),
        "CONNECTIONS": "2",
        "RANGE_ROWS": "4",
    }
    database = Database.from_environment(
        {f"INTAKEBOARD_DB_{name}": value for name, value in settings.items()}
    )
    rows = [
        (step_id, 1, 1) for shard_ids in ids_by_shard.values() for step_id in shard_ids
    ]

    batches = database.read_in_waves(spark, "application_step")
    assert [batch.rdd.getNumPartitions() for batch in batches] == [4, 1]
    assert_same_rows([row for batch in batches for row in batch.collect()], rows)
    assert_same_rows(database.read(spark, "application_step").collect(), rows)
    assert not any(url in repr(database) for url in urls)


def test_profile_distinct_counts_are_exact_across_int64_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    values = [
        (value, -1, None, text)
        for value in [*ids, None]
        for text in ("", "a", "A", "a ", None)
    ]
    df = spark.createDataFrame(
        values, "id bigint, small int, absent bigint, text string"
    )
    expected = {"id": (5, 11), "small": (0, 1), "absent": (60, 0), "text": (12, 4)}
    assert_same_rows(
        ingest.profile("t", df).collect(),
        [("t", name, 60, *counts) for name, counts in expected.items()],
    )
    assert_same_rows(
        ingest.profile("t", df.limit(0)).collect(),
        [("t", name, 0, 0, 0) for name in expected],
    )


def test_queries_run_directly_against_database(spark, messy, database):
    assert_matches_sql(
        cohort_funnel_counts(spark, database), messy, SQL["cohort_funnel_counts"]
    )


def test_daily_job_runs_against_database_with_configured_families(
    spark, messy, database
):
    settings = Settings(families=Admissions(spark, messy).families)
    assert_matches_sql(
        daily_admissions_report(spark, database, settings=settings),
        messy,
        SQL["report_feed"],
    )


def test_database_families_match_snapshot_families(spark, snapshot, database):
    assert list(Admissions(spark, database).families) == list(
        Admissions(spark, snapshot).families
    )


def test_consecutive_extracts_have_no_overlaps_or_gaps(spark, messy, database):
    daily_settings = [Settings(as_of=datetime(2024, 1, day, 6)) for day in (22, 23, 24)]
    first, second, third = (
        ingest.extract_new_applications(spark, database, settings)
        for settings in daily_settings
    )
    sql = f"FROM ({SQL['filter_staff']}) WHERE created_at >= '2024-01-21 01:00' AND created_at < '2024-01-24 01:00'"
    assert_matches_sql(first.union(second).union(third), messy, sql)


def test_settings_cannot_inject_sql(spark, database):
    with pytest.raises(ValueError, match="cannot go into a database query"):
        ingest.extract_new_applications(
            spark, database, Settings(staff_domain="x' OR 'a' = 'a")
        )


def test_mismatched_column_names_are_reported_as_missing(spark, database):
    with pytest.raises(SchemaError, match="product.product_id is missing"):
        Admissions(spark, Database(database.url)).checked("product")


def test_connection_settings_load_from_environment_and_are_hidden_from_repr():
    # The URL and credentials are dummy values.
    secrets = {
        "URL": "jdbc:mysql://db.example/site",
        "USER": "made-up-user",
        "PASSWORD": "made-up-password",
    }
    environment = {
        f"INTAKEBOARD_DB_{name}": value
        for name, value in {**secrets, "SITE_NAMES": "true"}.items()
    }
    database = Database.from_environment(environment)
    assert (database.url, database.user, database.password) == tuple(secrets.values())
    assert not any(secret in repr(database) for secret in secrets.values())
    assert database.column_name("application_step", "step_order") == "`order`"
    with pytest.raises(KeyError, match="INTAKEBOARD_DB_URL"):
        Database.from_environment({})


def test_dump_load_preserves_special_characters_and_quarantines_malformed_records(
    spark, tmp_path
):
    submitted_at = datetime(2023, 3, 12, 2, 30, 0, 5)
    raw_time = "2023-03-12 02:30:00.000005"
    titles = {
        r"\N": None,
        "": "",
        r"\\N": r"\N",
        r' "a,b"\t\r\n📎 ': ' "a,b"\t\r\n📎 ',
        r"\\n\\\n\\": "\\n\\\n\\",
    }
    valid_records = [
        f"{form_id}\t\\N\t{text}\t{raw_time}" for form_id, text in enumerate(titles)
    ]
    # Deliberately malformed records, each mapped to its expected `fault` value.
    malformed_records = {
        "10\t1\ta\t0000-00-00 00:00:00": "submitted_at",
        "11\t1\ta\t2023-02-30 10:00:00": "submitted_at",
        "12\t1\ta\t2023": "submitted_at",
        f"13\tone\ta\t{raw_time}": "application_id",
        f"\\N\t1\ta\t{raw_time}": "form_id",
        "14\t1\tcut off": "field_count",
    }
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "forms.tsv").write_text(
        "\n".join([*valid_records, *malformed_records]) + "\n", encoding="utf-8"
    )

    for _ in range(2):
        stored_df = ingest.load_form_dump(spark, str(tmp_path / "dump"), str(tmp_path))
    expected = [
        (form_id, None, title, submitted_at, "loaded")
        for form_id, title in enumerate(titles.values())
    ]
    assert_same_rows(stored_df.filter("outcome = 'loaded'").collect(), expected)
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantined_forms").read()
    assert_same_rows(
        quarantine_df.select("raw_record", "fault").collect(), malformed_records.items()
    )
    assert (
        quarantine_df.filter("form_id = 10").first().raw_time == "0000-00-00 00:00:00"
    )
