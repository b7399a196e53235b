"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from intakeboard import STANDARD_FAMILIES, Admissions, Settings, cli
from tests.comparing import SQL, assert_matches_sql
from tests.samples import generate_edge_case_tables, write_table


def test_query_with_timezone_aware_as_of_writes_parquet(spark, messy, tmp_path):
    output_path = str(tmp_path / "open")
    cli.main(
        [
            "open_cohorts",
            "--source",
            messy,
            "--as-of",
            "2024-02-01T00:30+09:00",
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        messy,
        SQL.at("open_cohorts", datetime(2024, 1, 31, 15, 30)),
    )


def test_streaming_command_processes_available_data_and_prints_result(
    spark, messy, tmp_path, capsys
):
    write_table(
        tmp_path / "application" / "first.parquet",
        "application",
        generate_edge_case_tables(seed=1)["application"],
    )
    cli.main(
        [
            "keep_daily_starts",
            "--source",
            messy,
            "--feeds",
            str(tmp_path),
            "--destination",
            str(tmp_path),
        ]
    )
    assert "last_created_at" in capsys.readouterr().out
    assert (tmp_path / "daily_starts" / "result").is_dir()


def test_settings_load_from_file_and_as_of_defaults_to_now(tmp_path):
    settings_path = tmp_path / "school.toml"
    settings_path.write_text(
        'blocked_words = ["demo"]\nheader = true\n[bands]\nfill_red_below = 40\n'
    )
    start_time = datetime.now(UTC).replace(tzinfo=None)
    settings = cli.read_settings(settings_path, as_of=None)
    assert (settings.blocked_words, settings.header, settings.bands.fill_red_below) == (
        ("demo",),
        True,
        40,
    )
    assert settings.as_of >= start_time


def test_families_in_settings_file_override_source_table(spark, messy, tmp_path):
    family = STANDARD_FAMILIES[0]._replace(
        family_code="courses", keyword="과정", capacity=3
    )
    settings_path = tmp_path / "school.toml"
    settings_path.write_text(
        "\n".join(
            ["[[families]]", *(f"{k} = {v!r}" for k, v in family._asdict().items())]
        ),
        "utf-8",
    )
    cli.main(
        [
            "family_plan_match",
            "--source",
            messy,
            "--settings",
            str(settings_path),
            "--output",
            f"{tmp_path}/plans",
        ]
    )
    plans = spark.read.parquet(f"{tmp_path}/plans").collect()
    assert {(plan.family_code, plan.capacity) for plan in plans} == {
        ("courses", 3),
        (None, None),
    }


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_commands()) <= set(capsys.readouterr().out.split())


def test_job_requires_destination(messy, capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_admissions_report", "--source", messy])
    assert "required: --destination" in capsys.readouterr().err


@pytest.mark.filterwarnings("error")
def test_warns_when_as_of_is_missing(spark, messy):
    Admissions(spark, messy, Settings(as_of=datetime(2024, 1, 31, 6)))
    with pytest.warns(UserWarning, match="No as_of was given"):
        Admissions(spark, messy, Settings(header=True))
