from __future__ import annotations

import os
from pathlib import Path

import pytest

from intakeboard.session import run_concurrently, get_or_create_session
from tests.samples import write_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, on which the JVM's optimizing compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={base_dir}",
            # Rendering query plans and writing checksum files would add significant overhead to each tiny job.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # A zone far from UTC, with daylight saving, exposes any dependence on the session's time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """The folder that holds the generated snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small school dataset with many nulls, ties, duplicates and dangling foreign keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a school dataset that is empty except for course families."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_school(spark, snapshot, messy, empty):
    """Return a decorator that runs a check concurrently on the snapshot, messy and empty datasets."""

    def decorator(check):
        def run_check(source):
            try:
                check(source)
            except Exception as error:
                error.add_note(f"with the tables in {source}")
                raise

        run_concurrently(spark, run_check, [snapshot, messy, empty])

    return decorator
