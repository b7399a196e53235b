"""Parquet tables with atomic commits, safe against job failures and retries.

Every write goes to a new numbered folder and is committed only once Spark has written its `_SUCCESS` marker. Nothing
is overwritten, so a job may read the table that it is updating, and partial writes are never visible.
Each table assumes a single writer at a time. No data is deleted: replaced commits are moved to the `_replaced`
subfolder, which Parquet readers skip.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from intakeboard.sources.folders import glob_paths, move_folder
from intakeboard.sources.id_sets import IdSet

FULL, APPEND, UPSERT = "full", "append", "upsert"
UPSERTS_BEFORE_COMPACTION = 32
REPLACED_MARKER = "_replaced"
_NUMBER, _DROPPED = "_write_number", "_dropped"


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str
    path: str

    @classmethod
    def at(cls, folder_or_marker: str) -> _Commit:
        path = folder_or_marker.removesuffix("/_SUCCESS")
        number, kind, batch_label, _ = path.rsplit("/", 1)[1].split("-")
        return cls(int(number), kind, batch_label, path)


class StoredTable:
    """A table that supports replace, append and, given a `key` of non-null columns, upsert.

    Every write returns its rows read back from storage, so they can be reused without recomputation. A `batch_id`
    makes a write idempotent: if the batch is already committed, the write is skipped and its stored rows are returned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self._writes())

    def replace(self, rows: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`. Any `extra_dfs` are written sequentially in the same commit.

        This invalidates DataFrames previously read from the table.
        """
        self.schema = rows.schema
        written_df = self._write(rows, FULL, None, self._writes(), *extra_dfs)
        for folder in self._outdated():
            move_folder(self.spark, folder, f"{self.path}/{REPLACED_MARKER}")
        return written_df

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows to a table that has no key."""
        self.schema = rows.schema
        return self._write(rows, APPEND, batch_id, self._writes())

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        drop: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same key, and delete any other keys listed in `drop`.

        Only the changes are written. They are merged with the last full snapshot on read and compacted periodically.
        """
        self.schema = rows.schema
        commits = self._writes()
        batch_commit = _find_batch_commit(commits, batch_id)
        if not commits or (batch_commit and batch_commit.kind == FULL):
            return self._write(rows, FULL, batch_id, commits)
        changes = rows.withColumn(_DROPPED, lit(False))
        if drop is not None:
            changes = changes.unionByName(
                drop.select(*self.key, lit(True).alias(_DROPPED)),
                allowMissingColumns=True,
            )
        versioned_changes = changes.withColumn(
            _NUMBER, lit(_next_commit_number(commits)).cast("bigint")
        )
        written_df = self._write(versioned_changes, UPSERT, batch_id, commits)
        if len(_get_active_commits(commits)) >= UPSERTS_BEFORE_COMPACTION:
            self.compact()
        return written_df.filter(~col(_DROPPED)).select(rows.columns)

    def compact(self) -> None:
        """Compact the active commits into a single full snapshot."""
        self._write(self.read(), FULL, None, self._writes())

    def read(self, among: IdSet | None = None) -> DataFrame:
        """Read the current table state. Later appends and upserts do not affect the returned DataFrame.

        `among` filters on a key column before the commits are merged, so excluded rows are never shuffled.
        """
        commits = _get_active_commits(self._writes())
        if self.schema is None:
            if not commits:
                raise FileNotFoundError(f"No table has been stored at {self.path}")
            self.schema = self.spark.read.parquet(commits[0].path).schema

        def scan_filtered(
            selected_commits: list[_Commit], schema: StructType
        ) -> DataFrame:
            rows = self._scan(selected_commits, schema)
            return among.keep(rows) if among and selected_commits else rows

        if all(commit.kind != UPSERT for commit in commits):
            return scan_filtered(commits, self.schema)
        if not self.key:
            raise ValueError(
                f"The table at {self.path} holds upserts, so it has to be opened with its key"
            )

        snapshot, *upserts = commits
        change_schema = (
            StructType(list(self.schema))
            .add(_DROPPED, BooleanType())
            .add(_NUMBER, LongType())
        )
        changes = latest_changes = scan_filtered(upserts, change_schema)
        if len(upserts) > 1:
            is_latest = col(_NUMBER) == F.max(_NUMBER).over(
                Window.partitionBy(*self.key)
            )
            latest_changes = changes.withColumn("_newest", is_latest).filter("_newest")
        column_names = self.schema.fieldNames()
        unchanged_df = scan_filtered([snapshot], self.schema).join(
            changes.select(self.key), self.key, "left_anti"
        )
        return unchanged_df.select(column_names).union(
            latest_changes.filter(~col(_DROPPED)).select(column_names)
        )

    def read_before(self, batch_id: int, among: IdSet) -> DataFrame:
        """Read rows for the given IDs appended before `batch_id`, the latest batch, which may not be committed yet."""
        commits = self._writes()
        batch_commit = _find_batch_commit(commits, batch_id)
        active_commits = _get_active_commits(commits)
        if batch_commit is None:
            return self.read(among)
        if batch_commit in active_commits:
            return among.keep(
                self._scan(
                    [commit for commit in active_commits if commit != batch_commit],
                    self.schema,
                )
            )
        # The table was compacted after this batch, so the batch's rows are part of the full snapshot.
        return self.read(among).exceptAll(self._scan([batch_commit], self.schema))

    def current_paths(self) -> list[str]:
        """Return the table's active Parquet folders. Other tools can read them once any upserts are compacted."""
        return [commit.path for commit in _get_active_commits(self._writes())]

    def superseded(self) -> list[str]:
        """Return the folders of replaced or failed writes, for cleanup by the owner's retention policy."""
        return [
            *glob_paths(self.spark, f"{self.path}/{REPLACED_MARKER}/*"),
            *self._outdated(),
        ]

    def _outdated(self) -> list[str]:
        commits = self._writes()
        last_batch = [commit for commit in commits if commit.batch][-1:]
        retained = {*_get_active_commits(commits), *last_batch}
        attempts = map(_Commit.at, glob_paths(self.spark, f"{self.path}/[0-9]*"))
        # Exclude writes that may still be in progress, which are numbered higher than every completed commit.
        return [
            commit.path
            for commit in attempts
            if commit not in retained and commit.number < _next_commit_number(commits)
        ]

    def _writes(self) -> list[_Commit]:
        return [
            _Commit.at(marker)
            for marker in glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        ]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        batch_id: int | None,
        existing_commits: list[_Commit],
        *extra_dfs: DataFrame,
    ) -> DataFrame:
        commit = _find_batch_commit(existing_commits, batch_id)
        if commit is None:
            number = _next_commit_number(existing_commits)
            batch_label = "" if batch_id is None else str(batch_id)
            commit = _Commit(
                number,
                kind,
                batch_label,
                f"{self.path}/{number:010d}-{kind}-{batch_label}-{uuid4().hex[:12]}",
            )
            for index, df in enumerate([rows, *extra_dfs]):
                writer = df.write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs",
                    index == len(extra_dfs),
                )
                writer.parquet(commit.path, mode="append")
        return self._scan([commit], rows.schema)

    def _scan(self, commits: list[_Commit], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )


class DailyTable:
    """A table partitioned by report_date. Each partition is replaced independently and may be empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace(self, day: date, rows: DataFrame) -> DataFrame:
        """Replace the `day` partition with the `rows` for that report_date, and return the written rows."""
        return self._table_of(day).replace(rows.filter(col("report_date") == day))

    def dates(self) -> list[date]:
        return list(self._newest_paths())

    def read(self, day: date | None = None) -> DataFrame:
        """Read the partition for `day`, or all partitions if it is omitted."""
        if day is not None:
            return self._table_of(day).read()
        paths = self._newest_paths()
        if not paths:
            raise FileNotFoundError(f"No date has been stored at {self.path}")
        return self.spark.read.parquet(*paths.values())

    def _table_of(self, day: date) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/report_date={day}")

    def _newest_paths(self) -> dict[date, str]:
        markers = glob_paths(self.spark, f"{self.path}/report_date=*/*/_SUCCESS")
        return {
            date.fromisoformat(
                marker.split("/")[-3].removeprefix("report_date=")
            ): _Commit.at(marker).path
            for marker in markers
        }


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the last full snapshot and all subsequent commits."""
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind == FULL),
            default=0,
        ) :
    ]


def _find_batch_commit(commits: list[_Commit], batch_id: int | None) -> _Commit | None:
    return next(
        (
            commit
            for commit in commits
            if batch_id is not None and commit.batch == str(batch_id)
        ),
        None,
    )


def _next_commit_number(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1
