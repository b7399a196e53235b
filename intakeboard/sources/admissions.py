"""A storage-agnostic interface to the admissions tables."""

from __future__ import annotations

import os
import warnings
from contextvars import Context
from copy import copy
from dataclasses import dataclass
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from intakeboard.functions.families import CourseFamilies
from intakeboard.functions.rules import is_staff
from intakeboard.session import run_concurrently
from intakeboard.settings import DEFAULT_SETTINGS, SAMPLE_TIME, Settings
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import (
    SCHEMAS,
    SchemaError,
    create_family_table,
    find_schema_mismatches,
)
from intakeboard.sources.tables import StoredTable


class TableSource(Protocol):
    """A data source that provides the admissions tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its declared schema."""

    def found_schema(self, spark: SparkSession, table: str) -> StructType:
        """Return the table's actual schema in the source."""


Source = str | os.PathLike | TableSource


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as `<table>.parquet` or as a `StoredTable` written by a database copy."""

    path: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(*self._paths(spark, table))

    def found_schema(self, spark: SparkSession, table: str) -> StructType:
        return spark.read.parquet(*self._paths(spark, table), mergeSchema=True).schema

    def _paths(self, spark: SparkSession, table: str) -> list[str]:
        return StoredTable(spark, f"{self.path}/{table}").current_paths() or [
            f"{self.path}/{table}.parquet"
        ]


class Admissions:
    """The tables and settings for a single run. Tables and derived lookups are loaded lazily and memoized."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ):
        if settings.as_of is SAMPLE_TIME:
            warnings.warn(
                f"No as_of was given in the settings, so this run is for {SAMPLE_TIME}",
                stacklevel=3,
            )
        self.spark = spark
        self.source = (
            ParquetFolder(os.fspath(source))
            if isinstance(source, str | os.PathLike)
            else source
        )
        self.settings = settings
        self._replaced: dict[str, DataFrame] = {}
        self._open = cache(partial(self.source.read, spark))
        self._families_in = cache(CourseFamilies.from_table)
        self._applicants_among = cache(_build_applicant_id_set)

    def using(
        self, settings: Settings | None = None, **table_overrides: DataFrame
    ) -> Admissions:
        """Return a copy with different settings or with some tables overridden, e.g. by a streaming micro-batch."""
        clone = copy(self)
        clone.settings = settings or self.settings
        clone._replaced = {**self._replaced, **table_overrides}
        return clone

    def table(self, name: str) -> DataFrame:
        if self._is_from_source(name):
            return self._open(name)
        return (
            self._replaced[name]
            if name in self._replaced
            else create_family_table(self.spark, self.settings.families)
        )

    def checked(self, *tables: str) -> Admissions:
        """Validate the tables against their declared schemas, raising SchemaError on any mismatch.

        A column missing from Parquet is silently read as nulls, so jobs call this before writing any output.
        """
        tables = [table for table in tables if self._is_from_source(table)]
        actual_schemas = run_concurrently(
            self.spark,
            lambda table: self.source.found_schema(self.spark, table),
            tables,
        )
        errors = [
            error
            for table, schema in zip(tables, actual_schemas, strict=True)
            for error in find_schema_mismatches(table, schema)
        ]
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    @property
    def products(self) -> DataFrame:
        return self.table("product")

    @property
    def users(self) -> DataFrame:
        return self.table("app_user")

    @property
    def applications(self) -> DataFrame:
        return self.table("application")

    @property
    def steps(self) -> DataFrame:
        return self.table("application_step")

    @property
    def submissions(self) -> DataFrame:
        return self.table("application_step_submission")

    @property
    def forms(self) -> DataFrame:
        return self.table("application_form_submission")

    @property
    def changes(self) -> DataFrame:
        return self.table("application_change")

    @property
    def status_log(self) -> DataFrame:
        return self.table("application_status_log")

    @property
    def families(self) -> CourseFamilies:
        return self._families_in(self.table("course_family"))

    @property
    def applicants(self) -> IdSet:
        """The user_ids of non-staff accounts. Accounts with a null role or email are excluded."""
        return self._applicants_among(self.users, self.settings)

    def _is_from_source(self, table: str) -> bool:
        return table not in self._replaced and not (
            table == "course_family" and self.settings.families
        )


def _build_applicant_id_set(users: DataFrame, settings: Settings) -> IdSet:
    # The set is reused for the whole run, so build it in a fresh context where no `interim_scope` will release it.
    return Context().run(IdSet, users.filter(~is_staff(settings)), "user_id")
