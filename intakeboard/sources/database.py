"""Reading the operational database over JDBC."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from intakeboard.functions.families import STANDARD_FAMILIES
from intakeboard.session import run_concurrently
from intakeboard.settings import Settings
from intakeboard.sources.schemas import SCHEMAS, create_family_table

ENV_VAR_PREFIX = "INTAKEBOARD_DB_"

# The admissions site uses camelCase column names. These mappings cover names that differ by more than casing style.
DB_TABLE_NAMES = {"app_user": "user"}
DB_COLUMN_NAMES = {
    "product": {"product_id": "id", "product_name": "name"},
    "app_user": {"user_id": "id", "user_name": "name", "user_role": "role"},
    "application": {"application_id": "id"},
    "application_step": {"step_id": "id", "step_order": "order"},
    "application_step_submission": {"step_id": "applicationStepId"},
    "application_form_submission": {"form_id": "id"},
}
# By default, the MySQL connector buffers the entire result set in memory and fails on zero dates.
MYSQL_PROPERTIES = {
    "useCursorFetch": "true",
    "zeroDateTimeBehavior": "CONVERT_TO_NULL",
    "characterEncoding": "UTF-8",
}


@dataclass(frozen=True)
class Database:
    """A JDBC source for the admissions tables. The driver jar must be on Spark's classpath.

    `connections` limits the number of parallel reads, and `range_rows` is the approximate maximum number of rows per
    read. If `site_names` is set, table and column names are mapped to those used by the admissions site. URLs and
    credentials are excluded from `repr`.

    For a sharded database, `url` is the first shard and `shard_urls` lists the rest. All shards have the same
    tables, each row is in exactly one shard, and the `connections` limit applies per shard.

    The site has no course_family table, so the standard families are used instead.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    site_names: bool = False
    range_rows: int = 5_000_000
    shard_urls: tuple[str, ...] = field(default=(), repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Database:
        """Read INTAKEBOARD_DB_URL and, if set, _USER, _PASSWORD, _CONNECTIONS, _SITE_NAMES and _RANGE_ROWS.

        INTAKEBOARD_DB_SHARD_URLS lists the JDBC URLs of any additional shards, one per line.
        """
        config = {
            name.removeprefix(ENV_VAR_PREFIX): value
            for name, value in environment.items()
            if name.startswith(ENV_VAR_PREFIX)
        }
        if "URL" not in config:
            raise KeyError(
                f"Set {ENV_VAR_PREFIX}URL to the JDBC address of the admissions database"
            )
        return cls(
            url=config["URL"],
            user=config.get("USER"),
            password=config.get("PASSWORD"),
            connections=int(config.get("CONNECTIONS", cls.connections)),
            site_names=config.get("SITE_NAMES", "").lower() == "true",
            range_rows=int(config.get("RANGE_ROWS", cls.range_rows)),
            shard_urls=tuple(
                filter(None, map(str.strip, config.get("SHARD_URLS", "").splitlines()))
            ),
        )

    def query(
        self, spark: SparkSession, sql: str, schema: StructType | None = None
    ) -> DataFrame:
        """Run SQL in the database's own dialect. It uses one connection per shard, so the result should be small.

        Per-shard results are unioned, so the caller must combine any aggregates across shards.
        """
        subquery = f"({sql}) answer"
        properties = self._properties(schema)
        return _union_shards(
            spark,
            lambda url: spark.read.jdbc(url, subquery, properties=properties),
            self._urls,
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its declared schema. Each connection reads its assigned key ranges sequentially."""
        if table == "course_family":
            return create_family_table(spark, STANDARD_FAMILIES)
        return self._read_ranges(spark, table, self._ranges(spark, table))

    def read_in_waves(self, spark: SparkSession, table: str) -> list[DataFrame]:
        """Split a table into batches to be read sequentially. Each task reads one key range, so retries are cheap."""
        predicates_by_url = self._ranges(spark, table)
        batch_size = self.connections
        return [
            self._read_ranges(
                spark,
                table,
                {
                    url: predicates[i : i + batch_size]
                    for url, predicates in predicates_by_url.items()
                    if predicates[i:]
                },
            )
            for i in range(0, max(map(len, predicates_by_url.values())), batch_size)
        ]

    def found_schema(self, spark: SparkSession, table: str) -> StructType:
        """Return the declared columns present in the table with their database types, ignoring integer width."""
        if table == "course_family":
            return SCHEMAS[table]
        actual_schema = spark.read.jdbc(
            self.url, self.table_name(table), properties=self._properties()
        ).schema
        actual_types = {
            self._quoted(column.name): column.dataType for column in actual_schema
        }
        columns = []
        for declared_field in SCHEMAS[table]:
            data_type = actual_types.get(self.column_name(table, declared_field.name))
            if isinstance(data_type, IntegralType) and isinstance(
                declared_field.dataType, IntegralType
            ):
                columns.append(declared_field)
            elif data_type is not None:
                columns.append(StructField(declared_field.name, data_type))
        return StructType(columns)

    def new_applications(
        self, spark: SparkSession, start: datetime, end: datetime, settings: Settings
    ) -> DataFrame:
        """Read non-staff applications created between `start` (inclusive) and `end` (exclusive).

        The join and filters are pushed down to the database, so only the result is transferred, partitioned by time
        range across connections. The role is compared with LIKE because `<>` ignores trailing spaces in many databases.
        The join runs within each shard, so an application must be on the same shard as its user.
        """
        created_at = f"a.{self.column_name('application', 'created_at')}"
        user_id, role, email = (
            f"u.{self.column_name('app_user', name)}"
            for name in ("user_id", "user_role", "email")
        )
        query = f"""
            SELECT {self._select_list("application", "a")}
            FROM {self.table_name("application")} a
            JOIN {self.table_name("app_user")} u ON {user_id} = a.{self.column_name("application", "user_id")}
            WHERE {created_at} >= {_timestamp_literal(start)} AND {created_at} < {_timestamp_literal(end)}
              AND LOWER({role}) NOT LIKE '{_literal_like_pattern(settings.staff_role)}' ESCAPE '!'
              AND LOWER({email}) NOT LIKE '%@{_literal_like_pattern(settings.staff_domain)}' ESCAPE '!'
        """
        boundaries = [
            start + (end - start) * i / self._shares for i in range(self._shares + 1)
        ]
        column = self._quoted("created_at")
        predicates = [
            f"{column} >= {_timestamp_literal(low)} AND {column} < {_timestamp_literal(high)}"
            for low, high in pairwise(boundaries)
        ]
        subquery = f"({query}) answer"
        properties = self._properties(SCHEMAS["application"])

        def read_shard(url: str) -> DataFrame:
            return spark.read.jdbc(
                url, subquery, predicates=predicates, properties=properties
            )

        return _union_shards(spark, read_shard, self._urls)

    def table_name(self, table: str) -> str:
        """Return the table's quoted name in this database."""
        return self._quoted(
            DB_TABLE_NAMES.get(table, table) if self.site_names else table
        )

    def column_name(self, table: str, column: str) -> str:
        """Return the column's quoted name in this database."""
        camel_case = re.sub("_(.)", lambda match: match[1].upper(), column)
        return self._quoted(
            DB_COLUMN_NAMES.get(table, {}).get(column, camel_case)
            if self.site_names
            else column
        )

    @property
    def _urls(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([self.url, *self.shard_urls]))

    @property
    def _shares(self) -> int:
        """The number of partitions per shard needed to keep `connections` tasks busy."""
        return math.ceil(self.connections / len(self._urls))

    def _ranges(self, spark: SparkSession, table: str) -> dict[str, list[str]]:
        """Map each shard URL to predicates that range-partition the table on its first id column."""
        key = SCHEMAS[table][0].name
        column = self.column_name(table, key)
        stats_sql = (
            f"MIN({column}) AS low_id, MAX({column}) AS high_id, SUM(1e0) AS row_count"
        )
        shard_stats = self.query(
            spark, f"SELECT {stats_sql} FROM {self.table_name(table)}"
        ).collect()
        return {
            url: self._cut(key, *stats)
            for url, stats in zip(self._urls, shard_stats, strict=True)
        }

    def _cut(
        self, key: str, min_id: int | None, max_id: int | None, row_count: float | None
    ) -> list[str]:
        """Build predicates that split a key into equal-width ranges. Null ids go to the first range."""
        num_partitions = (
            0
            if min_id is None
            else max(self._shares, math.ceil(row_count / self.range_rows))
        )
        boundaries = sorted(
            {
                int(min_id) + (int(max_id) - int(min_id) + 1) * i // num_partitions
                for i in range(1, num_partitions)
            }
        )
        if not boundaries:
            return ["1 = 1"]
        key = self._quoted(key)
        inner_predicates = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(boundaries)
        ]
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _read_ranges(
        self,
        spark: SparkSession,
        table: str,
        predicates_by_url: Mapping[str, list[str]],
    ) -> DataFrame:
        subquery = f"(SELECT {self._select_list(table, 't')} FROM {self.table_name(table)} t) answer"
        properties = self._properties(SCHEMAS[table])

        def read_shard(url: str) -> DataFrame:
            return spark.read.jdbc(
                url, subquery, predicates=predicates_by_url[url], properties=properties
            ).coalesce(self.connections)

        return _union_shards(spark, read_shard, predicates_by_url)

    def _quoted(self, name: str) -> str:
        return (
            f"`{name}`"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else f'"{name}"'
        )

    def _select_list(self, table: str, alias: str) -> str:
        names = SCHEMAS[table].fieldNames()
        return ", ".join(
            f"{alias}.{self.column_name(table, name)} AS {self._quoted(name)}"
            for name in names
        )

    def _properties(self, schema: StructType | None = None) -> dict[str, str]:
        properties = {
            "user": self.user,
            "password": self.password,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        if self.url.startswith("jdbc:mysql:"):
            properties |= MYSQL_PROPERTIES
        if schema is not None:
            properties["customSchema"] = schema.toDDL()
        return {name: value for name, value in properties.items() if value is not None}


def _union_shards(
    spark: SparkSession, read_shard: Callable[[str], DataFrame], urls: Iterable[str]
) -> DataFrame:
    return reduce(DataFrame.union, run_concurrently(spark, read_shard, urls))


def _timestamp_literal(value: datetime) -> str:
    return f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"


def _literal_like_pattern(text: str) -> str:
    """Escape `text` as a literal LIKE pattern. Spark cannot bind JDBC parameters, so unsafe characters are rejected."""
    if not re.fullmatch(r"[\w .@-]*", text):
        raise ValueError(
            f"{text!r} holds characters that cannot go into a database query"
        )
    return text.lower().replace("_", "!_")
