"""Jobs that ingest the admissions tables into the data lake from the operational database or text dumps."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from intakeboard.functions.rules import all_not_null
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.database import Database
from intakeboard.sources.dumps import read_form_dump
from intakeboard.sources.folders import materialize
from intakeboard.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from intakeboard.sources.tables import StoredTable

_FORM_TABLE = "application_form_submission"


def copy_database(
    spark: SparkSession, database: Database, destination: str
) -> DataFrame:
    """Copy the six operational tables to `destination` and return a column profile of the copies.

    Each copy overwrites the previous one. The standard course families are also written unless course_family.parquet
    already exists, so `destination` can serve as a source for other jobs. Tables are read sequentially to stay within
    the database's `connections` limit.
    """
    data = Admissions(spark, database).checked(*OPERATIONAL_TABLES)
    data.table("course_family").write.parquet(
        f"{destination}/course_family.parquet", mode="ignore"
    )
    profiles = []
    for table_name in OPERATIONAL_TABLES:
        copied_df = StoredTable(spark, f"{destination}/{table_name}").replace(
            *database.read_in_waves(spark, table_name)
        )
        profiles.append(profile(table_name, copied_df))
    return reduce(DataFrame.union, profiles)


def extract_new_applications(
    spark: SparkSession, database: Database, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the applications that applicants created between yesterday's cutoff and today's.

    The filter is pushed down to the database. Extracts for consecutive days have no overlaps or gaps.
    """
    return database.new_applications(
        spark, settings.cutoff(days_back=1), settings.cutoff(), settings
    )


def load_form_dump(
    spark: SparkSession, dump_folder: str, destination: str
) -> DataFrame:
    """Load text dumps of the form table, quarantining malformed records with their raw text.

    Forms and malformed records that are already stored are skipped, so reloading the same files is idempotent.
    Returns the rows of both tables with an `outcome` column.
    """
    records_df = materialize(read_form_dump(spark, dump_folder))
    form_columns = SCHEMAS[_FORM_TABLE].fieldNames()
    form_table = StoredTable(
        spark, f"{destination}/{_FORM_TABLE}", schema=SCHEMAS[_FORM_TABLE]
    )
    quarantine_table = StoredTable(
        spark, f"{destination}/quarantined_forms", schema=records_df.schema
    )

    new_valid_df = (
        records_df.filter(isnull("fault"))
        .select(form_columns)
        .join(form_table.read(), "form_id", "left_anti")
    )
    form_table.append(new_valid_df.distinct())
    malformed_df = records_df.filter(all_not_null("fault")).distinct()
    quarantine_table.append(
        malformed_df.join(quarantine_table.read(), "raw_record", "left_anti")
    )

    tables_by_outcome = {"loaded": form_table, "quarantined": quarantine_table}
    outcome_dfs = [
        table.read().select(*form_columns, lit(outcome).alias("outcome"))
        for outcome, table in tables_by_outcome.items()
    ]
    return reduce(DataFrame.union, outcome_dfs)


def profile(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count of each column. Each column is scanned once."""
    columns_by_type = defaultdict(list)
    for name, data_type in rows.dtypes:
        columns_by_type[data_type].append(name)
    profiles = [
        _profile_same_type_columns(rows.select(names))
        for names in columns_by_type.values()
    ]
    return reduce(DataFrame.union, profiles).select(
        lit(table_name).alias("table_name"), "*"
    )


def _profile_same_type_columns(rows: DataFrame) -> DataFrame:
    """Profile columns of one type. Integers are counted with 64-bit bitmaps, so adjacent ids shuffle as one row."""
    positional_names = [str(index) for index in range(len(rows.columns))]
    unpivoted_df = (
        rows.toDF(*positional_names)
        .unpivot([], positional_names, "place", "value")
        .withColumn("place", col("place").cast("int"))
    )
    if isinstance(rows.schema[0].dataType, IntegralType):
        group_key = shiftright("value", 6)
        distinct_count = bit_count(bit_or(expr("shiftleft(1L, int(value & 63))")))
    else:
        group_key = col("value")
        distinct_count = lit(1)
    counts_df = unpivoted_df.groupBy("place", group_key.alias("key")).agg(
        count("*").alias("cells"), distinct_count.alias("distinct")
    )

    def sum_if(measure: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(measure))), lit(0))

    column_stats = [
        struct(
            lit(column).alias("column_name"),
            sum_if("cells", col("place") == index).alias("row_count"),
            sum_if("cells", (col("place") == index) & isnull("key")).alias(
                "null_count"
            ),
            sum_if("distinct", (col("place") == index) & all_not_null("key")).alias(
                "distinct_count"
            ),
        )
        for index, column in enumerate(rows.columns)
    ]
    return counts_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
