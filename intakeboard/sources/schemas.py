"""Declared schemas of the source tables. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from intakeboard.functions.families import Family

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME, DATE = TimestampNTZType(), DateType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_APPLICATION_VALUE_TYPES = {
    "user_id": BIGINT,
    "product_id": BIGINT,
    "product_name": TEXT,
    "payment_type": TEXT,
    "applying_status": TEXT,
    "created_at": TIME,
}

SCHEMAS = {
    "product": columns(
        product_id=BIGINT,
        product_name=TEXT,
        apply_start_date=TIME,
        apply_end_date=TIME,
        service_start_date=TIME,
    ),
    "app_user": columns(user_id=BIGINT, user_name=TEXT, user_role=TEXT, email=TEXT),
    "application": columns(application_id=BIGINT, **_APPLICATION_VALUE_TYPES),
    "application_step": columns(step_id=BIGINT, product_id=BIGINT, step_order=INT),
    "application_step_submission": columns(
        application_id=BIGINT, step_id=BIGINT, created_at=TIME
    ),
    "application_form_submission": columns(
        form_id=BIGINT, application_id=BIGINT, title=TEXT, submitted_at=TIME
    ),
    "application_change": columns(
        change_id=BIGINT,
        application_id=BIGINT,
        change_kind=TEXT,
        changed_at=TIME,
        **_APPLICATION_VALUE_TYPES,
    ),
    "application_status_log": columns(
        log_id=BIGINT, application_id=BIGINT, applying_status=TEXT, changed_at=TIME
    ),
    "course_family": columns(
        family_code=TEXT,
        priority=INT,
        keyword=TEXT,
        target_count=INT,
        capacity=INT,
        stall_offset=INT,
        stride=INT,
        display_name=TEXT,
        display_order=INT,
    ),
}

# Tables in the admissions site's operational database.
OPERATIONAL_TABLES = (
    "product",
    "app_user",
    "application",
    "application_step",
    "application_step_submission",
    "application_form_submission",
)
REPORT_TABLES = (*OPERATIONAL_TABLES, "course_family")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def create_family_table(spark: SparkSession, families: Iterable[Family]) -> DataFrame:
    """Create a course_family DataFrame from the given course families."""
    arrow_table = pa.Table.from_pylist([family._asdict() for family in families])
    return spark.createDataFrame(arrow_table, SCHEMAS["course_family"])


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """List the mismatches between `actual_schema` and the table's declared schema. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches
