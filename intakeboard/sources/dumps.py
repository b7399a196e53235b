r"""Reading text dumps of the form table.

A dump has one tab-delimited record per line. `\N` represents null, and characters that would break the format are
backslash-escaped. Records never span lines, so Spark can split a dump of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

from intakeboard.sources.schemas import SCHEMAS, TEXT, TIME

DELIMITER, NULL = "\t", r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_REQUIRED_COLUMNS = ("form_id", "submitted_at")
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def read_form_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record of a dump into the form table's declared schema.

    Unparseable fields become null. For malformed records, `fault` names the invalid field, and `raw_time` and
    `raw_record` preserve the original text. The id and timestamp are required, so a null in either is flagged, as is
    the database's zero date.
    """
    schema = SCHEMAS["application_form_submission"]
    records = spark.read.text(folder, lineSep="\n").withColumn(
        "fields", split("value", DELIMITER)
    )
    raw_fields = {
        column.name: get("fields", index) for index, column in enumerate(schema)
    }
    parsed_fields = {
        name: when(text != NULL, _parse_field(text, schema[name].dataType))
        for name, text in raw_fields.items()
    }
    parse_error = when(size("fields") != len(schema), "field_count")
    for name, text in raw_fields.items():
        parse_error = parse_error.when(
            (
                isnull(name)
                if name in _REQUIRED_COLUMNS
                else isnull(name) & (text != NULL)
            ),
            name,
        )
    raw_columns = {"raw_time": raw_fields["submitted_at"], "raw_record": col("value")}
    diagnostic_columns = [
        when(isnotnull("fault"), text).alias(name) for name, text in raw_columns.items()
    ]
    return (
        records.withColumns(parsed_fields)
        .withColumn("fault", parse_error)
        .select(*parsed_fields, "fault", *diagnostic_columns)
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return _unescape(text)
    if data_type == TIME:
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))
    return text.try_cast(data_type)


def _unescape(text: Column) -> Column:
    """Decode backslash escapes. Splitting on double backslashes first stops the second one from starting an escape."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    segments = transform(split(text, r"\\\\"), unescape_segment)
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)
