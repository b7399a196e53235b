"""Build a report's ordered messages from a scorecard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit

from intakeboard.functions.messages import cohort_text, header_text, placeholder_text
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.sources.admissions import Admissions

SECTIONS = ["header", "cohort", "placeholder", "notice"]
_SORT_COLUMNS = ["section_number", "display_order", "name", "product_id"]


def flag_families_with_cohorts(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Return the course families, with `present` set if the family's keyword occurs in any cohort name."""
    matched_codes = cohorts.select(
        explode(data.families.all_codes("cohort_name")).alias("family_code")
    ).distinct()
    flagged = data.table("course_family").join(
        matched_codes.withColumn("present", lit(True)), "family_code", "left"
    )
    return flagged.fillna({"present": False})


def placeholders(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Return a "recruiting is being prepared" message for each family with no matching cohort."""
    unmatched_families = flag_families_with_cohorts(cohorts, data).filter(
        ~col("present")
    )
    return unmatched_families.select(
        "family_code", "display_order", placeholder_text().alias("message_text")
    )


def report_messages(scorecard: DataFrame, data: Admissions) -> DataFrame:
    """Return today's messages, numbered from 1: optional header, cohorts sorted by name, placeholders, then notice.

    `subject` identifies what a message is about. Unlike `position`, it is stable across reruns of the same day.
    """
    settings = data.settings
    single_row = data.spark.range(1, numPartitions=1)

    def build_section(
        name: str, rows: DataFrame, text: Column, *sort_columns: Column | str
    ) -> DataFrame:
        return rows.select(
            lit(settings.today).alias("report_date"),
            lit(name).alias("section"),
            lit(SECTIONS.index(name)).alias("section_number"),
            text.alias("message_text"),
            *sort_columns,
        )

    cohort_sort_columns = [
        lit(0).alias("display_order"),
        col("cohort_name").alias("name"),
        "product_id",
    ]
    family_sort_columns = ["display_order", col("family_code").alias("name")]
    cohort_section = build_section(
        "cohort", scorecard, cohort_text(), *cohort_sort_columns
    )
    other_sections = [
        build_section(
            "placeholder",
            placeholders(scorecard, data),
            col("message_text"),
            *family_sort_columns,
        ),
        build_section("notice", single_row, lit(settings.notice)),
    ]
    if settings.header:
        other_sections.append(
            build_section("header", single_row, header_text(settings))
        )
    messages = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        other_sections,
        cohort_section,
    )
    return with_window_measures(
        messages,
        ["report_date"],
        _SORT_COLUMNS,
        sample_from=cohort_section,
        position=row_number(),
    ).select(
        "report_date",
        "position",
        "section",
        lit(settings.channel).alias("channel"),
        lit(settings.sender).alias("sender"),
        "message_text",
        concat_ws(
            " ", "section", coalesce(col("product_id").cast("string"), "name")
        ).alias("subject"),
    )
