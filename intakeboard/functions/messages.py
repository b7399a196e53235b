"""Chat message templates and rendering."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from intakeboard.functions.grading import GREEN, RED, YELLOW
from intakeboard.settings import Settings

# Templates and emoji for messages to the admissions team. Placeholders in braces are filled from columns.
HEADER_TEMPLATE = "*지원상황*\n>쿼리 기준시간 : {hour}시\n>{legend}\n\n"
COHORT_TEMPLATE = (
    "\n*{cohort_name}* ( D+{elapsed_days} / D-{remaining_days} )"
    "\n>지원: {started}(:small_red_triangle:{started_delta}) / 완료: {completed}(:small_red_triangle:{completed_delta})"
    "\n>취소: {cancelled} / 이탈: {stalled}"
    "\n>목표: {target_count} {target_light}"
    "\n>정원: {capacity} {capacity_light}"
    "\n>최종 전환: {conversion_pct}% {conversion_light}"
    "\n>"
)
FIRST_INTAKE_TEMPLATE = "\n> 첫 기수 입니다."
PREVIOUS_INTAKE_TEMPLATE = (
    "\n>이전: {prev_started} / {prev_completed} / {prev_conversion_pct}%\n"
)
PLACEHOLDER_TEMPLATE = (
    "\n*{display_name}*\n>:hammer_and_wrench:모집 준비중:hammer_and_wrench:"
)
STATUS_EMOJI = {
    RED: ":red_circle:",
    YELLOW: ":large_yellow_circle:",
    GREEN: ":large_green_circle:",
}
NULL_DISPLAY = "-"


def cohort_text() -> Column:
    """Render the message text for one scorecard row."""
    metrics_text = render_template(
        COHORT_TEMPLATE,
        remaining_days=F.abs("remaining_days"),
        conversion_pct=_format_percentage("conversion_pct"),
        **{
            status_col: _status_emoji(status_col)
            for status_col in ("target_light", "capacity_light", "conversion_light")
        },
    )
    previous_text = render_template(
        PREVIOUS_INTAKE_TEMPLATE,
        prev_conversion_pct=_format_percentage("prev_conversion_pct"),
    )
    return concat(
        metrics_text,
        when(col("prev_status") == "first", FIRST_INTAKE_TEMPLATE).otherwise(
            previous_text
        ),
    )


def placeholder_text() -> Column:
    return render_template(PLACEHOLDER_TEMPLATE)


def header_text(settings: Settings) -> Column:
    return lit(HEADER_TEMPLATE.format(hour=settings.local_hour, legend=settings.legend))


def chat_payload() -> Column:
    """Serialize a message as a JSON payload for a chat service."""
    return to_json(
        struct(
            "channel",
            col("sender").alias("username"),
            col("message_text").alias("text"),
        )
    )


def render_template(template: str, **overrides: Column) -> Column:
    """Fill a template's placeholders from `overrides`, falling back to the columns of the same name."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            value = (
                overrides[field_name] if field_name in overrides else col(field_name)
            )
            parts.append(coalesce(value.cast("string"), lit(NULL_DISPLAY)))
    return concat(*parts)


def _format_percentage(column: str) -> Column:
    return regexp_replace(col(column).cast("decimal(22,1)").cast("string"), r"\.0$", "")


def _status_emoji(status_col: str) -> Column:
    return coalesce(
        *(
            when(col(status_col) == status, emoji)
            for status, emoji in STATUS_EMOJI.items()
        )
    )
