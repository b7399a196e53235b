"""Run configuration that each school can customize."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum

from intakeboard.functions.families import Family

SAMPLE_TIME = datetime(2024, 1, 31, 6)


class StallRule(StrEnum):
    """Rule for classifying an application as stalled."""

    REPORTED = "reported"
    """Any step below the threshold was submitted and the idle limit is exceeded, regardless of status."""

    DOCUMENTED = "documented"
    """Not cancelled, the furthest step is below the threshold and the idle limit is reached."""


@dataclass(frozen=True)
class Bands:
    """Thresholds for the three traffic-light indicators: target, fill rate and conversion."""

    target_red_divisor: float = 2.5
    fill_red_below: float = 50
    fill_green_from: float = 100
    conversion_red_below: float = 5
    conversion_green_above: float = 15


@dataclass(frozen=True)
class Settings:
    """Settings for a single run.

    `as_of` is the library's only source of the current time, so runs are reproducible. Like all stored timestamps it
    is in UTC. It defaults to the timestamp of the sample snapshots, and every run that uses the default warns.
    If set, `families` overrides the source's course_family table.
    """

    as_of: datetime = SAMPLE_TIME
    utc_offset_hours: int = 9
    cutoff_local_hour: int = 10

    staff_role: str = "admin"
    staff_domain: str = "staff.example"
    funded_payment: str = "gov_funding"
    # Words that mark a product as a test, a copy, a payment item or a partner's own course rather than a real cohort.
    blocked_words: tuple[str, ...] = ("test", "테스트", "copy", "결제", "빗썸")

    idle_limit_days: int = 7
    stall_rule: StallRule = StallRule.REPORTED
    use_stride: bool = False
    bands: Bands = Bands()
    families: tuple[Family, ...] = ()

    channel: str = "#admissions"
    sender: str = "report-bot"
    notice: str = "Targets are now 3.3 times capacity."
    header: bool = False
    legend: str = "Stalled: no progress for a week"

    def __post_init__(self) -> None:
        object.__setattr__(self, "stall_rule", StallRule(self.stall_rule))
        object.__setattr__(self, "blocked_words", tuple(self.blocked_words))
        object.__setattr__(self, "families", tuple(self.families))
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def today(self) -> date:
        """The report date: the UTC date of `as_of`."""
        return self.as_of.date()

    @property
    def local_hour(self) -> int:
        return (self.as_of + timedelta(hours=self.utc_offset_hours)).hour

    @property
    def cutoff_utc_hour(self) -> int:
        return self.cutoff_local_hour - self.utc_offset_hours

    def cutoff(self, days_back: int = 0) -> datetime:
        """Return the exclusive cutoff timestamp for the report from `days_back` days ago."""
        return datetime.combine(self.today, time()) + timedelta(
            days=-days_back, hours=self.cutoff_utc_hour
        )

    def month_start(self, month_offset: int = 0) -> date:
        """Return the first day of the month `month_offset` months after the report date."""
        year_offset, month_index = divmod(self.today.month - 1 + month_offset, 12)
        return date(self.today.year + year_offset, month_index + 1, 1)

    def on(self, run_date: date) -> Settings:
        """Return a copy with `as_of` moved to `run_date`, keeping the time of day."""
        return replace(self, as_of=datetime.combine(run_date, self.as_of.time()))


DEFAULT_SETTINGS = Settings()
