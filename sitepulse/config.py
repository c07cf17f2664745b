"""Analysis parameters: funnel stages, the ad marker, tier thresholds and windows.

Metric definitions are parameters with the defaults the reports have always
used, because operators edit them per deployment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

# Booking funnel stages: (stage number, count column, event names that reach it).
DEFAULT_FUNNEL_STAGES: tuple[tuple[int, str, tuple[str, ...]], ...] = (
    (1, "first_visit_users", ("first_visit", "first_open")),
    (2, "plan_selection_users", ("プラン選択", "view_item")),
    (3, "booking_input_users", ("予約内容入力", "begin_checkout")),
    (4, "personal_info_users", ("個人情報入力", "add_payment_info")),
    (5, "completion_users", ("予約完了", "purchase")),
)

# Step-rate columns: stage k users over stage k-1 users, for k = 2..5.
STEP_RATE_COLUMNS: tuple[str, ...] = (
    "hp_to_plan_rate",
    "plan_to_booking_rate",
    "booking_to_personal_rate",
    "personal_to_completion_rate",
)

PERIOD_MONTH = "month"
PERIOD_QUARTER = "quarter"


@dataclass(frozen=True)
class AnalysisConfig:
    """Metric definitions shared by every analysis.

    purchase_events: the event names that make a user a purchaser in CVR.
    acquisition_events: events whose medium decides whether a user is an ad user.
    ad_media: case-sensitive substrings of a medium, any of which marks ads.
    high_cvr / low_cvr: strict thresholds of the performance tiers.
    """

    funnel_stages: tuple[tuple[int, str, tuple[str, ...]], ...] = DEFAULT_FUNNEL_STAGES
    purchase_events: tuple[str, ...] = ("purchase",)
    page_view_event: str = "page_view"
    acquisition_events: tuple[str, ...] = ("first_visit", "first_open")
    ad_media: tuple[str, ...] = ("cpm",)
    high_cvr: float = 0.05
    low_cvr: float = 0.02
    top_pages: int = 20

    def with_events(
        self,
        purchase_events: Iterable[str] = (),
        completion_events: Iterable[str] = (),
        ad_media: Iterable[str] = (),
    ) -> AnalysisConfig:
        """These definitions with a site operator's own event names or ad media; an empty argument changes nothing."""
        number, column, names = self.funnel_stages[-1]
        last = (number, column, tuple(completion_events) or names)
        return replace(
            self,
            funnel_stages=(*self.funnel_stages[:-1], last),
            purchase_events=tuple(purchase_events) or self.purchase_events,
            ad_media=tuple(ad_media) or self.ad_media,
        )

    @property
    def funnel_names(self) -> tuple[str, ...]:
        return tuple(n for _, _, names in self.funnel_stages for n in names)


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive range of export shard days and the period granularity."""

    start: dt.date
    end: dt.date
    period: str = PERIOD_MONTH

    def __post_init__(self) -> None:
        if self.period not in (PERIOD_MONTH, PERIOD_QUARTER):
            raise ValueError(f"period must be 'month' or 'quarter', got {self.period!r}")
        if self.start > self.end:
            raise ValueError(f"window start {self.start} is after end {self.end}")

    @property
    def start_suffix(self) -> str:
        return self.start.strftime("%Y%m%d")

    @property
    def end_suffix(self) -> str:
        return self.end.strftime("%Y%m%d")


def months_back(day: dt.date, months: int) -> dt.date:
    """Move a date back by whole months keeping the day of month.

    A day that does not exist in the target month rolls forward into the next
    month (2024-02-29 less 12 months is 2023-03-01), matching how the reports
    have always computed their window start.
    """
    total = day.year * 12 + (day.month - 1) - months
    year, month0 = divmod(total, 12)
    first = dt.date(year, month0 + 1, 1)
    return first + dt.timedelta(days=day.day - 1)


def trailing_window(as_of: dt.date | str, months: int = 12, period: str = PERIOD_MONTH) -> ReportWindow:
    """The window a scheduled run reports: `months` months back from as_of, inclusive."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return ReportWindow(months_back(as_of, months), as_of, period)


def calendar_period(day: dt.date | str, period: str = PERIOD_MONTH, which: str = "current") -> ReportWindow:
    """The whole calendar month or quarter containing `day`, or the one before it.

    Any `which` other than 'current' means the previous period; an unknown
    period raises ValueError.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if period not in (PERIOD_MONTH, PERIOD_QUARTER):
        raise ValueError(f"period must be 'month' or 'quarter', got {period!r}")
    span = 1 if period == PERIOD_MONTH else 3
    first_month = day.month if period == PERIOD_MONTH else 3 * ((day.month - 1) // 3) + 1
    start = dt.date(day.year, first_month, 1)
    if which != "current":
        start = months_back(start, span)
    end = months_back(start, -span) - dt.timedelta(days=1)
    return ReportWindow(start, end, period)
