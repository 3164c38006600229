"""Operator configuration: periods, thresholds and window lengths."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from burstlens.functions.time import (
    EPOCH,
    HOUR,
    as_utc,
    bin_index,
    bin_start,
    floor_hour,
    instant,
)

DOMAIN = "en.wiki.example"
ARTICLE_NAMESPACE = 0
LOOKBACK = timedelta(hours=16)


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        next_month = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        return cls(datetime(year, month, 1, tzinfo=UTC), next_month)

    @property
    def first_hour(self) -> datetime:
        return floor_hour(self.start)

    @property
    def hours(self) -> int:
        """The number of clock hours that overlap the period."""
        return math.ceil((self.end - self.first_hour) / HOUR)

    def holds(self, time_col: str = "event_timestamp") -> Column:
        """Return a predicate for timestamps in the period that can be pushed down to the scan."""
        timestamp = F.expr(time_col)
        return (timestamp >= instant(self.start)) & (timestamp < instant(self.end))


@dataclass(frozen=True)
class Bins:
    """Tumbling time bins of a fixed ``width``, aligned to ``origin``. Hourly by default."""

    width: timedelta = HOUR
    origin: datetime = EPOCH

    def start(self, time_col: str = "event_timestamp") -> Column:
        return bin_start(time_col, self.width, self.origin)

    def number(self, time_col: str = "event_timestamp") -> Column:
        return bin_index(time_col, self.width, self.origin)


@dataclass(frozen=True)
class BurstRule:
    """Minimum revision and editor counts for a page-hour to qualify as a burst."""

    min_revs: int = 15
    min_editors: int = 2

    def holds(self, revs_col: str = "rev_cnt", editors_col: str = "user_cnt") -> Column:
        """Return a predicate that is true when both count columns meet their thresholds."""
        return F.expr(
            f"{revs_col} >= {self.min_revs:d} AND {editors_col} >= {self.min_editors:d}"
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Window settings for feature computation.

    ``window_hours`` is both the rolling window length and the exponential weighting span. Peak
    intensity is the maximum activity over ``peak_slots`` consecutive slots of ``slot_minutes``
    each. ``title_year`` is the year to match in titles; it defaults to the year of each page-hour,
    so reruns are reproducible. With ``first_after_warm_up``, if a page is hot before a full window
    is available, a live run computes its features at its next hot hour instead of dropping it.
    """

    window_hours: int = 6
    slot_minutes: int = 1
    peak_slots: int = 10
    title_year: int | None = None
    first_after_warm_up: bool = False

    def __post_init__(self) -> None:
        if self.window_hours < 4:
            raise ValueError(
                "window_hours must be at least 4, the fewest values with a kurtosis"
            )
        if self.slot_minutes < 1 or 60 % self.slot_minutes:
            raise ValueError("slot_minutes must divide an hour")
        if self.peak_slots < 1:
            raise ValueError("peak_slots must be at least 1")

    def warmed_up(self, period: Period) -> datetime:
        """Return the first hour in the period with a full trailing window."""
        return period.first_hour + (self.window_hours - 1) * HOUR
