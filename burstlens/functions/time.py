"""Binning, parsing and formatting of UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's casts accept partial and padded timestamps, so validate the format before casting.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DUMP_TIME = rf"^{_DATE} \d\d:\d\d:\d\d(\.\d+)?\z"
_ISO_TIME = rf"^{_DATE}T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_hour(moment: datetime) -> datetime:
    return as_utc(moment).replace(minute=0, second=0, microsecond=0)


def to_micros(moment: datetime) -> int:
    return (as_utc(moment) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def instant(moment: datetime) -> Column:
    """Return a timestamp literal independent of the Python and Spark session time zones."""
    return F.expr(f"timestamp_micros({to_micros(moment)}L)")


def bin_start(
    time_col: str, width: timedelta = HOUR, origin: datetime = EPOCH
) -> Column:
    """Floor ``time_col`` to the start of its bin, with bins aligned to ``origin``."""
    offset = f"pmod(unix_micros({time_col}) - ({to_micros(origin)}L), {_bin_width_micros(width)}L)"
    return F.expr(f"timestamp_micros(unix_micros({time_col}) - {offset})")


def bin_index(
    time_col: str, width: timedelta = HOUR, origin: datetime = EPOCH
) -> Column:
    """Return the zero-based bin index of ``time_col`` from ``origin``; negative before it."""
    elapsed = f"(unix_micros({time_col}) - ({to_micros(origin)}L))"
    width_micros = _bin_width_micros(width)
    return F.expr(f"({elapsed} - pmod({elapsed}, {width_micros}L)) div {width_micros}L")


def is_within_max_delay(time_col: str, start_col: str, max_delay: timedelta) -> Column:
    """Check whether ``time_col`` is at most ``max_delay`` after ``start_col``."""
    return F.expr(
        f"unix_micros({time_col}) - unix_micros({start_col}) <= {max_delay // MICROSECOND}L"
    )


def utc_date(time_col: str) -> Column:
    return F.expr(f"CAST({_to_utc_ntz(time_col)} AS date)")


def format_utc_timestamp(
    time_col: str, separator: str = "T", zone: str = "Z", millis: bool = False
) -> Column:
    """Format a timestamp as ISO 8601, truncated to seconds or milliseconds."""
    whole_seconds = _to_utc_ntz(f"timestamp_seconds(unix_seconds({time_col}))")
    text = f"replace(CAST({whole_seconds} AS string), ' ', '{separator}')"
    if millis:
        text += f" || '.' || lpad(CAST(pmod(unix_millis({time_col}), 1000) AS string), 3, '0')"
    return F.expr(f"{text} || '{zone}'")


def parse_dump_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as a UTC timestamp; null if invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_DUMP_TIME}', try_cast({text} || 'Z' AS timestamp), NULL)"
    )


def parse_iso_time(text: str) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset; null if invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_ISO_TIME}', try_cast({text} AS timestamp), NULL)"
    )


def _to_utc_ntz(time_col: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({time_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def _bin_width_micros(width: timedelta) -> int:
    if width <= timedelta(0):
        raise ValueError(f"a bin width must be positive, got {width}")
    return width // MICROSECOND
