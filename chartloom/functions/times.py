"""Helpers for ages, durations and ISO 8601 strings. The session time zone is UTC."""

from datetime import UTC, datetime

from chartloom.functions.sql import literal

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel in epoch microseconds: later than any timestamp, but small enough to subtract without overflow.
END_OF_TIME = 2**62

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_FULL_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_INSTANT_PATTERN = (
    _DATE_PREFIX_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: str) -> str:
    """Parse a timestamp with a full date, time and zone offset; return null for anything else."""
    return f"try_to_timestamp(regexp_extract({text}, {literal(_INSTANT_PATTERN)}, 0))"


def parse_date(text: str) -> str:
    """Parse a `YYYY-MM-DD` date; return null for partial or invalid dates and any other format."""
    return f"date(try_to_timestamp(regexp_extract({text}, {literal(_FULL_DATE_PATTERN)}, 0)))"


def format_iso_seconds(timestamp: str) -> str:
    """`2025-01-31T09:05:00Z`, with any fraction cut."""
    return f"""date_format({timestamp}, "yyyy-MM-dd'T'HH:mm:ss'Z'")"""


def format_iso_instant(timestamp: str) -> str:
    """Format a timestamp like `format_iso_seconds`, but keep nonzero microseconds."""
    with_micros = f"""date_format({timestamp}, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")"""
    return f"IF(unix_micros({timestamp}) % {SECOND} = 0, {format_iso_seconds(timestamp)}, {with_micros})"


def format_utc(dt: datetime, suffix: str = "Z") -> str:
    """Format a Python datetime as an ISO 8601 UTC string with second precision, followed by `suffix`."""
    utc_dt = dt.astimezone(UTC) if dt.tzinfo else dt
    return f"{utc_dt:%Y-%m-%dT%H:%M:%S}{suffix}"


def age_months(birth: str, at: str) -> str:
    """Return the age in completed calendar months, clamped at 0, or null if either input is null."""
    return f"int(IF({at} < {birth}, 0, timestampdiff(MONTH, {birth}, {at})))"


def age_years(birth: str, at: str) -> str:
    """Return the age in completed years, clamped at 0, or null if either input is null."""
    return f"int({age_months(birth, at)} div 12)"


def elapsed(start: str, stop: str, unit: int) -> str:
    """Return the unrounded duration from `start` to `stop`, in a unit such as `HOUR`."""
    return f"((unix_micros({stop}) - unix_micros({start})) / {unit})"


def end_micros(stop: str) -> str:
    """Return the end of an interval in epoch microseconds, or `END_OF_TIME` if it is open-ended."""
    return f"coalesce(unix_micros({stop}), {END_OF_TIME})"
