"""Date and timestamp expressions. The session time zone must be UTC (see ``session.require_utc``).

Stored tables and results use TIMESTAMP_NTZ. Each cast between it and TIMESTAMP requires a calendar
conversion, so parsed values remain TIMESTAMP until ``to_timestamp_ntz`` is applied on output. Every
expression here accepts either type.
"""

from datetime import date, timedelta

from larkhouse.functions.sql import all_of, literal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

# Spark's cast alone would also accept year-only strings, time-only strings and named time zones.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d(?::?\d\d)?+)?+\z"


def epoch_to_utc(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return f"IF({seconds} >= {_FIRST_SECOND} AND {seconds} <= {_LAST_SECOND}, timestamp_seconds({seconds}), NULL)"


def iso_to_utc(text: str) -> str:
    """Parse an ISO 8601 timestamp, applying its UTC offset if present; null if invalid."""
    # Stripping a zero offset does not change the result and saves the cast a time zone lookup per row.
    timestamp = f"try_cast(replace(trim({text}), '+00:00') AS timestamp)"
    return (
        f"IF(trim({text}) RLIKE {literal(_ISO_TIMESTAMP_PATTERN)}, {timestamp}, NULL)"
    )


def epoch_near_dates(
    seconds: str, start: date | None, end: date | None, margin: timedelta
) -> str:
    """Build a pushdown predicate for epoch seconds in an inclusive UTC date range, widened by ``margin``."""
    epoch = date(1970, 1, 1)
    lower = [f"{seconds} >= {(start - epoch - margin) // SECOND}L"] if start else []
    return all_of(
        lower
        + ([f"{seconds} < {(end - epoch + DAY + margin) // SECOND}L"] if end else [])
    )


def epoch_on_local_dates(
    seconds: str, start: date | None, end: date | None, zone: str
) -> str:
    """Check whether epoch seconds fall in a date range in ``zone``. Only values near the bounds need conversion."""
    local_date = f"to_date({utc_to_local(epoch_to_utc(seconds), zone)})"
    in_date_range = f"{local_date} BETWEEN {literal(start or date.min)} AND {literal(end or date.max)}"
    return f"({epoch_near_dates(seconds, start, end, -DAY)} OR {in_date_range})"


def iso_near_dates(
    text: str, start: date | None, end: date | None, margin: timedelta
) -> str:
    """Build a pushdown predicate for ISO strings dated within ``margin`` of a range. May match extra rows."""
    lower = (
        [f"{text} >= '{start - margin - DAY}'"]
        if start and start - date.min > margin + DAY
        else []
    )
    upper = (
        [f"{text} < '{end + margin + 2 * DAY}'"]
        if end and date.max - end > margin + 2 * DAY
        else []
    )
    return f"({all_of(lower + upper)} OR startswith({text}, ' '))"


def to_timestamp_ntz(timestamp: str) -> str:
    """Cast a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"CAST({timestamp} AS timestamp_ntz)"


def utc_to_local(timestamp: str, zone: str) -> str:
    """Convert UTC to local time in ``zone``. Two instants map to the same value during a DST overlap."""
    # Unlike convert_timezone, from_utc_timestamp resolves a constant zone once instead of per row.
    return to_timestamp_ntz(
        f"from_utc_timestamp(CAST({timestamp} AS timestamp), {literal(zone)})"
    )


def local_to_utc(timestamp: str, zone: str) -> str:
    """Convert local time in ``zone`` to UTC. Times in a DST overlap or gap use the offset before the transition."""
    return f"to_utc_timestamp(CAST({timestamp} AS timestamp), {literal(zone)})"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to epoch microseconds."""
    return f"unix_micros(CAST({timestamp} AS timestamp))"


def time_bucket_index(timestamp: str, width: timedelta) -> str:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains a timestamp."""
    seconds = f"unix_seconds(CAST({timestamp} AS timestamp))"
    return (
        seconds if width == SECOND else f"floor({seconds} / {to_whole_seconds(width)})"
    )


def time_bucket_start(bucket_index: str, width: timedelta) -> str:
    """Return the start of a ``time_bucket_index`` bucket as TIMESTAMP_NTZ."""
    return to_timestamp_ntz(
        f"timestamp_seconds(({bucket_index}) * {to_whole_seconds(width)})"
    )


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds from ``start`` to ``end``, truncated towards zero."""
    return f"(({to_micros(end)} - {to_micros(start)}) DIV 1000000)"


def days_between(start: str, end: str) -> str:
    """Return the difference in calendar days, so 23:59 to 00:01 counts as one day."""
    return f"datediff(CAST({end} AS date), CAST({start} AS date))"


def to_whole_seconds(duration: timedelta) -> int:
    """Convert a duration to seconds, raising ``ValueError`` unless the result is a positive integer."""
    if duration < SECOND or duration % SECOND:
        raise ValueError(
            f"expected a whole, positive number of seconds, not {duration}"
        )
    return duration // SECOND
