"""Date and time expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# yyyy-MM-dd and HH:mm:ss in ASCII digits. Year 0000 is invalid.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"

# The length of 'yyyy-MM-dd HH:mm:ss', and its separators keyed by 1-based position.
TIMESTAMP_BYTES = 19
TIMESTAMP_SEPARATORS = {5: b"-", 8: b"-", 11: b" ", 14: b":", 17: b":"}


def _parse_as_utc(text: Column) -> Column:
    return timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz")))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict 'yyyy-MM-dd HH:mm:ss' string as a UTC timestamp, or return null if invalid.

    Spark's cast validates the digits and the calendar date, but also accepts padding, signs, short
    fields and time zones. Checking the separators and both ends of the string rejects those at a
    fraction of the cost of a regular expression.
    """
    raw_bytes = text.cast("binary")
    separators = concat(
        *[raw_bytes.substr(position, 1) for position in TIMESTAMP_SEPARATORS]
    )
    is_well_formed = (
        (length(raw_bytes) == TIMESTAMP_BYTES)
        & (separators == lit(b"".join(TIMESTAMP_SEPARATORS.values())))
        & (text >= "0001")
        & raw_bytes.substr(TIMESTAMP_BYTES, 1).between(lit(b"0"), lit(b"9"))
    )
    return when(is_well_formed, _parse_as_utc(text))


def parse_iso_timestamp(text: Column) -> Column:
    """Like `parse_timestamp`, but allows 'T', fractional seconds (truncated) and a trailing 'Z'."""
    is_well_formed = text.rlike(rf"\A{DATE_PATTERN}[T ]{TIME_PATTERN}(?:\.\d+)?Z?\z")
    return when(is_well_formed, _parse_as_utc(text.substr(1, TIMESTAMP_BYTES)))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    since_epoch = make_dt_interval(secs=unix_seconds(timestamp))
    return (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def utc_now_string() -> str:
    """Return the current UTC time as 'yyyy-MM-dd HH:mm:ss'."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def utc_timestamp_literal(text: str) -> Column:
    """Convert an ISO date or datetime to a timestamp literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds` since the Unix epoch."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp, preserving microsecond precision."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * 1_000_000
    )
