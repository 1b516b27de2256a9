"""Extract the timestamp and node ID from version 1 UUIDs (RFC 9562, section 5.1)."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, conv, lit, lower

TIME_UUID_PATTERN = (
    r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)

# UUID timestamps count 100-nanosecond ticks since 1582-10-15.
TICKS_PER_SECOND = 10_000_000
UUID_EPOCH_OFFSET_SECONDS = 12_219_292_800


def is_time_uuid(text: Column) -> Column:
    """Check whether a string is a hyphenated version 1 UUID (case-insensitive)."""
    return text.rlike(TIME_UUID_PATTERN)


def uuid_to_unix_seconds(uuid: Column) -> Column:
    """Return the timestamp of a version 1 UUID in whole seconds since the Unix epoch."""
    time_high = uuid.substr(16, 3)
    time_mid = uuid.substr(10, 4)
    time_low = uuid.substr(1, 8)
    ticks = conv(concat(time_high, time_mid, time_low), 16, 10).cast("bigint")
    return (
        call_function("div", ticks, lit(TICKS_PER_SECOND)) - UUID_EPOCH_OFFSET_SECONDS
    )


def uuid_node(uuid: Column) -> Column:
    """Return the node ID (the generating host) of a version 1 UUID as lowercase hex."""
    return lower(uuid.substr(25, 12))
