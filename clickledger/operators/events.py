"""Parse stored events and topic messages into typed events, and encode events as messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickledger.functions import payloads
from clickledger.functions.columns import all_not_null, evaluate_once
from clickledger.functions.measures import is_track
from clickledger.functions.times import MINUTE, parse_timestamp, add_seconds
from clickledger.schema import EVENT, TRACK_COUNTS

# Maximum delay between event time and arrival for a message to count as on time.
LATENESS_LIMIT_SECONDS = 10 * MINUTE


@cache
def _event_time() -> Column:
    return evaluate_once(parse_timestamp(col("ts")))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time`, which is null if `ts` is not a valid timestamp in the expected format."""
    return events.withColumn("event_time", _event_time())


def filter_valid_clicks(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return clicks whose event time and required columns are all non-null."""
    return with_event_time(events).filter(
        is_track("click") & all_not_null("event_time", *required_cols)
    )


def encode(events: DataFrame) -> DataFrame:
    """Add each event's serialized `msg_key` and `msg_value` as string columns."""
    return events.withColumns(
        {"msg_key": payloads.encode_key(), "msg_value": payloads.encode_value()}
    )


@cache
def _decoding_steps() -> dict[str, Column]:
    """Return the column expressions that decode a payload into `event`, in dependency order."""
    payload = col("msg_value").cast("string")
    typed_fields = col("typed")
    is_well_formed = col("plain")
    raw_fields = col("sent")

    def extract_field(name: str) -> Column:
        if name in payloads.INTEGER_FIELDS:
            return when(is_well_formed, typed_fields[name]).otherwise(
                payloads.parse_strict_integer(raw_fields, name)
            )
        return when(is_well_formed, typed_fields[name]).otherwise(
            payloads.get_raw_text(raw_fields, name)
        )

    return {
        "typed": payloads.parse_typed(payload),
        "plain": payloads.is_flat_and_well_typed(payload, typed_fields),
        "sent": when(~is_well_formed, payloads.parse_raw(payload)),
        "event": evaluate_once(
            struct(*[extract_field(name).alias(name) for name in EVENT])
        ),
    }


def decode(messages: DataFrame) -> DataFrame:
    """Add the eight event fields and `event_time` to each message. Bad input never fails the job.

    A payload that is not a single UTF-8 JSON object yields all nulls. A field of the wrong type is
    null while the others are kept, and duplicate keys resolve to the last value. Well-formed flat
    messages are parsed once; only the rest fall back to the stricter, slower parser.
    """
    decoded = messages
    for name, expr in _decoding_steps().items():
        decoded = decoded.withColumn(name, expr)
    return with_event_time(decoded.select(*messages.columns, "event.*"))


def reject_reason() -> Column:
    """Return the first validation failure for a decoded message, or null if it is valid."""
    all_fields_null = coalesce(*[col(name).cast("string") for name in EVENT]).isNull()
    is_known_track = coalesce(col("custom_track").isin(*TRACK_COUNTS), lit(False))
    return (
        when(all_fields_null, "unreadable")
        .when(col("job_id").isNull(), "no_job")
        .when(col("event_time").isNull(), "bad_time")
        .when(~is_known_track, "unknown_track")
    )


def arrival_class() -> Column:
    """Classify a decoded message's arrival as 'no_time', 'early', 'timely' or 'late'."""
    return (
        when(col("event_time").isNull(), "no_time")
        .when(col("msg_time") < col("event_time"), "early")
        .when(
            col("msg_time") <= add_seconds("event_time", LATENESS_LIMIT_SECONDS),
            "timely",
        )
        .otherwise("late")
    )


def filter_on_time_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that arrived between event time and the lateness limit."""
    return decode(messages).filter(arrival_class() == "timely")


def keep_payload_if(decoded: DataFrame, condition: Column) -> DataFrame:
    """Null out the raw key and value unless `condition` holds, to keep a cached batch small."""
    return decoded.withColumns(
        {name: when(condition, col(name)) for name in ("msg_key", "msg_value")}
    )


def validate(messages: DataFrame) -> DataFrame:
    """Decode messages and add a rejection `reason`, keeping raw bytes only for rejected rows."""
    validated = decode(messages).withColumn("reason", reject_reason())
    return keep_payload_if(validated, col("reason").isNotNull())
