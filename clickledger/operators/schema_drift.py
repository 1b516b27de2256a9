"""Detect schema drift in payloads and recover the affected values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
)

from clickledger.functions import payloads
from clickledger.functions.columns import evaluate_once
from clickledger.functions.times import (
    format_timestamp,
    parse_iso_timestamp,
    parse_timestamp,
)
from clickledger.schema import ARRIVAL_ORDER, EVENT


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times per field and JSON type.

    Most messages share a schema, so they are aggregated by schema before exploding into fields.
    """
    payload = col("msg_value").cast("string")
    schema_counts = (
        messages.filter(payloads.is_json_object(payload))
        .groupBy(payloads.mask_json_values(payload).alias("outline"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("shape", evaluate_once(payloads.infer_field_types(col("outline"))))
        .withColumn("names_from_end", reverse(col("shape.field_name")))
    )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position("names_from_end", field["field_name"])
            == size("shape") - index
        )

    def mark_missing(name: Column) -> Column:
        return struct(name.alias("field_name"), lit("missing").alias("json_kind"))

    present_fields = F.filter("shape", is_last_occurrence)
    missing_fields = transform(
        array_except(lit(list(EVENT)), "names_from_end"), mark_missing
    )
    return (
        schema_counts.select(
            "messages",
            "first_seen",
            "last_seen",
            inline(concat(present_fields, missing_fields)),
        )
        .groupBy(
            "field_name", "json_kind", col("field_name").isin(*EVENT).alias("declared")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def repaired_events(messages: DataFrame) -> DataFrame:
    """Return events repaired by coercing a quoted number, a whole float (4.0) or an ISO timestamp.

    Each row includes its message ID, `event_time` and a `repaired_fields` count.
    """
    payload = col("msg_value").cast("string")
    typed_fields = col("typed")
    raw_fields = col("sent")
    has_valid_ts = parse_timestamp(typed_fields["ts"]).isNotNull()
    coerced_values = {
        name: payloads.parse_lenient_integer(raw_fields, name)
        for name in payloads.INTEGER_FIELDS
    }
    well_typed = {
        name: payloads.is_json_integer(raw_fields, name)
        for name in payloads.INTEGER_FIELDS
    }
    coerced_values["event_time"] = parse_iso_timestamp(col("sent_ts"))
    well_typed["event_time"] = parse_timestamp(col("sent_ts")).isNotNull()
    repair_count = sum(
        (col(name).isNotNull() & ~well_typed[name]).cast("int")
        for name in coerced_values
    )
    text_values = {
        name: payloads.get_raw_text(raw_fields, name) for name in payloads.TEXT_FIELDS
    }
    recovered = struct(
        *[value.alias(name) for name, value in (coerced_values | text_values).items()]
    )
    return (
        messages.withColumn("typed", evaluate_once(payloads.parse_typed(payload)))
        .filter(
            ~(payloads.is_flat_and_well_typed(payload, typed_fields) & has_valid_ts)
        )
        .withColumn("sent", evaluate_once(payloads.parse_raw(payload)))
        .filter(raw_fields.isNotNull())
        .withColumn("sent_ts", evaluate_once(text_values["ts"]))
        .withColumn("recovered", evaluate_once(recovered))
        .select("*", "recovered.*")
        .withColumn("repaired_fields", repair_count)
        .filter(col("repaired_fields") > 0)
        .withColumn("ts", coalesce(format_timestamp("event_time"), "ts"))
        .select(*ARRIVAL_ORDER, *EVENT, "event_time", "repaired_fields")
    )
