"""Event delivery checks: deduplication, store and topic reconciliation, and clock skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_seconds,
    when,
)

from clickledger.functions.measures import click_bid, is_track, sum_spend, total
from clickledger.functions.times import utc_date
from clickledger.functions.uuids import is_time_uuid, uuid_node, uuid_to_unix_seconds
from clickledger.operators.dimensions import build_job_company_lookup
from clickledger.operators.events import with_event_time
from clickledger.operators.hourly import with_hour
from clickledger.operators.keyed import first_per_key, join_lookup
from clickledger.schema import ARRIVAL_ORDER, EVENT, HOUR_KEY, TYPED_EVENT
from clickledger.session import materialize


def _union_events_and_messages(
    stored_events: DataFrame, topic_events: DataFrame
) -> DataFrame:
    """Union stored events with decoded messages, flagging the source with `is_message`."""
    stored_rows = with_event_time(stored_events).select(
        *TYPED_EVENT, lit(False).alias("is_message")
    )
    return stored_rows.unionByName(
        topic_events.select(*TYPED_EVENT, lit(True).alias("is_message"))
    )


def reconcile_deliveries_by_date(
    stored_events: DataFrame, topic_events: DataFrame
) -> DataFrame:
    """Count events per date found in the store, the topic or both, along with redeliveries."""
    events = (
        _union_events_and_messages(stored_events, topic_events)
        .filter(col("create_time").isNotNull())
        .groupBy("create_time")
        .agg(
            utc_date(F.min("event_time")).alias("dates"),
            bool_or(~col("is_message")).alias("is_stored"),
            count_if("is_message").alias("messages"),
        )
    )
    is_stored = col("is_stored")
    message_count = col("messages")
    return events.groupBy("dates").agg(
        count_if(is_stored & (message_count > 0)).alias("in_both"),
        count_if(message_count == 0).alias("only_stored"),
        count_if(~is_stored).alias("only_on_topic"),
        count_if(message_count > 1).alias("resent_events"),
        total(when(message_count > 1, message_count - 1)).alias("surplus_messages"),
    )


def compare_hourly_totals(
    stored_events: DataFrame, topic_events: DataFrame
) -> DataFrame:
    """Return hourly keys whose store and topic totals differ, for hours present in both."""

    def build_metrics(source: str, is_source: Column) -> list[Column]:
        return [
            count_if(is_source).alias(f"{source}_events"),
            count_if(is_source & is_track("click")).alias(f"{source}_clicks"),
            count_if(is_source & is_track("conversion")).alias(f"{source}_conversions"),
            sum_spend(when(is_source, click_bid())).alias(f"{source}_spend"),
        ]

    is_message = col("is_message")
    stored_metrics = build_metrics("stored", ~is_message)
    topic_metrics = build_metrics("topic", is_message)
    hourly_totals = materialize(
        with_hour(
            _union_events_and_messages(stored_events, topic_events).filter(
                col("event_time").isNotNull()
            )
        )
        .groupBy(*HOUR_KEY)
        .agg(
            *stored_metrics,
            *topic_metrics,
            (struct(*stored_metrics) != struct(*topic_metrics)).alias("differs"),
        )
    )
    shared_hours = (
        hourly_totals.groupBy("dates", "hours")
        .agg(
            ((F.max("stored_events") > 0) & (F.max("topic_events") > 0)).alias("shared")
        )
        .filter("shared")
    )
    mismatches = hourly_totals.filter("differs").drop("differs")
    return join_lookup(mismatches, shared_hours, ["dates", "hours"], "left_semi")


def deduplicate_stored_events(events: DataFrame) -> DataFrame:
    """Keep the first row per non-null `create_time`, ordered by the other event fields."""
    order = [asc_nulls_last(name) for name in EVENT if name != "create_time"]
    keyed = events.filter(col("create_time").isNotNull())
    return first_per_key(keyed, ["create_time"], order)


def deduplicate_topic_events(events: DataFrame) -> DataFrame:
    """Keep the first decoded message to arrive for each non-null `create_time`."""
    keyed = events.filter(col("create_time").isNotNull())
    return first_per_key(keyed, ["create_time"], ARRIVAL_ORDER)


def compute_duplicate_charges(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute each company's clicks and spend, and the portion due to duplicate clicks.

    Rows with a null `create_time` could be distinct clicks, so they never count as duplicates.
    """
    row_count = col("copies")
    duplicate_count = when(col("create_time").isNotNull(), row_count - 1)
    per_job = (
        events.filter(is_track("click"))
        .groupBy(*EVENT)
        .agg(count("*").alias("copies"))
        .groupBy("job_id")
        .agg(
            F.sum(row_count).alias("clicks"),
            F.sum(row_count * col("bid")).alias("bids"),
            F.sum(duplicate_count).alias("surplus_clicks"),
            F.sum(duplicate_count * col("bid")).alias("surplus_bids"),
        )
    )
    return (
        per_job.join(build_job_company_lookup(jobs), "job_id", "left")
        .groupBy("company_id")
        .agg(
            total("clicks").alias("clicks"),
            sum_spend("bids").alias("spend"),
            total("surplus_clicks").alias("surplus_clicks"),
            sum_spend("surplus_bids").alias("surplus_spend"),
        )
    )


def compute_clock_offsets(events: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Compute the offset between each producer's wall clock and its UUID timestamps.

    The median is exact, computed from a histogram with one row per distinct offset.
    """
    uuid = col("create_time")
    offset = unix_seconds("event_time") - uuid_to_unix_seconds(uuid)
    histogram = (
        with_event_time(events)
        .filter(col("event_time").isNotNull() & is_time_uuid(uuid))
        .groupBy(uuid_node(uuid).alias("producer_node"), offset.alias("offset"))
        .agg(count("*").alias("events"))
    )
    running_window = Window.partitionBy("producer_node").orderBy("offset")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_upper_half = F.sum("events").over(running_window) * 2 >= F.sum("events").over(
        full_window
    )
    return (
        histogram.withColumn("upper_half", is_upper_half)
        .groupBy("producer_node")
        .agg(
            F.sum("events").alias("event_rows"),
            F.min("offset").alias("min_offset_s"),
            F.min(when(col("upper_half"), col("offset"))).alias("median_offset_s"),
            F.max("offset").alias("max_offset_s"),
        )
        .withColumn("clock_wrong", F.abs("median_offset_s") > tolerance_seconds)
    )
