"""Hourly aggregation shared by batch and streaming jobs.

Events are first aggregated into additive metrics (`schema.ADDITIVE_METRICS`), which can be summed
at any grain. Mean bid and spend are derived from them last.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    ifnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from clickledger.functions.measures import click_bid, rounded_ratio, total, track_counts
from clickledger.functions.times import utc_date, utc_hour, utc_now_string
from clickledger.operators.dimensions import with_company
from clickledger.schema import HOUR_KEY, ADDITIVE_METRICS

# Values of the `sources` column, identifying which pipeline wrote a fact row.
STREAM_SOURCE = "Kafka-Streaming"
BACKFILL_SOURCE = "Batch-Backfill"


@cache
def _metric_aggregations() -> list[Column]:
    return [
        count("*").alias("messages"),
        *track_counts(),
        total(click_bid()).alias("bid_sum"),
        count(click_bid()).alias("bid_count"),
    ]


@cache
def _date_hour_columns() -> dict[str, Column]:
    return {"dates": utc_date("event_time"), "hours": utc_hour("event_time")}


@cache
def _bid_measures() -> dict[str, Column]:
    bid_sum = col("bid_sum")
    bid_count = col("bid_count")
    return {
        "spend_hour": when(bid_count != 0, bid_sum.cast("double")),
        "bid_set": rounded_ratio(bid_sum, bid_count),
    }


def with_hour(events: DataFrame) -> DataFrame:
    """Add the `dates` and `hours` columns, derived from the event time."""
    return events.withColumns(_date_hour_columns())


@cache
def hour_key_text() -> Column:
    """Serialize the hour key as a non-null string that is unique per key."""
    return concat_ws(
        "/", *[ifnull(col(name).cast("string"), lit("")) for name in HOUR_KEY]
    )


def aggregate_hourly(events: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate metrics per hour key, including events with any track or a null event time."""
    return (
        with_hour(events).groupBy(*HOUR_KEY, *extra_keys).agg(*_metric_aggregations())
    )


def aggregate_hourly_with_watermark(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Aggregate a stream by hour, closing each hour and evicting its state as the watermark passes.

    The grouping must include a time window. Grouping by date and hour alone would lose the
    watermark: nothing would be dropped and the state would grow unbounded.
    """
    # The initial watermark is the Unix epoch; clamp earlier times so they are not treated as late.
    clamped_time = when(unix_seconds("event_time") < 0, timestamp_seconds(lit(0)))
    return (
        with_hour(events)
        .withColumn("clock", coalesce(clamped_time, "event_time"))
        .withWatermark("clock", f"{delay_seconds} seconds")
        .groupBy(window("clock", "1 hour"), *HOUR_KEY)
        .agg(*_metric_aggregations())
        .drop("window")
    )


def merge_hourly_aggregates(aggregates: DataFrame) -> DataFrame:
    """Sum partial aggregates per hour key."""
    return aggregates.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_METRICS]
    )


def with_bid_measures(aggregates: DataFrame) -> DataFrame:
    """Add `spend_hour` and `bid_set`, the sum and mean of click bids; null if there are no bids."""
    return aggregates.withColumns(_bid_measures())


def fact_rows(aggregates: DataFrame, jobs: DataFrame, source: str) -> DataFrame:
    """Build fact rows by adding bid measures, company, source and update time to aggregates."""
    audit_cols = {"sources": lit(source), "updated_at": lit(utc_now_string())}
    return with_company(with_bid_measures(aggregates), jobs).withColumns(audit_cols)
