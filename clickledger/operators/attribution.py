"""Attribute conversions to earlier clicks without a many-to-many join.

Event times have one-second precision. Events are aggregated to one row per key and second, then
bucketed into periods of the lookback length. Each window partition holds one period plus rows
carried over from the previous one, so its size is bounded regardless of a job's traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    last,
    lead,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from clickledger.functions.columns import all_not_null, nulls_last_sort_key
from clickledger.functions.measures import is_track
from clickledger.functions.times import MINUTE, period_number, add_seconds
from clickledger.operators.events import with_event_time
from clickledger.operators.keyed import join_lookup


def attribute_last_click(events: DataFrame, lookback_seconds: int) -> DataFrame:
    """Attribute each conversion to its job's latest click in the preceding `lookback_seconds`.

    Ties within the same second are broken by lowest publisher id, then lowest bid.
    """
    timestamped = with_event_time(events)
    per_second = _find_last_clicks_in_period(timestamped, lookback_seconds)
    # Only a period's last click can be credited with a conversion in the next period.
    carry = col("ends_period") & col("click").isNotNull()
    period_window = Window.partitionBy("job_id", "period").orderBy("event_time")
    attributed = (
        _in_own_and_next_period(per_second, lookback_seconds, carry)
        .filter(col("converts") | col("carried"))
        .withColumn("click", last("click", ignorenulls=True).over(period_window))
        .filter(~col("carried"))
        .filter(col("event_time") <= add_seconds("click.event_time", lookback_seconds))
        .select("job_id", "event_time", "click")
    )
    output_cols = ["create_time", "job_id", "publisher_id", "event_time"]
    conversions = timestamped.filter(is_track("conversion")).select(*output_cols)
    return join_lookup(conversions, attributed, ["job_id", "event_time"]).select(
        *output_cols,
        col("click.event_time").alias("click_time"),
        col("click.publisher_id").alias("click_publisher_id"),
        col("click.bid").alias("click_bid"),
    )


def credit_by_window(
    attributed: DataFrame, windows_minutes: Sequence[int]
) -> DataFrame:
    """Count each publisher's `attribute_last_click` conversions within shorter lookback windows."""

    def build_window_metrics(minutes: int) -> Column:
        retained = count_if(
            col("event_time") <= add_seconds("click_time", minutes * MINUTE)
        )
        return struct(
            lit(minutes).alias("window_minutes"),
            retained.alias("conversions"),
            (retained / count("*")).alias("kept_share"),
        )

    return (
        attributed.filter(col("click_time").isNotNull())
        .groupBy("click_publisher_id")
        .agg(array(*map(build_window_metrics, windows_minutes)).alias("windows"))
        .select(col("click_publisher_id").alias("publisher_id"), inline("windows"))
    )


def with_recent_clicks(
    conversions: DataFrame, clicks: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Add `matched_clicks` and `last_click_time` for each conversion's job and publisher.

    `clicks` is pre-aggregated: its `clicks` column holds the click count for each row.
    """
    join_keys = ["job_id", "publisher_id", "event_time"]
    per_second = (
        clicks.select(*join_keys, "clicks")
        .unionByName(conversions.select(*join_keys), allowMissingColumns=True)
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            F.sum("clicks").alias("clicks"),
            bool_or(col("clicks").isNull()).alias("converts"),
        )
        .withColumn("second", unix_seconds("event_time"))
    )
    has_clicks = col("clicks").isNotNull()
    running_window = Window.partitionBy("job_id", "publisher_id", "period").orderBy(
        "second"
    )
    # Subtract two running sums, because a sliding frame would be recomputed for every row.
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -lookback_seconds - 1
    )
    matched_clicks = F.sum("clicks").over(running_window) - zeroifnull(
        F.sum("clicks").over(expired_window)
    )
    last_click_time = F.max(when(has_clicks, col("event_time"))).over(running_window)
    matches = (
        _in_own_and_next_period(per_second, lookback_seconds, has_clicks)
        .withColumns(
            {"matched_clicks": matched_clicks, "last_click_time": last_click_time}
        )
        .filter(col("converts") & ~col("carried") & (col("matched_clicks") > 0))
        .select(*join_keys, "matched_clicks", "last_click_time")
    )
    return join_lookup(conversions, matches, join_keys).fillna(
        0, subset=["matched_clicks"]
    )


def _find_last_clicks_in_period(timestamped: DataFrame, length: int) -> DataFrame:
    """Group clicks and conversions by job and second, and forward-fill `click` in each period.

    `converts` flags seconds with a conversion; `ends_period` flags a job's last row in a period.
    """
    tiebreaker = struct(
        *nulls_last_sort_key("publisher_id"), *nulls_last_sort_key("bid")
    )
    event_time = timestamp_seconds("second")
    partition_keys = ["job_id", period_number(event_time, length)]
    per_second = (
        timestamped.filter(all_not_null("job_id", "event_time"))
        .filter(is_track("click") | is_track("conversion"))
        .groupBy("job_id", unix_seconds("event_time").alias("second"))
        .agg(
            F.min(when(is_track("click"), tiebreaker)).alias("click"),
            bool_or(is_track("conversion")).alias("converts"),
        )
        .withColumn("clicked", col("click").isNotNull())
        .select(
            "job_id", "second", "click.publisher_id", "click.bid", "clicked", "converts"
        )
        # Repartition first: the window's implicit shuffle would also move its derived columns.
        .repartition(*partition_keys)
    )
    period_window = Window.partitionBy(*partition_keys).orderBy("second")
    click = struct(event_time.alias("event_time"), "publisher_id", "bid")
    return per_second.select(
        "job_id",
        event_time.alias("event_time"),
        "converts",
        last(when(col("clicked"), click), ignorenulls=True)
        .over(period_window)
        .alias("click"),
        lead("second").over(period_window).isNull().alias("ends_period"),
    )


def _in_own_and_next_period(
    seconds: DataFrame, length: int, carry: Column
) -> DataFrame:
    """Assign each row a `period` and copy rows matching `carry` to the next, flagged `carried`."""
    carried_flags = when(carry, lit([False, True])).otherwise(lit([False]))
    period = period_number("event_time", length) + col("carried").cast("int")
    return seconds.withColumn("carried", explode(carried_flags)).withColumn(
        "period", period
    )
