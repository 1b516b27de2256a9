"""Traffic reports over stored events.

Each report aggregates first, so window partition size depends on the time range covered rather
than the number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    date_diff,
    floor,
    lag,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    try_divide,
    weekday,
    zeroifnull,
)

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import (
    click_bid,
    count_track,
    sum_spend,
    track_counts,
)
from clickledger.functions.times import (
    DAY,
    HOUR,
    period_number,
    add_seconds,
    utc_date,
    utc_hour,
    utc_timestamp_literal,
)
from clickledger.operators.dimensions import build_job_company_lookup
from clickledger.operators.events import filter_valid_clicks, with_event_time
from clickledger.schema import COUNTS

HOURS_IN_WEEK = 7 * 24


def compute_job_funnels(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute clicks, conversions and applications per job, with their rates and cost."""
    qualified = col("qualified_application")
    applications = qualified + col("disqualified_application")
    return (
        events.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(*track_counts(), sum_spend(click_bid()).alias("spend"))
        .join(build_job_company_lookup(jobs), "job_id", "left")
        .select(
            "job_id",
            "company_id",
            *COUNTS,
            "spend",
            try_divide(col("conversion") * 100.0, "clicks").alias(
                "conversion_rate_pct"
            ),
            try_divide(qualified * 100.0, applications).alias("qualified_pct"),
            try_divide("spend", qualified).alias("cost_per_qualified"),
        )
    )


def aggregate_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Aggregate clicks, conversions and mean bid by publisher, weekday (1 is Monday) and hour."""
    publisher_clicks = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return (
        with_event_time(events)
        .filter(col("event_time").isNotNull())
        .groupBy(
            "publisher_id",
            (weekday(utc_date("event_time")) + 1).alias("week_day"),
            utc_hour("event_time").alias("hours"),
        )
        .agg(
            count_track("click").alias("clicks"),
            count_track("conversion").alias("conversions"),
            avg(click_bid()).alias("mean_bid"),
        )
        .withColumn("click_share", try_divide("clicks", publisher_clicks))
    )


def find_idle_jobs(
    jobs: DataFrame, events: DataFrame, as_of: str, lookback_days: int
) -> DataFrame:
    """Return jobs that existed at `as_of` and had no clicks in the preceding `lookback_days`."""
    as_of_ts = utc_timestamp_literal(as_of)
    existed = col("created_at").isNull() | (col("created_at") < as_of_ts)
    existing_jobs = (
        jobs.groupBy(col("id").alias("job_id"))
        .agg(F.min("company_id").alias("company_id"), bool_or(existed).alias("entered"))
        .filter("entered")
    )
    click_stats = (
        filter_valid_clicks(events, "job_id")
        .filter(col("event_time") < as_of_ts)
        .groupBy("job_id")
        .agg(count("*").alias("clicks"), F.max("event_time").alias("last_click"))
    )
    last_click = col("last_click")
    return (
        existing_jobs.join(click_stats, "job_id", "left")
        .filter(
            last_click.isNull()
            | (last_click < add_seconds(as_of_ts, -lookback_days * DAY))
        )
        .select(
            "job_id",
            "company_id",
            zeroifnull("clicks").alias("earlier_clicks"),
            last_click,
        )
    )


def aggregate_by_job_age(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate traffic by job age, in whole weeks from earliest creation date to event date.

    The age is negative for events before the creation date, and null if that date is unknown.
    """
    creation_times = jobs.groupBy(col("id").alias("job_id")).agg(
        F.min("created_at").alias("entered")
    )
    age_weeks = floor(date_diff("dates", utc_date("entered")) / 7).cast("int")
    return (
        with_event_time(events)
        .filter(all_not_null("job_id", "event_time"))
        .groupBy("job_id", utc_date("event_time").alias("dates"))
        .agg(*track_counts(), F.sum(click_bid()).alias("bids"))
        .join(creation_times, "job_id", "left")
        .groupBy(age_weeks.alias("age_weeks"))
        .agg(
            count_distinct("job_id").alias("jobs"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversion").alias("conversions"),
            sum_spend("bids").alias("spend"),
        )
        .withColumns(
            {
                "clicks_per_job": col("clicks") / col("jobs"),
                "cost_per_conversion": try_divide("spend", "conversions"),
            }
        )
    )


def find_stable_bid_periods(events: DataFrame) -> DataFrame:
    """Group days with clicks into periods with an unchanged modal bid, per job and publisher."""
    key_cols = ["job_id", "publisher_id"]
    mode_order = struct("clicks", -col("bid").cast("bigint"))
    daily_bids = (
        filter_valid_clicks(events, *key_cols, "bid")
        .groupBy(*key_cols, utc_date("event_time").alias("dates"), "bid")
        .agg(count("*").alias("clicks"))
        .groupBy(*key_cols, "dates")
        .agg(max_by("bid", mode_order).alias("bid"), F.sum("clicks").alias("clicks"))
    )
    key_window = Window.partitionBy(*key_cols).orderBy("dates")
    bid_changed = ~col("bid").eqNullSafe(col("previous_bid"))
    return (
        daily_bids.withColumn("previous_bid", lag("bid").over(key_window))
        .withColumn("period", F.sum(bid_changed.cast("int")).over(key_window))
        .groupBy(*key_cols, "period")
        .agg(
            F.min("dates").alias("first_date"),
            F.max("dates").alias("last_date"),
            F.min("bid").alias("bid"),
            F.sum("clicks").alias("clicks"),
            min_by("previous_bid", "dates").alias("previous_bid"),
        )
        .drop("period")
    )


def detect_click_spikes(events: DataFrame, min_clicks: int, factor: float) -> DataFrame:
    """Find hours when a campaign's clicks exceed `factor` times its trailing 7-day hourly mean."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("hour_number")

    def sum_clicks_until(hours_ago: int) -> Column:
        running_window = campaign_window.rangeBetween(
            Window.unboundedPreceding, -hours_ago
        )
        return zeroifnull(F.sum("clicks").over(running_window))

    hour_start = timestamp_seconds(col("hour_number") * HOUR)
    weekly_click_rate = col("clicks") * HOURS_IN_WEEK
    return (
        filter_valid_clicks(events, "campaign_id")
        .groupBy("campaign_id", period_number("event_time", HOUR).alias("hour_number"))
        .agg(count("*").alias("clicks"), sum_spend("bid").alias("spend"))
        .withColumns(
            {
                "prior_clicks": sum_clicks_until(1)
                - sum_clicks_until(HOURS_IN_WEEK + 1),
                "age": col("hour_number") - F.min("hour_number").over(campaign_window),
            }
        )
        .filter(col("age") >= HOURS_IN_WEEK)
        .filter(
            (col("clicks") >= min_clicks)
            & (weekly_click_rate > col("prior_clicks") * factor)
        )
        .select(
            "campaign_id",
            utc_date(hour_start).alias("dates"),
            utc_hour(hour_start).alias("hours"),
            "clicks",
            "spend",
            "prior_clicks",
            try_divide(weekly_click_rate, "prior_clicks").alias("spike_ratio"),
        )
    )
