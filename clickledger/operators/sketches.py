"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_millis,
    when,
    xxhash64,
)

from clickledger.functions.times import utc_date
from clickledger.operators.events import filter_valid_clicks

# HyperLogLog with 2^13 registers: at most 8 KB, and a standard error of about 1.2%.
DISTINCT_PRECISION = 13

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# This many counters per potential heavy hitter keeps the count error below 10% of the share
# threshold. Reporting at 75% of the threshold then gives no false negatives, and excludes every
# job whose true share is below half of it.
COUNTERS_PER_HEAVY_JOB = 40
REPORTING_THRESHOLD_RATIO = 0.75


def distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values.

    Values are hashed first because the sketch would ignore empty strings.
    """
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_agg(hashed, DISTINCT_PRECISION)


def build_daily_job_sketches(events: DataFrame) -> DataFrame:
    """Compute the click count and a sketch of distinct clicked jobs per publisher and date."""
    return (
        filter_valid_clicks(events, "job_id", "publisher_id")
        .groupBy("publisher_id", utc_date("event_time").alias("dates"))
        .agg(count("*").alias("clicks"), distinct_sketch("job_id").alias("job_sketch"))
    )


def estimate_active_jobs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs per publisher and day, per publisher and overall from daily sketches."""
    grain = get(lit(["day", "publisher", "all"]), bit_count(grouping_id()))
    return (
        sketches.rollup("publisher_id", "dates")
        .agg(
            grain.alias("grain"),
            F.sum("clicks").alias("clicks"),
            hll_sketch_estimate(hll_union_agg("job_sketch")).alias("active_jobs"),
        )
        .select("grain", "publisher_id", "dates", "clicks", "active_jobs")
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of event-to-arrival delay per publisher."""
    delay_ms = unix_millis("msg_time") - unix_millis("event_time")
    quantiles = percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy("publisher_id")
        .agg(
            count("*").alias("messages"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def find_heavy_hitter_jobs(events: DataFrame, min_share: float) -> DataFrame:
    """Find jobs with roughly `min_share` or more of a day's clicks, using a frequent-items sketch."""
    max_heavy_hitters = math.ceil(1 / min_share)
    num_counters = COUNTERS_PER_HEAVY_JOB * max_heavy_hitters
    top_k = call_function(
        "approx_top_k", col("job_id"), lit(2 * max_heavy_hitters), lit(num_counters)
    )
    return (
        filter_valid_clicks(events, "job_id")
        .groupBy(utc_date("event_time").alias("dates"))
        .agg(top_k.alias("top"), count("*").alias("day_clicks"))
        .select("dates", inline("top").alias("job_id", "clicks_estimate"), "day_clicks")
        .filter(
            col("clicks_estimate")
            >= col("day_clicks") * min_share * REPORTING_THRESHOLD_RATIO
        )
    )
