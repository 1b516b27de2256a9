"""Forecast daily clicks as a per-campaign level times a weekly seasonality shared by all campaigns.

The level is an exponentially weighted mean over the campaign's full history. Click spikes do not
predict the following week, so daily counts far above the level are capped.
"""

from bisect import bisect_left
from itertools import accumulate
from statistics import mean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
)

from clickledger.functions.measures import total
from clickledger.functions.times import utc_date
from clickledger.operators.events import filter_valid_clicks
from clickledger.session import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28.0

# Cap daily clicks at this many Poisson standard deviations above the level. The level and the cap
# depend on each other, so they are estimated iteratively.
FLOOD_DEVIATIONS = 3
FLOOD_PASSES = 3

# Tracking is assumed to start on the first day that reaches this fraction of typical daily clicks.
# Earlier days without clicks indicate missing data, not an inactive campaign.
TRACKING_START_THRESHOLD = 0.1


def fit_weekly_seasonality(clicks_by_day: dict[int, int]) -> tuple[int, list[float]]:
    """Return the tracking start day and seasonal factors with mean 1, indexed by `day % 7`.

    Days are offsets from the forecast start, so historical days are negative.
    """
    if not clicks_by_day:
        return -1, [1.0] * DAYS_PER_WEEK
    # The click-weighted median is robust to many low-volume days caused by bad timestamps.
    totals = sorted(clicks_by_day.values())
    typical_clicks = totals[bisect_left(list(accumulate(totals)), sum(totals) / 2)]
    first_day = min(
        day
        for day, n in clicks_by_day.items()
        if n >= typical_clicks * TRACKING_START_THRESHOLD
    )
    levels = []
    for weekday in range(DAYS_PER_WEEK):
        weekday_clicks = [
            clicks_by_day.get(day, 0)
            for day in range(weekday - DAYS_PER_WEEK, first_day - 1, -DAYS_PER_WEEK)
        ]
        levels.append(1 + median(weekday_clicks or [typical_clicks]))
    return first_day, [level / mean(levels) for level in levels]


def _exposure(first_day: Column, seasonality: list[float], decay: float) -> Column:
    """Sum the decay-weighted seasonal factors since `first_day`, as seven geometric series."""
    series = []
    for weekday, factor in enumerate(seasonality):
        num_weeks = floor((weekday - first_day) / DAYS_PER_WEEK)
        series.append(
            factor
            * decay ** (DAYS_PER_WEEK - weekday)
            * (1 - F.pow(decay**DAYS_PER_WEEK, num_weeks))
        )
    return sum(series) / (1 - decay**DAYS_PER_WEEK)


def forecast_week(
    events: DataFrame, week_start: str, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast seven days from clicks before `week_start`, alongside actuals and a naive baseline."""
    start = lit(week_start).cast("date")
    day = col("day")
    clicks = col("clicks")
    daily_df = materialize(
        filter_valid_clicks(events, "campaign_id")
        .groupBy("campaign_id", date_diff(utc_date("event_time"), start).alias("day"))
        .agg(count("*").alias("clicks"))
    )
    # The collected totals and each campaign's window stay small: at most one row per day.
    daily_totals_df = daily_df.filter(day < 0).groupBy("day").sum("clicks")
    first_day, seasonality = fit_weekly_seasonality(dict(daily_totals_df.collect()))
    campaign_window = Window.partitionBy("campaign_id")
    decay = 0.5 ** (1 / half_life_days)

    def estimate_level(daily_clicks: Column) -> Column:
        weighted_clicks = when(day < 0, daily_clicks * F.pow(decay, -day))
        return F.sum(weighted_clicks).over(campaign_window) / col("exposure")

    daily_df = (
        daily_df.withColumn(
            "first_day", greatest(F.min(day).over(campaign_window), lit(first_day))
        )
        .filter("first_day < 0")
        .withColumn("exposure", _exposure(col("first_day"), seasonality, decay))
        .withColumn("level", estimate_level(clicks))
    )
    expected_clicks = col("level") * get(lit(seasonality), pmod(day, DAYS_PER_WEEK))
    for _ in range(FLOOD_PASSES):
        cap = expected_clicks + FLOOD_DEVIATIONS * sqrt(expected_clicks + 1)
        daily_df = daily_df.withColumn("level", estimate_level(least(clicks, cap)))

    daily_forecasts = [
        struct(
            date_add(start, day_offset).alias("dates"),
            total(when(day == day_offset, clicks)).alias("actual_clicks"),
            total(when(day == day_offset - DAYS_PER_WEEK, clicks)).alias(
                "naive_clicks"
            ),
            (F.max("level") * factor).alias("forecast_clicks"),
        )
        for day_offset, factor in enumerate(seasonality)
    ]
    forecast_df = daily_df.groupBy("campaign_id").agg(
        array(*daily_forecasts).alias("week")
    )
    return forecast_df.select("campaign_id", inline("week"))
