"""Shared definitions of counts, sums and ratios, to keep metrics consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count_if, lit, when

from clickledger.schema import TRACK_COUNTS


def is_track(track: str) -> Column:
    """Check whether `custom_track` equals `track`. The match is case- and whitespace-sensitive."""
    return col("custom_track") == track


def count_track(track: str) -> Column:
    """Count the events with the given track."""
    return count_if(is_track(track))


def track_counts() -> list[Column]:
    """Return a count for each known track, aliased to its fact column name."""
    return [
        count_track(track).alias(col_name) for track, col_name in TRACK_COUNTS.items()
    ]


def click_bid() -> Column:
    """Return the bid for clicks, otherwise null. Other events have a bid but are not billed."""
    return when(is_track("click"), col("bid"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_spend(bid: Column | str) -> Column:
    """Sum integer bids exactly, then cast to double to match the other spend columns."""
    return total(bid).cast("double")


def fact_totals() -> list[Column]:
    """Return the `clicks`, `conversions` and `spend` aggregates for a group of fact rows."""
    return [
        total("clicks").alias("clicks"),
        total("conversion").alias("conversions"),
        total("spend_hour").alias("spend"),
    ]


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero to 2 decimals; null on division by zero.

    The last digit is computed with integer division, so that floating-point error cannot round a
    tie such as 201/200 the wrong way.
    """
    dividend = F.abs(numerator)
    divisor = when(denominator != 0, F.abs(denominator))
    integer_part = call_function("div", dividend, divisor)
    hundredths = call_function("div", dividend % divisor * 200 + divisor, divisor * 2)
    magnitude = (integer_part * 100.0 + hundredths) / 100
    return when((numerator < 0) != (denominator < 0), 0 - magnitude).otherwise(
        magnitude
    )


def conversion_rate_pct(conversions: str, clicks: str) -> Column:
    """Return conversions per 100 clicks, rounded to 2 decimals, or null if there are no clicks."""
    wide_type = "decimal(20, 0)"
    return rounded_ratio(
        col(conversions).cast(wide_type) * 100, col(clicks).cast(wide_type)
    )
