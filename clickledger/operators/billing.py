"""Publisher invoice reconciliation and campaign budget pacing."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    when,
)

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import total
from clickledger.functions.times import HOUR, period_number, utc_date
from clickledger.operators.events import filter_valid_clicks
from clickledger.operators.keyed import first_per_key, join_lookup
from clickledger.schema import BUDGET, DAILY_CLICK_KEY, EVENT
from clickledger.session import materialize

WIDE_DECIMAL_TYPE = "decimal(30, 0)"


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest `verdict` for each date, job and publisher."""
    keyed = verdicts.filter(all_not_null(*DAILY_CLICK_KEY))
    return first_per_key(keyed, DAILY_CLICK_KEY, [desc("id")]).select(
        *DAILY_CLICK_KEY, "verdict"
    )


def _aggregate_click_charges(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate duplicate, disputed and payable clicks and spend by date, job and publisher."""
    duplicate_count = when(col("create_time").isNotNull(), count("*") - 1).otherwise(0)
    daily_totals = (
        filter_valid_clicks(events, "publisher_id")
        .groupBy(*EVENT, utc_date("event_time").alias("dates"))
        .agg(
            duplicate_count.alias("copies"),
            (count("*") - duplicate_count).alias("originals"),
        )
        .groupBy(*DAILY_CLICK_KEY)
        .agg(
            F.sum("copies").alias("copy_clicks"),
            F.sum(col("copies") * col("bid")).alias("copy_spend"),
            F.sum("originals").alias("clicks"),
            F.sum(col("originals") * col("bid")).alias("spend"),
        )
    )
    is_disputed = col("verdict").eqNullSafe("invalid")
    charge_exprs = {
        f"{charge_type}_{metric}": when(condition, col(metric))
        for charge_type, condition in {
            "disputed": is_disputed,
            "payable": ~is_disputed,
        }.items()
        for metric in ("clicks", "spend")
    }
    return daily_totals.join(
        get_latest_verdicts(verdicts), list(DAILY_CLICK_KEY), "left"
    ).withColumns(charge_exprs)


def reconcile_invoices(
    events: DataFrame, invoices: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compare each publisher's monthly invoices with spend net of duplicate and disputed clicks."""
    latest_invoices = (
        first_per_key(invoices, ["invoice_no"], [desc("id")])
        .filter(all_not_null("publisher_id", "billing_month"))
        .withColumnRenamed("billing_month", "dates")
    )
    charge_types = ("copy", "disputed", "payable")
    metric_cols = [
        f"{charge_type}_{metric}"
        for metric in ("clicks", "spend")
        for charge_type in charge_types
    ]
    difference = col("billed_amount") - col("payable_spend")
    status = (
        when(col("invoices") == 0, "no_invoice")
        .when(difference > 0, "overbilled")
        .when(difference < 0, "underbilled")
        .otherwise("match")
    )
    return (
        latest_invoices.unionByName(
            _aggregate_click_charges(events, verdicts), allowMissingColumns=True
        )
        .groupBy("publisher_id", trunc("dates", "month").alias("billing_month"))
        .agg(
            count("invoice_no").alias("invoices"),
            *(
                total(name).alias(name)
                for name in ("billed_clicks", "billed_amount", *metric_cols)
            ),
        )
        .withColumns({"difference": difference, "status": status})
    )


def _to_hour_number(timestamp: str) -> int:
    parsed = datetime.fromisoformat(timestamp)
    hours, remainder = divmod(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).timestamp(), HOUR
    )
    if remainder:
        raise ValueError(f"{timestamp} is not a full hour")
    return int(hours)


def _baseline_spend_between(start: Column, end: Column) -> Column:
    """Return baseline spend between two epoch hours, multiplied by the campaign's `days`."""

    def cumulative_spend(hour: Column) -> Column:
        full_days_spend = floor(hour / 24).cast("decimal(8, 0)") * col("curve")[24]
        return full_days_spend + get("curve", pmod(hour, 24).cast("int"))

    return cumulative_spend(end) - cumulative_spend(start)


def _first_exhausted_hour(start: Column, end: Column) -> Column:
    """Return the first hour in [start, end) by whose end baseline spend exhausts the budget.

    The spend curve repeats daily, so solve for the number of full days at each hour of the day.
    """
    remaining_budget = (col("amount").cast(WIDE_DECIMAL_TYPE) - col("spent")) * col(
        "days"
    )
    daily_spend = col("curve")[24].cast(WIDE_DECIMAL_TYPE)

    def find_exhaustion_hour(hour: Column) -> Column:
        balance = remaining_budget - _baseline_spend_between(start, hour + 1)
        in_range = (daily_spend > 0) & (
            balance <= daily_spend * floor((end - 1 - hour) / 24)
        )
        days = when(balance <= 0, 0).when(
            in_range, call_function("div", balance + daily_spend - 1, daily_spend)
        )
        return when(hour < end, hour + 24 * days)

    return array_min(transform(sequence(start, start + 23), find_exhaustion_hour))


def compute_budget_pacing(
    events: DataFrame, budgets: DataFrame, as_of: str
) -> DataFrame:
    """Compute each budget's actual, planned and projected spend, and the hour it is exhausted.

    `as_of` must be on an hour boundary. A campaign's baseline spend for each hour of the day is the
    mean since its first click. It is stored as a sum and a day count, so that budget exhaustion is
    computed with exact integer arithmetic.
    """
    current_hour = _to_hour_number(as_of)
    hour = col("hour")
    hourly_spend = materialize(
        filter_valid_clicks(events, "campaign_id")
        .groupBy("campaign_id", period_number("event_time", HOUR).alias("hour"))
        .agg(total("bid").alias("spend"))
        .filter(hour < current_hour)
    )
    prior_days_spend = when(hour < current_hour // 24 * 24, col("spend"))
    curve = [
        total(when(pmod(hour, 24) < hours, prior_days_spend)) for hours in range(25)
    ]
    days = greatest(current_hour // 24 - floor(F.min(hour) / 24), lit(1))
    curves = hourly_spend.groupBy("campaign_id").agg(
        array(*curve).alias("curve"), days.alias("days")
    )

    valid_budgets = budgets.filter(all_not_null(*BUDGET)).filter(
        "amount > 0 AND first_date <= last_date"
    )
    start = unix_date("first_date").cast("bigint") * 24
    end = (unix_date("last_date").cast("bigint") + 1) * 24
    actuals = (
        join_lookup(valid_budgets, hourly_spend, ["campaign_id"], "inner")
        .filter((hour >= start) & (hour < end))
        .withColumn(
            "so_far", F.sum("spend").over(Window.partitionBy("id").orderBy(hour))
        )
        .groupBy("id")
        .agg(
            F.sum("spend").alias("spent"),
            F.min(when(col("so_far") >= col("amount"), hour)).alias("ran_out"),
        )
    )
    forecast_start = least(greatest(start, lit(current_hour)), end)
    baseline_total = _baseline_spend_between(start, end).cast("double")
    baseline_to_date = _baseline_spend_between(start, forecast_start).cast("double")
    planned = when(
        baseline_total > 0, col("amount") * baseline_to_date / baseline_total
    )
    projected = col("spent") + _baseline_spend_between(forecast_start, end).cast(
        "double"
    ) / col("days")
    exhaustion_hour = coalesce("ran_out", _first_exhausted_hour(forecast_start, end))
    return (
        join_lookup(valid_budgets.join(actuals, "id", "left"), curves, ["campaign_id"])
        .fillna({"spent": 0, "days": 1})
        .withColumn("curve", coalesce("curve", array_repeat(lit(0), 25)))
        .select(
            *BUDGET,
            "spent",
            planned.alias("planned"),
            projected.alias("projected"),
            timestamp_seconds(exhaustion_hour * HOUR).alias("run_out_hour"),
        )
        .withColumn("spent", col("spent").cast("double"))
    )
