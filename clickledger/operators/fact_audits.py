"""Fact log audits: per-run totals, double counting and spend reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    zeroifnull,
)

from clickledger.functions.columns import evaluate_once
from clickledger.functions.measures import total
from clickledger.functions.times import parse_timestamp, utc_date
from clickledger.operators.versions import RUN_KEY, version

# Metrics summed by the dashboard, mapped from report name to fact column.
METRIC_COLUMNS = {
    "clicks": "clicks",
    "conversions": "conversion",
    "spend": "spend_hour",
}

# A rounded mean bid is off by up to half a cent per click; the second tolerance covers float error.
ROUNDING_TOLERANCE_PER_CLICK = 0.005
FLOAT_TOLERANCE = 0.000001


def _aggregate_key_versions(fact_log: DataFrame) -> DataFrame:
    """Compute `current` metrics and naive sums over all versions per key and run, in one pass."""
    return fact_log.groupBy(*RUN_KEY).agg(
        count("*").alias("logged_rows"),
        F.max("updated_at").alias("updated_at"),
        max_by(struct(*METRIC_COLUMNS.values()), version()).alias("current"),
        *[F.sum(column).alias(column) for column in METRIC_COLUMNS.values()],
    )


def compute_run_totals(fact_log: DataFrame) -> DataFrame:
    """Compute row counts and deduplicated totals per run, plus a grand total with null `run_id`."""
    totals = {
        f"total_{name}": total(f"current.{column}")
        for name, column in METRIC_COLUMNS.items()
    }
    run_totals = (
        _aggregate_key_versions(fact_log)
        .groupBy("run_id")
        .agg(
            F.sum("logged_rows").alias("logged_rows"),
            count("*").alias("current_rows"),
            *[expr.alias(name) for name, expr in totals.items()],
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    additive_cols = ["logged_rows", "current_rows", *totals]
    grand_total = run_totals.agg(
        *[total(name).alias(name) for name in additive_cols],
        F.max("last_updated_at").alias("last_updated_at"),
    )
    return run_totals.unionByName(grand_total, allowMissingColumns=True).withColumns(
        {"total_spend": F.round("total_spend"), "passed": col("logged_rows") > 0}
    )


def compute_table_totals(facts: DataFrame) -> DataFrame:
    """Compute the grand total row of `compute_run_totals` for a table with only current rows."""
    return facts.agg(
        lit(None).cast("bigint").alias("run_id"),
        count("*").alias("logged_rows"),
        count("*").alias("current_rows"),
        *[
            total(column).alias(f"total_{name}")
            for name, column in METRIC_COLUMNS.items()
        ],
        F.max("updated_at").alias("last_updated_at"),
        (count("*") > 0).alias("passed"),
    ).withColumn("total_spend", F.round("total_spend"))


def compute_overcount_by_date(fact_log: DataFrame) -> DataFrame:
    """Compare naive sums over the whole log with sums over its current rows, per date."""
    sum_exprs = []
    for name, column in METRIC_COLUMNS.items():
        sum_exprs.append(total(column).alias(f"naive_{name}"))
        sum_exprs.append(total(f"current.{column}").alias(f"true_{name}"))
    return (
        _aggregate_key_versions(fact_log)
        .groupBy("dates")
        .agg(
            F.sum("logged_rows").alias("logged_rows"),
            count("*").alias("current_rows"),
            *sum_exprs,
        )
        .withColumn("click_inflation", try_divide("naive_clicks", "true_clicks"))
    )


def find_duplicate_batches(fact_log: DataFrame) -> DataFrame:
    """Return batches that contain duplicate keys, with their surplus row and click counts."""
    key_counts = fact_log.groupBy(*RUN_KEY, "batch_id").agg(
        count("*").alias("copies"),
        (F.sum("clicks") - max_by("clicks", "id")).alias("surplus_clicks"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return (
        key_counts.groupBy("run_id", "batch_id")
        .agg(
            F.sum("copies").alias("logged_rows"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            F.sum("surplus_clicks").alias("surplus_clicks"),
            F.min("first_updated_at").alias("first_updated_at"),
            F.max("last_updated_at").alias("last_updated_at"),
        )
        .filter(col("surplus_rows") > 0)
    )


def compute_totals_as_of_day(fact_log: DataFrame) -> DataFrame:
    """Compute deduplicated totals as of the end of each day that had writes.

    Each key contributes only the daily delta of its visible version, so the log is scanned once
    regardless of how many days it covers. The final running sum processes one row per day.
    """
    as_of = evaluate_once(utc_date(parse_timestamp(col("updated_at"))))
    metrics = [
        zeroifnull(column).alias(name) for name, column in METRIC_COLUMNS.items()
    ]
    latest_per_day = (
        fact_log.withColumn("as_of", as_of)
        .filter(col("as_of").isNotNull())
        .groupBy(*RUN_KEY, "as_of")
        .agg(F.max(struct("batch_id", "id", *metrics)).alias("best"))
    )
    key_window = Window.partitionBy(*RUN_KEY).orderBy("as_of")
    version_changes = latest_per_day.select(
        "as_of",
        F.max("best")
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.max("best")
        .over(key_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("after"),
    )

    def sum_deltas(name: str) -> Column:
        return F.sum(col("after")[name] - zeroifnull(col("before")[name]))

    daily_deltas = version_changes.groupBy("as_of").agg(
        count_if(col("before").isNull()).alias("visible_rows"),
        *[sum_deltas(name).alias(f"total_{name}") for name in METRIC_COLUMNS],
    )
    running_window = Window.orderBy("as_of")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in daily_deltas.columns[1:]}
    )


def find_spend_violations(
    current_facts: DataFrame, legacy_facts: DataFrame
) -> DataFrame:
    """Return rows whose spend differs from mean bid times clicks beyond the rounding tolerance."""
    log_facts = current_facts.withColumns(
        {"origin": lit("log"), "missing_bids": col("bid_count") < col("clicks")}
    )
    all_facts = log_facts.unionByName(
        legacy_facts.withColumn("origin", lit("legacy")), allowMissingColumns=True
    )
    report_cols = [
        "origin",
        "id",
        "job_id",
        "dates",
        "hours",
        "bid_set",
        "clicks",
        "spend_hour",
    ]
    return (
        all_facts.withColumn("gap", col("spend_hour") - col("bid_set") * col("clicks"))
        .filter(
            F.abs("gap")
            > col("clicks") * ROUNDING_TOLERANCE_PER_CLICK + FLOAT_TOLERANCE
        )
        .select(*report_cols, "gap", "missing_bids")
    )
