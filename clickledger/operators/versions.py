"""Operators on the fact log, where each batch appends new running totals for the keys it updated.

Summing the log directly counts a key once per version. The current row for a key within a run
is the one with the highest `batch_id`, then `id`; current rows are additive across runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from clickledger.functions.measures import (
    click_bid,
    count_track,
    is_track,
    sum_spend,
    rounded_ratio,
)
from clickledger.functions.times import HOUR, period_start, add_seconds
from clickledger.operators.events import LATENESS_LIMIT_SECONDS
from clickledger.operators.hourly import (
    STREAM_SOURCE,
    aggregate_hourly,
    with_bid_measures,
    with_hour,
)
from clickledger.operators.keyed import first_per_key, join_lookup
from clickledger.schema import (
    BID_TOTALS,
    COUNTS,
    FACT,
    FACT_STAGE,
    HOUR_KEY,
    MEASURES,
    ADDITIVE_METRICS,
)

RUN_KEY = ("run_id", *HOUR_KEY)

# The consumer's default trigger interval.
TRIGGER_SECONDS = 10


def version() -> Column:
    """Return the version sort key. Write times are unreliable: old batches can be re-appended."""
    return struct("batch_id", "id")


def current_rows(log: DataFrame) -> DataFrame:
    """Return the latest version of each key in each run."""
    return first_per_key(log, RUN_KEY, [desc("batch_id"), desc("id")])


def get_latest_log_rows(log: DataFrame) -> DataFrame:
    """Return the latest version of each key across all runs."""
    return first_per_key(log, HOUR_KEY, [desc("run_id"), desc("batch_id"), desc("id")])


def get_latest_staged_rows(staged: DataFrame) -> DataFrame:
    """Return the latest staged restatement of each key."""
    return first_per_key(staged, HOUR_KEY, [desc("id")])


def deduplicate_streamed_rows(facts: DataFrame) -> DataFrame:
    """Deduplicate the streamed rows of a table that has no batch ids.

    Keeps the streamed row with the highest total count per key. Other rows pass through unchanged.
    """
    is_streamed = col("sources").eqNullSafe(STREAM_SOURCE)
    order = [sum(map(col, COUNTS)).desc(), desc("updated_at")]
    return facts.filter(~is_streamed).union(
        first_per_key(facts.filter(is_streamed), HOUR_KEY, order)
    )


def compute_batch_deltas(log: DataFrame) -> DataFrame:
    """Derive each batch's `messages` and `new_keys` counts from the change in running totals."""
    previous_total = lag("messages", default=0).over(
        Window.partitionBy(*RUN_KEY).orderBy("batch_id")
    )
    return (
        log.withColumn("earlier", previous_total)
        .groupBy("run_id", "batch_id")
        .agg(
            F.sum(col("messages") - col("earlier")).alias("messages"),
            count_if(col("earlier") == 0).alias("new_keys"),
        )
    )


def compute_deltas_since(log: DataFrame, first_batch_id: int) -> DataFrame:
    """Compute the change in each updated key's totals from `first_batch_id` (inclusive) onward."""
    batch_id = col("batch_id")

    def compute_delta(name: str) -> Column:
        baseline = max_by(name, when(batch_id < first_batch_id, batch_id))
        return (max_by(name, batch_id) - zeroifnull(baseline)).alias(name)

    deltas = log.groupBy(*RUN_KEY).agg(
        *map(compute_delta, [*COUNTS, "spend_hour"]),
        F.max(batch_id).alias("last_batch_id"),
    )
    return deltas.filter(col("last_batch_id") >= first_batch_id)


def sum_across_runs(current_facts: DataFrame) -> DataFrame:
    """Sum current rows across runs into one fact row per key, using the latest run's metadata."""
    run_with_company = when(col("company_id").isNotNull(), col("run_id"))
    totals = current_facts.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in [*COUNTS, "spend_hour"]],
        rounded_ratio(F.sum("bid_sum"), F.sum("bid_count")).alias("bid_set"),
        max_by("company_id", run_with_company).alias("company_id"),
        *[max_by(name, "run_id").alias(name) for name in ("sources", "updated_at")],
    )
    return totals.select(*FACT)


def merge_runs(current_facts: DataFrame) -> DataFrame:
    """Merge runs that each started from zero into one row per key, recomputing the mean bid."""
    run_with_company = when(col("company_id").isNotNull(), col("run_id"))
    merged = current_facts.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNTS | BID_TOTALS],
        max_by("company_id", run_with_company).alias("company_id"),
        count("*").alias("runs"),
    )
    columns = [name for name in FACT if name not in ("sources", "updated_at")]
    return with_bid_measures(merged).select(*columns, "runs")


def merge_legacy_history(log: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union current rows with legacy rows for keys not in the log. Null legacy counts become 0."""
    logged_keys = log.select(*HOUR_KEY).distinct()
    legacy_only = join_lookup(
        legacy, logged_keys, HOUR_KEY, "left_anti", nulls_match=True
    )
    legacy_only = legacy_only.fillna(0, subset=list(COUNTS)).withColumn(
        "origin", lit("legacy")
    )
    current_facts = current_rows(log).withColumn("origin", lit("log"))
    history = current_facts.unionByName(legacy_only, allowMissingColumns=True)
    return history.select("origin", *FACT_STAGE, "impressions")


def simulate_fact_versions(
    events: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Compute the running totals a consumer would have appended for the decoded messages.

    Messages are pre-aggregated by trigger, so a key's window has at most one row per trigger.
    """
    trigger_start = period_start("msg_time", trigger_seconds).alias("trigger_start")
    cumulative_window = (
        Window.partitionBy(*HOUR_KEY)
        .orderBy("trigger_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in ADDITIVE_METRICS
    }
    versions = aggregate_hourly(events, trigger_start).withColumns(
        running_totals | {"version_no": count("*").over(cumulative_window)}
    )
    return with_bid_measures(versions).select(
        *HOUR_KEY, "trigger_start", "version_no", *MEASURES
    )


def find_late_restatements(events: DataFrame) -> DataFrame:
    """Find keys that received messages after their hour closed, with at-close and final totals."""
    closing_time = add_seconds(
        period_start("event_time", HOUR), HOUR + LATENESS_LIMIT_SECONDS
    )
    is_on_time = col("msg_time") <= closing_time
    return (
        with_hour(events.filter(col("event_time").isNotNull()))
        .groupBy(*HOUR_KEY)
        .agg(
            count_if(~is_on_time).alias("overdue_messages"),
            count_if(is_on_time & is_track("click")).alias("clicks_at_close"),
            count_track("click").alias("clicks"),
            count_if(is_on_time & is_track("conversion")).alias("conversions_at_close"),
            count_track("conversion").alias("conversions"),
            sum_spend(when(is_on_time, click_bid())).alias("spend_at_close"),
            sum_spend(click_bid()).alias("spend"),
            F.max("msg_time").alias("last_arrival"),
        )
        .filter(col("overdue_messages") > 0)
    )
