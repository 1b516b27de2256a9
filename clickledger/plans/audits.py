"""Data-quality reports on the master tables, the fact log and the stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickledger.operators import delivery, dimensions, fact_audits, gates
from clickledger.plans.inputs import (
    current_facts,
    read_decoded_messages,
    read_legacy_facts,
    fact_log,
    read_fact_table,
    read_job_table,
    read_publisher_table,
    read_stored_events,
)
from clickledger.schema import HOUR_KEY


def id_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job, campaign, group and publisher ids available to producers, with weights."""
    return dimensions.id_domains(
        read_job_table(spark, data_dir), read_publisher_table(spark, data_dir)
    )


def job_dimension_check(
    spark: SparkSession, data_dir: str, minimum_jobs: int = 1
) -> DataFrame:
    """Check that the master tables are populated and report their duplicates and nulls."""
    jobs = read_job_table(spark, data_dir)
    publishers = read_publisher_table(spark, data_dir)
    return dimensions.profile_master_tables(jobs, publishers, minimum_jobs)


def job_dimension_gate(
    spark: SparkSession, data_dir: str, minimum_jobs: int = 1
) -> DataFrame:
    """Run `job_dimension_check` and fail if the job table is unreadable or too small."""
    report = job_dimension_check(spark, data_dir, minimum_jobs)
    return gates.require(
        report, col("passed"), f"there are fewer than {minimum_jobs} jobs"
    )


def verify_fact_runs(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Report a fact table's row counts and deduplicated totals, overall and per run for a log."""
    facts, has_versions = read_fact_table(spark, data_dir, table)
    return (
        fact_audits.compute_run_totals(facts)
        if has_versions
        else fact_audits.compute_table_totals(facts)
    )


def fact_gate(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run `verify_fact_runs` and fail if the table is empty or the given run wrote no rows."""
    passed = col("passed") & col("run_id").eqNullSafe(run_id)
    reason = (
        "the fact table is empty"
        if run_id is None
        else f"run {run_id} wrote no fact rows"
    )
    return gates.require(verify_fact_runs(spark, data_dir, table), passed, reason)


def spend_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current and legacy fact rows whose spend does not match mean bid times clicks."""
    current = current_facts(spark, data_dir)
    legacy = read_legacy_facts(spark, data_dir)
    return fact_audits.find_spend_violations(current, legacy)


def unknown_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current fact rows that are unbillable because their job is not in the job table."""
    unmatched = dimensions.filter_unknown_jobs(
        current_facts(spark, data_dir), read_job_table(spark, data_dir)
    )
    return unmatched.select(
        "id", "run_id", *HOUR_KEY, "clicks", "conversion", "spend_hour"
    )


def fact_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily overcount caused by summing the fact log without deduplication."""
    return fact_audits.compute_overcount_by_date(fact_log(spark, data_dir))


def fact_repeated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches duplicated in the fact log by retries."""
    return fact_audits.find_duplicate_batches(fact_log(spark, data_dir))


def kpis_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated dashboard totals as of the end of each day."""
    return fact_audits.compute_totals_as_of_day(fact_log(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored events with the topic by day: delivered, missing on either side, resent."""
    stored_events = read_stored_events(spark, data_dir)
    topic_events = read_decoded_messages(spark, data_dir)
    return delivery.reconcile_deliveries_by_date(stored_events, topic_events)


def fact_backfill_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a backfill from stored events would change the streamed hourly totals."""
    stored_events = read_stored_events(spark, data_dir)
    topic_events = read_decoded_messages(spark, data_dir)
    return delivery.compare_hourly_totals(stored_events, topic_events)


def duplicate_click_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate stored clicks and the spend to refund for each company."""
    return delivery.compute_duplicate_charges(
        read_stored_events(spark, data_dir), read_job_table(spark, data_dir)
    )


def producer_clock_offsets(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Report the offsets of producers with clock skew or an incorrect time zone."""
    return delivery.compute_clock_offsets(
        read_stored_events(spark, data_dir), tolerance_seconds
    )


def event_dimension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per job whose campaign, group or publisher does not match the master tables."""
    return dimensions.count_dimension_mismatches(
        read_stored_events(spark, data_dir),
        read_job_table(spark, data_dir),
        read_publisher_table(spark, data_dir),
    )
