"""Traffic reports over stored events."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.measures import is_track
from clickledger.functions.times import HOUR, MINUTE
from clickledger.operators import attribution, clusters, overlap, sketches, traffic
from clickledger.plans.inputs import read_job_table, read_stored_events
from clickledger.session import new_shared_path
from clickledger.sinks.dated_table import DatePartitionedTable
from clickledger.sources.tables import table_path

CANDIDATE_WINDOWS_MINUTES = (5, 30, 120, 360, 1440)


def job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's funnel from clicks to qualified applications, with rates and cost."""
    return traffic.compute_job_funnels(
        read_stored_events(spark, data_dir), read_job_table(spark, data_dir)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each publisher's traffic by weekday and hour, for bid scheduling."""
    return traffic.aggregate_by_weekday_hour(read_stored_events(spark, data_dir))


def idle_jobs(
    spark: SparkSession, data_dir: str, as_of: str = "2025-06-30", days: int = 7
) -> DataFrame:
    """Find jobs with no clicks in the `days` days up to `as_of`, including those never clicked."""
    jobs = read_job_table(spark, data_dir)
    events = read_stored_events(spark, data_dir)
    return traffic.find_idle_jobs(jobs, events, as_of, days)


def last_click_attribution(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Attribute each conversion to its job's latest click within the lookback window."""
    return attribution.attribute_last_click(
        read_stored_events(spark, data_dir), hours * HOUR
    )


def attribution_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed conversions per publisher for lookback windows of five minutes to a day."""
    max_lookback = max(CANDIDATE_WINDOWS_MINUTES) * MINUTE
    attributed = attribution.attribute_last_click(
        read_stored_events(spark, data_dir), max_lookback
    )
    return attribution.credit_by_window(attributed, CANDIDATE_WINDOWS_MINUTES)


def job_age_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, conversions and cost by weeks since job creation."""
    return traffic.aggregate_by_job_age(
        read_stored_events(spark, data_dir), read_job_table(spark, data_dir)
    )


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive constant-bid periods for each job and publisher from click events."""
    return traffic.find_stable_bid_periods(read_stored_events(spark, data_dir))


def click_spike_hours(
    spark: SparkSession, data_dir: str, minimum_clicks: int = 10, factor: float = 5.0
) -> DataFrame:
    """Detect hours in which a campaign's clicks spiked above its trailing one-week baseline."""
    return traffic.detect_click_spikes(
        read_stored_events(spark, data_dir), minimum_clicks, factor
    )


def publisher_job_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in clicked jobs for each pair of publishers."""
    return overlap.compute_publisher_overlap(
        read_stored_events(spark, data_dir).filter(is_track("click"))
    )


def linked_campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns that share jobs, directly or transitively, for spend reconciliation."""
    return clusters.cluster_campaigns(
        read_stored_events(spark, data_dir), read_job_table(spark, data_dir)
    )


def approx_active_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of clicked jobs: per publisher and day, per publisher and overall.

    Daily sketches are stored partitioned by date. Loading more days into the same output updates
    the overall estimates without rescanning earlier events.
    """
    daily_sketches = sketches.build_daily_job_sketches(
        read_stored_events(spark, data_dir)
    )
    path = table_path(
        output or new_shared_path(spark, "active_jobs"), "daily_job_sketches"
    )
    table = DatePartitionedTable(spark, path, dict(daily_sketches.dtypes))
    table.replace_dates(daily_sketches)
    return sketches.estimate_active_jobs(table.read())


def approx_heavy_jobs(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter jobs by share of daily clicks, without counting clicks for every job."""
    return sketches.find_heavy_hitter_jobs(read_stored_events(spark, data_dir), share)
