"""Dashboard panels over any fact table, counting only the current version of each key.

`table` names a fact table in the data directory: a consumer log, or one with the 15 fact columns.
"""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import dashboard
from clickledger.plans.inputs import current_facts


def kpi_totals(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute total clicks, spend and conversions, and the conversion rate."""
    return dashboard.compute_kpis(current_facts(spark, data_dir, table))


def campaign_performance(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Aggregate clicks and conversions by campaign."""
    return dashboard.compute_campaign_totals(current_facts(spark, data_dir, table))


def top_publishers_by_spend(
    spark: SparkSession,
    data_dir: str,
    count: int = dashboard.TOP_PUBLISHERS,
    table: str | None = None,
) -> DataFrame:
    """Return the top publishers, ranked by spend."""
    return dashboard.get_top_publishers(current_facts(spark, data_dir, table), count)


def clicks_over_time(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Aggregate clicks by date and hour."""
    return dashboard.compute_hourly_clicks(current_facts(spark, data_dir, table))


def dashboard_panels(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Build all four panels as one DataFrame in a single pass over the table."""
    return dashboard.build_table_panels(current_facts(spark, data_dir, table))
