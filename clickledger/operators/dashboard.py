"""Aggregations for the four dashboard panels. Input facts must exclude superseded versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from clickledger.functions.measures import conversion_rate_pct, total
from clickledger.functions.times import HOUR, format_timestamp
from clickledger.operators.ordering import rank_top_n
from clickledger.schema import Fields
from clickledger.session import materialize

TOP_PUBLISHERS = 10

PANEL_METRIC_FIELDS: Fields = {
    "clicks": "bigint",
    "conversions": "bigint",
    "spend": "double",
}
ITEM_TOTAL_FIELDS: Fields = {
    "panel": "string",
    "item_id": "bigint",
} | PANEL_METRIC_FIELDS
PANEL_FIELDS: Fields = (
    {"panel": "string", "item": "string"}
    | PANEL_METRIC_FIELDS
    | {"conversion_rate_pct": "double"}
)
TABLE_PANEL_FIELDS: Fields = {
    "panel": "string",
    "item": "string",
    "fact_rows": "bigint",
} | PANEL_FIELDS


def compute_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with total clicks, spend and conversions, and the conversion rate."""
    return facts.agg(
        total("clicks").alias("total_clicks"),
        total("spend_hour").alias("total_spend"),
        total("conversion").alias("total_conversions"),
    ).withColumn(
        "conversion_rate_pct", conversion_rate_pct("total_conversions", "total_clicks")
    )


def compute_campaign_totals(facts: DataFrame) -> DataFrame:
    """Sum clicks and conversions by campaign. Null campaign ids form their own group."""
    return facts.groupBy("campaign_id").agg(
        total("clicks").alias("clicks"), total("conversion").alias("conversions")
    )


def get_top_publishers(facts: DataFrame, top_n: int = TOP_PUBLISHERS) -> DataFrame:
    """Return the `top_n` publishers by spend, breaking ties by lowest id. Nulls sort last."""
    spend = facts.groupBy("publisher_id").agg(F.sum("spend_hour").alias("spend"))
    order = [desc_nulls_last("spend"), asc_nulls_last("publisher_id")]
    return rank_top_n(spend, order, top_n, "spend_rank").select(
        "spend_rank", *spend.columns
    )


def compute_hourly_clicks(facts: DataFrame) -> DataFrame:
    """Sum clicks for each date and hour that has a fact row."""
    return facts.groupBy("dates", "hours").agg(total("clicks").alias("clicks"))


def _explode_panel_items(facts: DataFrame, metric_cols: list[str]) -> DataFrame:
    """Unpivot each fact row into one row per panel: overall KPIs, campaign, publisher and hour."""
    item_ids = {
        "kpis": lit(None),
        "campaigns": col("campaign_id"),
        "top_publishers": col("publisher_id"),
        "hours": unix_date("dates") * 24 + col("hours"),
    }
    renamed = facts.withColumnsRenamed(
        {"conversion": "conversions", "spend_hour": "spend"}
    )
    item_cols = [
        item_id.cast("bigint").alias(panel) for panel, item_id in item_ids.items()
    ]
    return renamed.unpivot(metric_cols, item_cols, "panel", "item_id")


def _sum_by_item(items: DataFrame, metric_cols: list[str]) -> DataFrame:
    return items.groupBy("panel", "item_id").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def update_item_totals(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Add fact rows to the running totals for each panel item."""
    metric_cols = list(PANEL_METRIC_FIELDS)
    return _sum_by_item(
        totals.unionByName(_explode_panel_items(facts, metric_cols)), metric_cols
    )


def build_table_panels(facts: DataFrame) -> DataFrame:
    """Build all four panels in one scan of the fact table, with a `fact_rows` count per item."""
    metric_cols = ["fact_rows", *PANEL_METRIC_FIELDS]
    items = _explode_panel_items(facts.withColumn("fact_rows", lit(1)), metric_cols)
    return panels(materialize(_sum_by_item(items, metric_cols)))


def panels(totals: DataFrame, max_publishers: int = TOP_PUBLISHERS) -> DataFrame:
    """Combine all four panels into one DataFrame, with a row per panel and displayed item."""
    panel, item_id = col("panel"), col("item_id")
    metric_cols = totals.drop("panel", "item_id").columns
    top_publishers = (
        totals.filter(panel == "top_publishers")
        .orderBy(desc_nulls_last("spend"), asc_nulls_last("item_id"))
        .limit(max_publishers)
    )
    kpis = totals.filter(panel == "kpis").agg(
        *[total(name).alias(name) for name in metric_cols]
    )
    hour = substring_index(format_timestamp(timestamp_seconds(item_id * HOUR)), ":", 1)
    return (
        totals.filter(panel.isin("campaigns", "hours"))
        .unionByName(top_publishers)
        .unionByName(kpis.withColumn("panel", lit("kpis")), allowMissingColumns=True)
        .withColumn(
            "item", when(panel == "hours", hour).otherwise(item_id.cast("string"))
        )
        .withColumn("conversion_rate_pct", conversion_rate_pct("conversions", "clicks"))
        .select("panel", "item", *metric_cols, "conversion_rate_pct")
    )
