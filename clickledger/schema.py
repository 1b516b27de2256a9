"""Explicit schemas. Nothing is inferred, so malformed input cannot change a column's type.

A schema is a dictionary from column name to Spark SQL type, in column order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Fields = dict[str, str]

# The tracking event payload for each click or application, in message field order.
EVENT: Fields = {
    "create_time": "string",
    "bid": "int",
    "campaign_id": "bigint",
    "custom_track": "string",
    "group_id": "bigint",
    "job_id": "bigint",
    "publisher_id": "bigint",
    "ts": "string",
}

# An event with its wall-clock `ts` string parsed into a timestamp.
TYPED_EVENT: Fields = {name: dtype for name, dtype in EVENT.items() if name != "ts"} | {
    "event_time": "timestamp"
}

# Maps each known custom_track value to the fact column that counts it.
TRACK_COUNTS = {
    "click": "clicks",
    "conversion": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}

MESSAGE: Fields = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "msg_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_ID: Fields = {"msg_partition": "bigint", "msg_offset": "bigint"}
ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID)
REJECT: Fields = MESSAGE | {"reason": "string"}

JOB: Fields = {
    "id": "bigint",
    "campaign_id": "bigint",
    "group_id": "bigint",
    "company_id": "bigint",
    "title": "string",
    "created_at": "timestamp",
}

PUBLISHER: Fields = {"id": "bigint", "publisher_name": "string"}

# Ad placement plus date and hour is the fact table's grain. Both keys use null-safe equality.
PLACEMENT: Fields = dict.fromkeys(
    ("job_id", "campaign_id", "group_id", "publisher_id"), "bigint"
)
HOUR_KEY: Fields = {"dates": "date", "hours": "int"} | PLACEMENT

# Measures that are additive across batches and runs. The rounded mean bid is not, so it is derived.
COUNTS: Fields = dict.fromkeys(TRACK_COUNTS.values(), "bigint")
BID_TOTALS: Fields = {"bid_sum": "bigint", "bid_count": "bigint"}
ADDITIVE_METRICS: Fields = {"messages": "bigint"} | COUNTS | BID_TOTALS
MEASURES: Fields = COUNTS | {"spend_hour": "double", "bid_set": "double"}

# The hourly fact table as dashboards read it, in column order.
FACT: Fields = {
    "job_id": "bigint",
    "dates": "date",
    "hours": "int",
    "disqualified_application": "bigint",
    "qualified_application": "bigint",
    "conversion": "bigint",
    "company_id": "bigint",
    "group_id": "bigint",
    "campaign_id": "bigint",
    "publisher_id": "bigint",
    "bid_set": "double",
    "clicks": "bigint",
    "spend_hour": "double",
    "sources": "string",
    "updated_at": "string",
}

BATCH_KEY: Fields = {"run_id": "bigint", "batch_id": "bigint"}
FACT_STAGE: Fields = {"id": "bigint"} | FACT
FACT_LOG: Fields = FACT_STAGE | BATCH_KEY | BID_TOTALS

LEGACY_LINE: Fields = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# The columns of the legacy system's CSV exports, in header order.
LEGACY_FACT: Fields = {
    "id": "bigint",
    "job_id": "bigint",
    "dates": "date",
    "hours": "int",
    "disqualified_application": "bigint",
    "qualified_application": "bigint",
    "conversion": "bigint",
    "company_id": "bigint",
    "group_id": "bigint",
    "campaign_id": "bigint",
    "publisher_id": "bigint",
    "bid_set": "double",
    "clicks": "bigint",
    "impressions": "bigint",
    "spend_hour": "double",
    "sources": "string",
}

BUDGET: Fields = {
    "id": "bigint",
    "campaign_id": "bigint",
    "first_date": "date",
    "last_date": "date",
    "amount": "bigint",
}

INVOICE: Fields = {
    "id": "bigint",
    "invoice_no": "bigint",
    "publisher_id": "bigint",
    "billing_month": "date",
    "billed_clicks": "bigint",
    "billed_amount": "bigint",
}

# Clicks are classified as valid or invalid per date, job and publisher.
DAILY_CLICK_KEY = ("dates", "job_id", "publisher_id")
VERDICT: Fields = {
    "id": "bigint",
    "job_id": "bigint",
    "publisher_id": "bigint",
    "dates": "date",
    "verdict": "string",
}

TABLES: dict[str, Fields] = {
    "tracking_events": EVENT,
    "tracking_messages": MESSAGE,
    "master_job": JOB,
    "master_publisher": PUBLISHER,
    "fact_log": FACT_LOG,
    "fact_stage": FACT_STAGE,
    "legacy_fact_lines": LEGACY_LINE,
    "campaign_budgets": BUDGET,
    "publisher_invoices": INVOICE,
    "click_verdicts": VERDICT,
}


def to_ddl(fields: Fields) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def drop_fields(fields: Fields, *names: str) -> Fields:
    """Return the schema without the named columns."""
    return {name: dtype for name, dtype in fields.items() if name not in names}


def empty_frame(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [lit(None).cast(dtype).alias(name) for name, dtype in fields.items()]
    return spark.range(0).select(*null_cols).limit(0)
