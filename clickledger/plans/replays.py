"""Run the streaming consumers over a data directory's retained messages until all are consumed.

`python -m clickledger consume` runs the same consumers on a live topic.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, octet_length, sha2

from clickledger.plans.inputs import read_job_table, open_retained_topic
from clickledger.streaming.alerts import InactivityConsumer, SpendAlertConsumer
from clickledger.streaming.append_only import (
    ArchiveConsumer,
    ClosedHourConsumer,
    DeduplicatingConsumer,
)
from clickledger.streaming.bursts import ClickBurstConsumer
from clickledger.streaming.hourly_facts import HourlyFactConsumer, ValidatedFactConsumer
from clickledger.streaming.increments import DashboardConsumer, LateSplitConsumer
from clickledger.streaming.matching import ConversionMatchConsumer
from clickledger.streaming.repairs import RepairingConsumer
from clickledger.streaming.replay import replay, replay_by_day
from clickledger.streaming.running_totals import (
    DistinctCountConsumer,
    SlidingTrafficConsumer,
    WatermarkedFactConsumer,
)

log = logging.getLogger(__name__)


def stream_hourly_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main consumer: append company-enriched hourly totals, return the latest per key."""
    consumer = HourlyFactConsumer(
        spark, lambda: read_job_table(spark, data_dir), output
    )
    return replay(consumer, open_retained_topic(spark, data_dir))


def stream_validated_fact_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and upsert the totals of valid ones, one row per key."""
    consumer = ValidatedFactConsumer(
        spark, lambda: read_job_table(spark, data_dir), output
    )
    return replay(consumer, open_retained_topic(spark, data_dir))


def quarantine_replay_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly facts, replay repaired messages, and return the facts before and after."""
    consumer = RepairingConsumer(spark, lambda: read_job_table(spark, data_dir), output)
    return replay(consumer, open_retained_topic(spark, data_dir))


def stream_live_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the hourly facts and the four dashboard panels."""
    return replay(
        DashboardConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_watermarked_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly totals with a ten-minute watermark, one micro-batch per arrival date."""
    consumer = WatermarkedFactConsumer(spark, output)
    replay_by_day(consumer, open_retained_topic(spark, data_dir))
    log.warning(
        "%d messages came too late and were dropped", consumer.dropped_messages()
    )
    return consumer.result()


def stream_late_event_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute separate hourly totals for on-time, early, late and missing-timestamp messages."""
    return replay(
        LateSplitConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_closed_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each hourly fact once, when its window closes, so sums do not double count."""
    return replay(
        ClosedHourConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return on-time events, dropping duplicates caused by producer retries."""
    return replay(
        DeduplicatingConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_archive_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw topic by arrival date and return each message's metadata and checksum."""
    return replay(
        ArchiveConsumer(spark, output), open_retained_topic(spark, data_dir)
    ).select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "arrival_date",
        lower(F.hex("msg_key")).alias("key_hex"),
        octet_length("msg_value").cast("bigint").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )


def stream_sliding_campaign_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate traffic per campaign over a one-hour window that slides every ten minutes."""
    return replay(
        SlidingTrafficConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_click_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect click bursts per job and publisher, and report their cost."""
    return replay(
        ClickBurstConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_click_conversion_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each conversion with its click count (possibly zero) in the preceding 30 minutes."""
    return replay(
        ConversionMatchConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a click brings a campaign's daily spend to 10, 100 or 1000."""
    return replay(
        SpendAlertConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_campaign_silence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect past and ongoing gaps of more than six hours in a campaign's tracking events."""
    return replay(
        InactivityConsumer(spark, output), open_retained_topic(spark, data_dir)
    )


def stream_approx_distinct_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate distinct counts of events and jobs per publisher and day."""
    return replay(
        DistinctCountConsumer(spark, output), open_retained_topic(spark, data_dir)
    )
