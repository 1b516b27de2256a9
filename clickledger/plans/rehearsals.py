"""Simulations of consumer and producer scenarios using stored data.

Rows are delivered to the job unchanged, in stages. Simulations that replay by day pick up new
messages when rerun; the others need a new output directory for each run.
"""

import logging
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, row_number, when

from clickledger.functions.measures import fact_totals
from clickledger.functions.times import utc_date, utc_timestamp_literal
from clickledger.operators.events import decode
from clickledger.operators.versions import compute_batch_deltas, current_rows
from clickledger.plans.inputs import (
    read_job_table,
    read_raw_messages,
    open_retained_topic,
)
from clickledger.schema import (
    BATCH_KEY,
    HOUR_KEY,
    JOB,
    MEASURES,
    MESSAGE_ID,
    empty_frame,
)
from clickledger.session import materialize, new_shared_path
from clickledger.sinks.outbox import OutboxEntry
from clickledger.sources.tables import table_path
from clickledger.sources.topics import DEFAULT_PARTITIONS, FolderTopic
from clickledger.streaming.hourly_facts import HourlyFactConsumer
from clickledger.streaming.producers import DEFAULT_BATCH_SIZE, HEADERS, BatchProducer
from clickledger.streaming.replay import Inbox, replay_by_day
from clickledger.streaming.running_totals import PartitionTotalsConsumer

log = logging.getLogger(__name__)


def _consumer_without_companies(
    spark: SparkSession, output: str | None
) -> HourlyFactConsumer:
    """Create an hourly consumer with an empty job table and log compaction disabled."""
    empty_jobs = empty_frame(spark, JOB)
    consumer = HourlyFactConsumer(spark, lambda: empty_jobs, output)
    consumer.compact_after = None
    return consumer


def _create_inbox(consumer: HourlyFactConsumer | PartitionTotalsConsumer) -> Inbox:
    inbox = Inbox(consumer)
    if inbox.folder.names():
        raise FileExistsError(f"{consumer.output.path} holds an earlier rehearsal")
    return inbox


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = "2025-07-03 12:30:00",
) -> DataFrame:
    """Restart the hourly consumer at `stop_at` and report final totals and clicks at the stop."""
    messages = read_raw_messages(spark, data_dir)
    before_stop = col("msg_time") < utc_timestamp_literal(stop_at)
    initial_consumer = _consumer_without_companies(spark, output)
    inbox = _create_inbox(initial_consumer)
    inbox.deliver("before_stop", messages.filter(before_stop))
    initial_consumer.consume(inbox.topic)
    (last_batch_id,) = initial_consumer.log.read().agg(F.max("batch_id")).first()

    inbox.deliver("while_down", messages.filter(~before_stop))
    restarted_consumer = _consumer_without_companies(
        spark, initial_consumer.output.path
    )
    restarted_consumer.consume(inbox.topic)

    batch_id = col("batch_id")
    return (
        restarted_consumer.log.read()
        .groupBy(*HOUR_KEY)
        .agg(
            *[max_by(name, batch_id).alias(name) for name in MEASURES],
            max_by("clicks", when(batch_id <= lit(last_batch_id), batch_id)).alias(
                "clicks_at_stop"
            ),
        )
    )


def stream_start_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "latest",
    start_at: str = "2025-07-03",
) -> DataFrame:
    """Start a new consumer at `start_at` and report skipped and consumed messages per partition."""
    messages = read_raw_messages(spark, data_dir)
    before_start = col("msg_time") < utc_timestamp_literal(start_at)
    consumer = PartitionTotalsConsumer(spark, output)
    inbox = _create_inbox(consumer)
    inbox.deliver("before_start", messages.filter(before_start))
    subscription = consumer.subscribe(inbox.topic, start)
    inbox.deliver("after_start", messages.filter(~before_start))
    consumer.drain(subscription)
    return (
        messages.groupBy("msg_partition")
        .agg(count("*").alias("messages"))
        .join(consumer.result(), "msg_partition", "left")
        .fillna(0, subset=["consumed", "clicks", "spend"])
        .withColumn("skipped", col("messages") - col("consumed"))
        .select("msg_partition", "skipped", *consumer.figures)
    )


def stream_dimension_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the hourly consumer day by day, joining each batch to the job table as of that day."""

    def read_jobs_as_of_batch() -> DataFrame:
        batch_date = lit(inbox.latest_day()).cast("date")
        is_known = col("created_at").isNull() | (utc_date("created_at") <= batch_date)
        return read_job_table(spark, data_dir).filter(is_known)

    consumer = HourlyFactConsumer(spark, read_jobs_as_of_batch, output)
    inbox = Inbox(consumer)
    replay_by_day(consumer, open_retained_topic(spark, data_dir))
    batch_dates = consumer.batches().select(
        "batch_id", col("batch_date").alias("written_on")
    )
    return (
        consumer.newest_versions()
        .join(batch_dates, "batch_id", "left")
        .select(
            *HOUR_KEY, "written_on", "company_id", "clicks", "conversion", "spend_hour"
        )
    )


def stream_progress_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the hourly consumer day by day and report per-batch progress from its journal.

    Message and key counts come from the fact log, which records each exactly once even after
    executor loss.
    """
    consumer = _consumer_without_companies(spark, output)
    replay_by_day(consumer, open_retained_topic(spark, data_dir))
    run_window = Window.partitionBy("run_id").orderBy("batch_id")
    batches = consumer.batches().join(
        compute_batch_deltas(consumer.log.read()), list(BATCH_KEY)
    )
    return batches.select(
        (row_number().over(run_window) - 1).cast("bigint").alias("batch_no"),
        "batch_date",
        col("messages").alias("input_rows"),
        "written_rows",
        "new_keys",
        F.sum("new_keys").over(run_window).alias("total_keys"),
    )


def stream_maintained_fact_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = "2025-07-03 12:30:00",
    jobs_known_until: str = "2025-06-26",
) -> DataFrame:
    """Consume, backfill companies, compact and resume; report company totals after each stage."""
    messages = read_raw_messages(spark, data_dir)
    before_stop = col("msg_time") < utc_timestamp_literal(stop_at)
    jobs = read_job_table(spark, data_dir)
    created_at = col("created_at")
    initial_jobs = jobs.filter(
        created_at.isNull() | (created_at < utc_timestamp_literal(jobs_known_until))
    )
    initial_consumer = HourlyFactConsumer(spark, lambda: initial_jobs, output)
    restarted_consumer = HourlyFactConsumer(
        spark, lambda: jobs, initial_consumer.output.path
    )
    inbox = _create_inbox(initial_consumer)

    def deliver_and_consume(
        consumer: HourlyFactConsumer, name: str, batch: DataFrame
    ) -> None:
        inbox.deliver(name, batch)
        consumer.consume(inbox.topic)

    stages = {
        "consumed": lambda: deliver_and_consume(
            initial_consumer, "before_stop", messages.filter(before_stop)
        ),
        "filled": lambda: initial_consumer.log.fill_companies(jobs),
        "compacted": initial_consumer.log.compact,
        "resumed": lambda: deliver_and_consume(
            restarted_consumer, "while_down", messages.filter(~before_stop)
        ),
    }
    reports = []
    for stage, run_stage in stages.items():
        run_stage()
        facts = current_rows(initial_consumer.log.read())
        by_company = facts.groupBy(lit(stage).alias("stage"), "company_id")
        reports.append(
            materialize(by_company.agg(count("*").alias("fact_rows"), *fact_totals()))
        )
    return reduce(DataFrame.union, reports)


class _FailingProducer(BatchProducer):
    """Producer that simulates a connection failure after half of the batches are acknowledged."""

    has_failed = False

    def range_starts(self, batches: range) -> list[int]:
        return [*super().range_starts(batches), (batches.start + batches.stop) // 2]

    def send_range(self, entry: OutboxEntry, batches: range) -> int:
        if batches.start >= (entry.bounds[0] + entry.bounds[-1]) // 2:
            self.has_failed = True
            raise ConnectionError("the rehearsed loss of the topic")
        return super().send_range(entry, batches)


def publish_confirmed_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Simulate a batch producer failing halfway, retry to completion and read the topic back."""
    output = output or new_shared_path(spark, "publishing")
    events_path = table_path(data_dir, "tracking_events")
    topic = FolderTopic(
        spark, table_path(output, "tracking_messages"), partitions=partitions
    )
    failing_producer = _FailingProducer(spark, topic, output, batch_size=batch_size)
    try:
        failing_producer.publish(events_path)
    except StreamingQueryException:
        if not failing_producer.has_failed:
            raise
    producer = BatchProducer(spark, topic, output, batch_size=batch_size)
    producer.publish(events_path)
    sent_per_attempt = producer.receipts().groupBy("attempt").sum("messages")
    log.info(
        "messages sent in each attempt: %s", dict(sorted(sent_per_attempt.collect()))
    )
    key = col("msg_key").cast("string")
    return decode(topic.read(HEADERS)).select(
        *MESSAGE_ID, *HEADERS, key, "create_time", "ts"
    )
