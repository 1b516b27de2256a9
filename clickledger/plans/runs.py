"""Plans that publish stored events or run the pipeline end to end, from events to topic to facts.

A `topic` is `kafka://host:port/name` or a directory. It defaults to the `spark.clickledger.topic`
setting, falling back to the `tracking_messages` table in the output directory. Jobs and facts are
stored in the database configured by `spark.clickledger.database.*`, if any, and otherwise in the
data and output directories respectively.
"""

import json
import threading
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickledger.functions.measures import total
from clickledger.operators.events import decode
from clickledger.operators.gates import DataQualityError
from clickledger.operators.versions import compute_deltas_since
from clickledger.plans.inputs import read_job_table
from clickledger.schema import EVENT, FACT, empty_frame
from clickledger.session import materialize, new_shared_path
from clickledger.sinks.database_tables import read_jobs
from clickledger.sinks.dated_table import collect_distinct_dates
from clickledger.sinks.fact_log import BATCHES_PER_COMPACTION
from clickledger.sinks.writes import write_once
from clickledger.sources.database import Database
from clickledger.sources.tables import table_path
from clickledger.sources.topics import Topic, open_topic
from clickledger.streaming.hourly_facts import HourlyFactConsumer
from clickledger.streaming.job import DEFAULT_INTERVAL, await_current_batch
from clickledger.streaming.producers import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_RANGE_BATCHES,
    BatchProducer,
    Producer,
)

TOPIC_SETTING = "spark.clickledger.topic"


def _resolve_topic(spark: SparkSession, output: str, address: str | None) -> Topic:
    address = address or spark.conf.get(TOPIC_SETTING, None)
    return open_topic(spark, address or table_path(output, "tracking_messages"))


def _create_hourly_consumer(
    spark: SparkSession, data_dir: str, output: str
) -> HourlyFactConsumer:
    database = Database.from_settings(spark)
    if database is None:
        return HourlyFactConsumer(
            spark, lambda: read_job_table(spark, data_dir), output
        )
    return HourlyFactConsumer(
        spark, lambda: read_jobs(database), output, database=database
    )


def publish_events_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish each stored event as a JSON message keyed by its job, and read the topic back."""
    output = output or new_shared_path(spark, "publishing")
    producer = Producer(spark, _resolve_topic(spark, output, topic), output)
    producer.publish(table_path(data_dir, "tracking_events"))
    payload_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return decode(producer.topic.read()).select(*payload_cols, *EVENT)


def publish_events_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    range_batches: int = DEFAULT_RANGE_BATCHES,
) -> DataFrame:
    """Publish the stored events oldest first in numbered batches, and return the sent messages."""
    output = output or new_shared_path(spark, "publishing")
    batch_options = {"batch_size": batch_size, "range_batches": range_batches}
    producer = BatchProducer(
        spark, _resolve_topic(spark, output, topic), output, **batch_options
    )
    producer.publish(table_path(data_dir, "tracking_events"))
    return producer.outbox.read().select(
        "batch_no", "msg_key", "create_time", "ts", "msg_value"
    )


def _build_run_report(facts: DataFrame, job_count: int, published: int) -> DataFrame:
    status = (
        when(count("*") == 0, "empty").otherwise("pass")
        if job_count
        else lit("no_jobs")
    )
    return facts.agg(
        lit(job_count).cast("bigint").alias("job_rows"),
        lit(published).cast("bigint").alias("published"),
        count("*").alias("fact_rows"),
        total("clicks").alias("total_clicks"),
        total("conversion").alias("total_conversions"),
        F.round(total("spend_hour")).alias("total_spend"),
        status.alias("status"),
    )


def _read_deltas_since(consumer: HourlyFactConsumer, first_batch_id: int) -> DataFrame:
    """Return the deltas added to the consumer's fact table from `first_batch_id` onward."""
    if consumer.stored:
        fact_log = consumer.stored.read()
    else:
        recent_facts = consumer.log.read().filter(col("batch_id") >= first_batch_id)
        fact_log = consumer.log.read(
            collect_distinct_dates(consumer.of_this_run(recent_facts))
        )
    return compute_deltas_since(consumer.of_this_run(fact_log), first_batch_id)


def scheduled_run_verified(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Check the job table, publish and aggregate the events, and return a run report.

    The status is 'no_jobs' (remaining steps skipped), 'empty' or 'pass'. Runs that share an output
    directory are incremental, and each reports only its own batches, so older rows cannot mask a
    failure. Reusing a `run_key`, such as the scheduled time, is a retry: it resumes that run, or
    returns its saved report if it already passed.
    """
    output = output or new_shared_path(spark, "scheduled_run")
    consumer = _create_hourly_consumer(spark, data_dir, output)
    run_dir = (
        consumer.output / "runs" / f"run-{quote(run_key or uuid.uuid4().hex, safe='')}"
    )
    if (run_dir / "passed").exists():
        return spark.read.parquet((run_dir / "passed").path)
    job_count = consumer.read_jobs().count()
    if job_count == 0:
        return _build_run_report(empty_frame(spark, FACT), job_count, published=0)
    producer = Producer(spark, _resolve_topic(spark, output, topic), output)

    # Deltas are computed against earlier row versions, so only compact the log before the run.
    consumer.compact_after = None
    if not (run_dir / "start").exists():
        consumer.log.compact(BATCHES_PER_COMPACTION)
        first_batch_ids = [producer.next_batch_id(), consumer.next_batch_id()]
        (run_dir / "start").write_text_once(json.dumps(first_batch_ids))
    first_producer_batch_id, first_consumer_batch_id = json.loads(
        (run_dir / "start").read_text()
    )

    producer.publish(table_path(data_dir, "tracking_events"))
    consumer.consume(producer.topic)
    facts = _read_deltas_since(consumer, first_consumer_batch_id)
    report = materialize(
        _build_run_report(
            facts, job_count, producer.messages_sent(first_producer_batch_id)
        )
    )
    write_once(report.filter("status = 'pass'"), run_dir / "passed")
    return report


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Scheduler entry point: run `scheduled_run_verified` and raise unless the status is 'pass'."""
    report = scheduled_run_verified(spark, data_dir, output, topic, run_key)
    if (status := report.first().status) != "pass":
        raise DataQualityError(f"the run ended with the status {status!r}", report)
    return report


def stream_broker_live_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    interval: str = DEFAULT_INTERVAL,
    seconds: float = 1.0,
) -> DataFrame:
    """Run the producer and consumer concurrently for `seconds`, drain the backlog, and report.

    The report includes the topic and fact store types, and the consumed and published message
    counts for reconciliation.
    """
    output = output or new_shared_path(spark, "live_run")
    producer = Producer(spark, _resolve_topic(spark, output, topic), output)
    consumer = _create_hourly_consumer(spark, data_dir, output)
    job_count = consumer.read_jobs().count()
    events = producer.events_at(table_path(data_dir, "tracking_events"))
    messages = consumer.subscribe(producer.topic)

    stop_event = threading.Event()
    timer = threading.Timer(seconds, stop_event.set)
    timer.daemon = True
    with consumer.running(messages, interval) as consumer_query:
        timer.start()
        producer.run_until(stop_event, events, interval)
        await_current_batch(consumer_query)
    consumer.drain(messages)

    return _build_run_report(
        consumer.result(), job_count, producer.messages_sent()
    ).withColumns(
        {
            "consumed": consumer.batches().agg(total("input_rows")).scalar(),
            "topic_kind": lit(producer.topic.kind),
            "store_kind": lit(
                "database" if Database.from_settings(spark) else "folder"
            ),
        }
    )
