"""Batch boundaries, restarts and retried batches must not change a consumer's output.

The edge-case messages arrive in stages, split within bursts, between duplicates and across
midnight. Each stage is read by a new consumer instance, and one of them fails after writing,
before Spark commits the batch.
"""

import inspect
from bisect import bisect
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.plans.inputs import read_job_table, open_retained_topic
from clickledger.schema import MESSAGE
from clickledger.sources.database import embedded_database
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.append_only import ArchiveConsumer, ClosedHourConsumer
from clickledger.streaming.catalog import CONSUMERS
from clickledger.streaming.repairs import RepairingConsumer
from clickledger.streaming.replay import replay
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    collect_records,
    rows,
    sql_rows,
)

STAGE_CUTOFFS = [
    at("2025-07-02 12:00:01"),
    at("2025-07-03 00:00:01"),
    at("2025-07-03 12:31:00"),
]
FAILING_STAGE = 2

SQL_PLAN_BY_CONSUMER = {
    "hourly_fact": "stream_hourly_fact",
    "validated_fact": "stream_validated_fact_upsert",
    "late_split": "stream_late_event_split",
    "dashboard": "stream_live_dashboard",
    "closed_hours": "stream_closed_hours",
    "distinct_events": "stream_dedup_events",
    "sliding_traffic": "stream_sliding_campaign_traffic",
    "click_bursts": "stream_click_bursts",
    "conversion_matches": "stream_click_conversion_match",
    "spend_alerts": "stream_spend_alerts",
    "campaign_silences": "stream_campaign_silence",
}


@pytest.fixture(scope="module")
def stages(spark, odd_dir) -> list[list[dict]]:
    messages_by_stage = [[] for _ in range(len(STAGE_CUTOFFS) + 1)]
    for row in collect_records(open_retained_topic(spark, odd_dir).read()):
        messages_by_stage[bisect(STAGE_CUTOFFS, row["msg_time"])].append(row)
    return messages_by_stage


def inject_failure_after_write(consumer):
    write_batch = consumer.write_batch

    def write_and_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    consumer.write_batch = write_and_fail
    return consumer


@pytest.fixture
def consume_in_stages(spark, odd_dir, stages, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def consume(name, **options):
        if "read_jobs" in inspect.signature(CONSUMERS[name]).parameters:
            options["read_jobs"] = lambda: read_job_table(spark, odd_dir)
        make_consumer = partial(
            CONSUMERS[name], spark, output=str(tmp_path / "output"), **options
        )
        for stage_index, stage in enumerate(stages):
            add_file(tmp_path / "topic", "tracking_messages", stage)
            if stage_index == FAILING_STAGE:
                with pytest.raises(
                    StreamingQueryException, match="lost before the commit"
                ):
                    inject_failure_after_write(make_consumer()).consume(topic)
            else:
                make_consumer().consume(topic)
        return make_consumer()

    return consume


@pytest.mark.parametrize("name", ["hourly_fact", "keyed_fact", "plain_table"])
def test_database_facts_are_correct_after_batch_failure(
    spark, consume_in_stages, odd_dir, name
):
    with embedded_database(spark) as database:
        consumer = consume_in_stages(name, database=database)
        assert_matches_sql(consumer.result(), "stream_hourly_fact", odd_dir)


def test_repair_retry_is_idempotent_and_clears_quarantine(spark, odd_dir, tmp_path):
    make_consumer = partial(
        RepairingConsumer, spark, lambda: read_job_table(spark, odd_dir), str(tmp_path)
    )
    topic = open_retained_topic(spark, odd_dir)
    consumer = make_consumer()
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        inject_failure_after_write(make_consumer()).consume(topic)
    assert_matches_sql(replay(consumer, topic), "quarantine_replay_fact", odd_dir)
    counts = [count for (count,) in rows(consumer.result(), "messages_after") if count]
    assert len(counts) == consumer.facts.read().count()
    assert sum(counts) + consumer.quarantine.read().count() == topic.read().count()


def test_sketches_survive_restarts(consume_in_stages, odd_dir):
    # Sketches are exact at this low cardinality.
    exact_counts_sql = """SELECT dates, publisher_id, count(*), count(DISTINCT create_time),
        count(DISTINCT job_id) FROM decoded_messages GROUP BY ALL"""
    assert rows(consume_in_stages("distinct_counts").result()) == sql_rows(
        odd_dir, exact_counts_sql
    )


def test_archive_stores_messages_exactly_once_and_is_replayable(
    spark, stages, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for stage in stages:
        add_file(tmp_path / "topic", "tracking_messages", stage)
        consumer = ArchiveConsumer(
            spark, str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )
        consumer.consume(topic)
        # Delete the latest commit file so that Spark reprocesses the last batch.
        commit_file = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink()
    consumer.consume(topic)
    assert rows(consumer.result(), *MESSAGE) == rows(topic.read())
    assert rows(open_retained_topic(spark, str(tmp_path / "output")).read()) == rows(
        topic.read()
    )


def test_topic_exceeding_batch_size_is_replayed_by_day(spark, odd_dir, tmp_path):
    consumer = ClosedHourConsumer(spark, str(tmp_path))
    topic = FolderTopic(spark, open_retained_topic(spark, odd_dir).path, batch_bytes=1)
    for source_topic in (topic, open_retained_topic(spark, odd_dir)):
        assert_matches_sql(
            replay(consumer, source_topic), "stream_closed_hours", odd_dir
        )
    daily_counts = sql_rows(
        odd_dir, "SELECT msg_time::DATE, count(*) FROM raw_messages GROUP BY ALL"
    )
    assert (
        rows(consumer.batches().filter("input_rows > 0"), "batch_date", "input_rows")
        == daily_counts
    )
