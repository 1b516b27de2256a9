"""Tests for producer and consumer startup, shutdown, restart and journaling."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.operators.gates import DataQualityError
from clickledger.plans import runs
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.producers import BatchProducer, Producer
from clickledger.streaming.running_totals import PartitionTotalsConsumer
from tests.support import add_file, event, make_message, rows, sql_rows, write_tables


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def add_pre_batch_hook(job, hook) -> None:
    write_batch = job.write_batch

    def write_batch_with_hook(batch, batch_id):
        hook()
        return write_batch(batch, batch_id)

    job.write_batch = write_batch_with_hook


@pytest.mark.parametrize(
    ("start", "later_start", "consumed"),
    [("latest", "earliest", 1), ("earliest", "latest", 2)],
)
def test_checkpoint_overrides_starting_offsets(
    spark, topic, tmp_path, start, later_start, consumed
):
    for offset, start_position in enumerate([start, later_start]):
        add_file(
            tmp_path / "topic", "tracking_messages", [make_message(offset, event())]
        )
        consumer = PartitionTotalsConsumer(spark, str(tmp_path / "output"))
        consumer.consume(topic, start_position)
    assert rows(consumer.result(), "consumed", "last_offset") == [(consumed, 1)]


def test_producer_flushes_on_stop_and_restarts_without_duplicates(
    spark, topic, tmp_path
):
    producer = Producer(spark, topic, str(tmp_path / "output"))
    stop_event = threading.Event()

    def add_event_and_request_stop():
        if not stop_event.is_set():
            add_file(tmp_path / "events", "tracking_events", [event(job_id=2)])
            stop_event.set()

    add_file(tmp_path / "events", "tracking_events", [event(), event()])
    add_pre_batch_hook(producer, add_event_and_request_stop)
    producer.run_until(
        stop_event, producer.events_at(str(tmp_path / "events")), "1 hour"
    )
    assert rows(producer.batches(), "batch_id", "written_rows") == [(0, 2), (1, 1)]

    restarted = Producer(spark, topic, str(tmp_path / "output"))
    restarted.publish(str(tmp_path / "events"))
    assert rows(topic.read(), "msg_key") == [(b"1",), (b"1",), (b"2",)]
    assert restarted.messages_sent() == 3


def test_batch_numbering_resumes_after_failed_send(spark, topic, tmp_path, monkeypatch):
    def fail_send(*_):
        raise ConnectionError("no broker")

    producer = BatchProducer(spark, topic, str(tmp_path / "output"), batch_size=2)
    add_file(
        tmp_path / "events", "tracking_events", [event(ts) for ts in (None, "b", "a")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no broker"
    ):
        patch.setattr(FolderTopic, "send", fail_send)
        producer.publish(str(tmp_path / "events"))
    add_file(tmp_path / "events", "tracking_events", [event("c")])
    producer.publish(str(tmp_path / "events"))
    outbox_rows = rows(producer.outbox.read(), "batch_no", "ts")
    assert outbox_rows == [(1, "a"), (1, "b"), (2, None), (3, "c")]
    assert topic.read().count() == producer.messages_sent() == 4


def test_scheduled_run_validates_only_its_own_rows(spark, tmp_path):
    def run(key):
        return rows(
            runs.scheduled_run(
                spark, str(tmp_path), str(tmp_path / "output"), run_key=key
            )
        )

    add_file(tmp_path / "master_job.parquet", "master_job", [{"id": 1}])
    add_file(
        tmp_path / "tracking_events.parquet",
        "tracking_events",
        [event(), event(job_id=2)],
    )
    assert run("12:00") == [(1, 2, 2, 2, 0, 2.0, "pass")]
    with pytest.raises(DataQualityError, match="empty"):
        run("12:01")
    add_file(tmp_path / "tracking_events.parquet", "tracking_events", [event(bid=5)])
    assert run("12:02") == [(1, 1, 1, 1, 0, 5.0, "pass")]
    assert run("12:00") == [(1, 2, 2, 2, 0, 2.0, "pass")]


def test_scheduled_run_retry_is_idempotent(spark, tmp_path):
    events = [event(bid=2), event(bid=2), event(track="conversion")]
    jobs = [{"id": 1}]
    input_dir = write_tables(tmp_path / "data", tracking_events=events, master_job=jobs)
    for _ in range(2):
        report_df = runs.scheduled_run(
            spark, input_dir, str(tmp_path / "output"), run_key="noon"
        )
        assert rows(report_df) == [(1, 3, 1, 2, 1, 4.0, "pass")]


@pytest.mark.parametrize(
    ("tables", "status"),
    [
        ({"tracking_events": [event()]}, "no_jobs"),
        ({"master_job": [{"id": 1}]}, "empty"),
    ],
)
def test_scheduled_run_fails_without_jobs_or_facts(spark, tmp_path, tables, status):
    with pytest.raises(DataQualityError, match=status):
        runs.scheduled_run(
            spark, write_tables(tmp_path, **tables), str(tmp_path / "output")
        )
    assert list((tmp_path / "output").glob("tracking_messages.parquet/batch-*")) == []


def test_live_run_consumes_all_published_messages(spark, odd_dir):
    ((event_count, click_count),) = sql_rows(
        odd_dir,
        "SELECT count(*), count(*) FILTER (custom_track = 'click') FROM tracking_events",
    )
    report_df = runs.stream_broker_live_run(spark, odd_dir, interval="1 second")
    metrics = rows(
        report_df, "published", "consumed", "total_clicks", "status", "topic_kind"
    )
    assert metrics == [(event_count, event_count, click_count, "pass", "folder")]
