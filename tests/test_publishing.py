"""Published messages, read back with Python's JSON parser, must exactly match the stored events."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickledger.plans.inputs import read_raw_messages
from clickledger.plans.rehearsals import publish_confirmed_partitions
from clickledger.plans.runs import publish_events_batch, publish_events_stream
from clickledger.schema import EVENT
from clickledger.session import session_settings
from clickledger.sources.tables import table_path
from tests.support import collect_records, rows


@pytest.fixture
def stored(data_dir) -> list[dict]:
    return pq.read_table(table_path(data_dir, "tracking_events")).to_pylist()


def sent_event(message: dict) -> dict:
    """Parse the event from a message and assert that the message key is its job ID."""
    event = json.loads(message["msg_value"])
    assert message["msg_key"] == (
        None if event["job_id"] is None else str(event["job_id"])
    )
    return event


def as_multiset(events) -> Counter:
    """Count events by serialized JSON, so field order and numeric type (4 vs. 4.0) both matter."""
    return Counter(map(json.dumps, events))


def sending_order(event: dict) -> tuple:
    return tuple(
        (event[name] is None, event[name]) for name in ("ts", "create_time", "job_id")
    )


def test_stream_publishes_each_stored_event_once(spark, data_dir, stored):
    messages = collect_records(publish_events_stream(spark, data_dir))
    assert as_multiset(map(sent_event, messages)) == as_multiset(stored)
    for message in messages:
        assert {name: message[name] for name in EVENT} == sent_event(message)


def test_publishes_batches_of_fifty_in_timestamp_order(
    spark, data_dir, stored, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        outbox_df = publish_events_batch(spark, data_dir, str(tmp_path))
    messages = collect_records(outbox_df)
    assert as_multiset(map(sent_event, messages)) == as_multiset(stored)
    for message in messages:
        assert all(
            message[name] == sent_event(message)[name] for name in ("create_time", "ts")
        )

    actual = sorted(
        (row["batch_no"], sending_order(sent_event(row))) for row in messages
    )
    sort_keys = sorted(map(sending_order, stored))
    assert actual == [(i // 50 + 1, sort_key) for i, sort_key in enumerate(sort_keys)]

    topic_df = read_raw_messages(spark, str(tmp_path)).selectExpr(
        "string(msg_key)", "string(msg_value)"
    )
    assert rows(topic_df) == rows(outbox_df, "msg_key", "msg_value")


def test_retry_resumes_in_order_without_offset_gaps(spark, data_dir, stored):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        messages = rows(publish_confirmed_partitions(spark, data_dir))
    partitions = defaultdict(list)
    partition_by_key = {}
    first_attempt_batches = -(-len(stored) // 50) // 2
    for partition, offset, batch_no, attempt, key, create_time, ts in messages:
        assert offset == len(partitions[partition]) and 0 <= partition < 12
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        assert attempt == (1 if batch_no <= first_attempt_batches else 2)
        event = {"ts": ts, "create_time": create_time, "job_id": key and int(key)}
        partitions[partition].append((batch_no, sending_order(event)))
    assert all(entries == sorted(entries) for entries in partitions.values())
    indexed_keys = enumerate(sorted(map(sending_order, stored)))
    assert sorted(sum(partitions.values(), [])) == [
        (i // 50 + 1, sort_key) for i, sort_key in indexed_keys
    ]


def test_zero_batch_size_is_rejected(spark, empty_dir):
    with pytest.raises(ValueError, match="batch_size"):
        publish_events_batch(spark, empty_dir, batch_size=0)
