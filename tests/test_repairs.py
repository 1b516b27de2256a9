"""Tests for replaying repaired messages, covering the stored output and the amount of data read.

All payloads are synthetic, and many deliberately have wrong types or are corrupted.
"""

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.functions.payloads import INTEGER_FIELDS
from clickledger.operators.schema_drift import repaired_events
from clickledger.plans.inputs import read_job_table, open_retained_topic
from clickledger.schema import REJECT
from clickledger.sinks.dated_table import DatePartitionedTable
from clickledger.streaming import repairs
from tests.support import event, make_message, physical_plan, rows, write_tables


@pytest.fixture
def consume(spark, tmp_path):
    """Provide a function that runs a RepairingConsumer on messages and returns the consumer."""

    def run(messages):
        jobs = [{"id": 1, "company_id": 7}]
        input_dir = write_tables(
            tmp_path / "data", tracking_messages=messages, master_job=jobs
        )
        output_dir = str(tmp_path / "output")
        consumer = repairs.RepairingConsumer(
            spark, lambda: read_job_table(spark, input_dir), output_dir
        )
        consumer.consume(open_retained_topic(spark, input_dir))
        return consumer

    return run


def test_only_incomplete_messages_are_reparsed(consume, monkeypatch):
    reparsed_offsets = []

    def record_offsets_and_repair(messages_df):
        reparsed_offsets.extend(offset for (offset,) in rows(messages_df, "msg_offset"))
        return repaired_events(messages_df)

    monkeypatch.setattr(repairs, "repaired_events", record_offsets_and_repair)
    quoted_int_events = [event(**{name: str(event()[name])}) for name in INTEGER_FIELDS]
    events = [
        event(),
        event(track="view"),
        event("2025-07-01T10:00:00.5"),
        *quoted_int_events,
    ]
    consumer = consume(
        [make_message(offset, payload) for offset, payload in enumerate(events)]
    )
    assert rows(consumer.facts.read(), "company_id", "clicks", "spend_hour") == [
        (7, 7, 7.0)
    ]
    assert rows(consumer.batches(), "input_rows") == [(8,)]
    assert reparsed_offsets == [2, 3, 4, 5, 6, 7]


def test_repair_handles_duplicates_and_null_keys_and_preserves_rejected_payloads(
    consume,
):
    duplicate = make_message(0, event(job_id="1", group_id=None, bid=2))
    rejects = [
        (make_message(3, None), "unreadable"),
        (make_message(4, b""), "unreadable"),
        (make_message(5, b"\xff"), "unreadable"),
        (make_message(6, event(track="view")), "unknown_track"),
        (make_message(7, event(track=None, bid="1")), "unknown_track"),
    ]
    accepted = [
        make_message(1, event(group_id=None)),
        make_message(2, event(group_id=20.0, bid=None)),
    ]
    consumer = consume(
        [duplicate, duplicate, *accepted, *(message for message, _ in rejects)]
    )
    columns = (
        "group_id",
        "messages_before",
        "messages_after",
        "spend_before",
        "spend_after",
    )
    assert rows(consumer.result(), *columns) == [
        (20, 0, 1, 0.0, 0.0),
        (None, 2, 3, 1.0, 5.0),
    ]
    expected_quarantine = [(*message.values(), reason) for message, reason in rejects]
    assert rows(consumer.quarantine.read(), *REJECT) == expected_quarantine


def test_initial_fact_load_scans_ledger_once(consume, monkeypatch):
    plans = []
    original_create = DatePartitionedTable.create_if_missing

    def record_plan_and_create(table, facts_df, change_id):
        plans.append(physical_plan(facts_df))
        original_create(table, facts_df, change_id)

    monkeypatch.setattr(
        DatePartitionedTable, "create_if_missing", record_plan_and_create
    )
    consumer = consume([make_message(0, event()), make_message(1, event(bid=2))])
    assert rows(consumer.facts.read(), "company_id", "clicks", "bid_set") == [
        (7, 2, 1.5)
    ]
    assert [plan.count("tallies_as_sent") for plan in plans] == [1]


@pytest.mark.parametrize("write", ["create_if_missing", "_overwrite"])
def test_failure_between_ledger_and_fact_writes_does_not_double_count(
    consume, monkeypatch, write
):
    def fail_write(*_):
        raise RuntimeError("stopped before the facts")

    messages = [make_message(0, event()), make_message(1, event(group_id="20"))]
    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, write, fail_write)
        with pytest.raises(StreamingQueryException, match="stopped before the facts"):
            consume(messages)
    assert rows(consume(messages).facts.read(), "group_id", "clicks") == [(20, 2)]


def test_initial_facts_are_created_when_all_messages_need_repair(consume):
    consumer = consume([make_message(0, event(job_id="1"))])
    assert rows(consumer.result(), "messages_before", "messages_after") == [(0, 1)]
    assert rows(consumer.quarantine.read()) == []
