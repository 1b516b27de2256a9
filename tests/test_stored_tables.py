"""Tests for batch job output tables after initial runs and reruns."""

import json
from datetime import date

import pytest

from clickledger.plans import fact_upkeep, messages
from clickledger.plans.inputs import fact_log
from clickledger.schema import EVENT, FACT, FACT_LOG, REJECT, drop_fields
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.sources.tables import table_path
from clickledger.sources.topics import FolderTopic
from tests.support import event, make_message, rows, write_tables


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda name, fields: SnapshotTable(
        spark, table_path(output, name), fields
    ).read()


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path, output):
    initial_events = [event("2025-07-01 10:00:00"), event("2025-07-02 10:00:00")]
    backfill_events = [event("2025-07-02 11:00:00")] * 2
    for name, events in {"first": initial_events, "second": backfill_events}.items():
        input_dir = write_tables(tmp_path / name, tracking_events=events)
        facts_df = fact_upkeep.batch_hourly_fact(spark, input_dir, output)
    expected = [(date(2025, 7, 1), 10, 1), (date(2025, 7, 2), 11, 2)]
    assert rows(facts_df, "dates", "hours", "clicks") == expected


def test_staging_upsert_is_idempotent(spark, odd_dir, output):
    first_run = rows(fact_upkeep.fact_stage_upsert(spark, odd_dir, output), *FACT)
    rerun_df = fact_upkeep.fact_stage_upsert(spark, odd_dir, output)
    assert rows(rerun_df, *FACT) == first_run
    assert set(rows(rerun_df, "action")) == {("kept",), ("updated",)}


def test_company_backfill_is_idempotent_and_preserves_other_columns(
    spark, odd_dir, output
):
    first_run = rows(
        fact_upkeep.fact_company_backfill(spark, odd_dir, output), "id", "company_id"
    )
    rerun_df = fact_upkeep.fact_company_backfill(spark, odd_dir, output)
    other_cols = drop_fields(FACT_LOG, "company_id")
    assert rows(rerun_df, "id", "company_id", "backfilled") == [
        (*row, False) for row in first_run
    ]
    assert rows(fact_log(spark, output), *other_cols) == rows(
        fact_log(spark, odd_dir), *other_cols
    )


def test_stores_valid_events_and_quarantines_invalid_messages(
    spark, tmp_path, output, stored
):
    # The second payload is synthetic and intentionally invalid.
    sent = [
        make_message(0, event(bid=3)),
        make_message(1, b"\xff") | {"msg_key": b"\xfe"},
    ]
    messages.quarantine_messages(
        spark, write_tables(tmp_path, tracking_messages=sent), output
    )
    assert rows(stored("good_events", {"msg_offset": "bigint", "bid": "int"})) == [
        (0, 3)
    ]
    assert rows(stored("quarantine", REJECT)) == [(*sent[1].values(), "unreadable")]


def test_repaired_events_are_stored_once_as_well_formed_messages(
    spark, tmp_path, output
):
    mistyped = event("2025-07-01T10:00:00.9", bid=1.0, job_id="1")
    input_dir = write_tables(
        tmp_path,
        tracking_messages=[make_message(0, event()), make_message(1, mistyped)],
    )
    for _ in range(2):
        messages.repair_mistyped_messages(spark, input_dir, output)
    topic = FolderTopic(spark, table_path(output, "repaired_messages"))
    ((offset, _, _, key, value),) = rows(topic.read())
    assert (offset, key) == (1, b"1")
    assert value.decode() == json.dumps(event(), separators=(",", ":"))


def test_events_without_id_are_written_to_separate_table(
    spark, tmp_path, output, stored
):
    events = [event(create_time=None)]
    sent = [make_message(0, event(create_time=None, bid=2))]
    input_dir = write_tables(tmp_path, tracking_events=events, tracking_messages=sent)
    assert rows(messages.store_topic_merge(spark, input_dir, output)) == []
    unidentified_df = stored("unidentified_events", EVENT | {"origin": "string"})
    assert rows(unidentified_df, "origin", "bid") == [("store", 1), ("topic", 2)]
