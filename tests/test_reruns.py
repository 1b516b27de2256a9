"""Incremental runs of a plan must produce the same result as a single run over the full input."""

import pytest

from clickledger.plans.catalog import PLANS
from clickledger.schema import TABLES
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.append_only import DeduplicatingConsumer
from clickledger.streaming.job import LostCheckpointError
from clickledger.streaming.replay import replay
from tests import odd_tables
from tests.support import add_file, assert_matches_sql, at, event, make_message, rows


@pytest.fixture
def run_twice(spark, tmp_path):
    """Run a plan on the edge-case tables before and after adding later messages and fact rows."""
    tables = odd_tables.build_tables(seed=1)
    input_dir = tmp_path / "data"
    incremental_filters = {
        "tracking_messages": lambda row: row["msg_time"] >= at("2025-07-03"),
        "fact_log": lambda row: row["id"] >= 250,
    }

    def run(name):
        for is_incremental, table_names in (
            (False, TABLES),
            (True, incremental_filters),
        ):
            for table in table_names:
                predicate = incremental_filters.get(table, lambda _: False)
                new_rows = [
                    row for row in tables[table] if predicate(row) == is_incremental
                ]
                add_file(input_dir / f"{table}.parquet", table, new_rows)
            result_df = PLANS[name](
                spark, str(input_dir), output=str(tmp_path / "output")
            )
        return result_df

    return run


@pytest.mark.parametrize(
    "name",
    [
        "stream_closed_hours",
        "stream_dedup_events",
        "stream_sliding_campaign_traffic",
        "stream_click_bursts",
        "stream_click_conversion_match",
        "stream_spend_alerts",
        "stream_campaign_silence",
        "stream_dimension_refresh",
        "stream_progress_report",
        "quarantine_replay_fact",
    ],
)
def test_rerun_processes_new_messages(run_twice, odd_dir, name):
    assert_matches_sql(run_twice(name), name, odd_dir)


@pytest.mark.parametrize(
    ("name", "columns"),
    [("stream_watermarked_fact", ()), ("fact_company_backfill", ("id", "company_id"))],
)
def test_incremental_runs_match_full_run(spark, run_twice, odd_dir, name, columns):
    assert rows(run_twice(name), *columns) == rows(
        PLANS[name](spark, odd_dir), *columns
    )


def test_multi_batch_replay_processes_new_messages_exactly_once(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), batch_bytes=1)
    output_dir = str(tmp_path / "output")
    for n in (1, 2):
        add_file(
            tmp_path / "topic", "tracking_messages", [make_message(n, event(bid=n))]
        )
        assert replay(DeduplicatingConsumer(spark, output_dir), topic).count() == n
    with pytest.raises(LostCheckpointError):
        replay(
            DeduplicatingConsumer(spark, output_dir, str(tmp_path / "new_checkpoint")),
            topic,
        )
