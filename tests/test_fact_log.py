"""Tests for fact log maintenance and for reports over each type of fact table."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickledger.operators.gates import DataQualityError
from clickledger.plans import audits, dashboard
from clickledger.plans.catalog import PLANS
from clickledger.sinks.fact_log import FactLog
from clickledger.sources.topics import FolderTopic
from tests.support import add_file, assert_same_rows, at, make_message, rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_jobs(frame):
    return lambda: frame("master_job", [])


@pytest.fixture
def feed(spark, tmp_path):
    offsets = iter(range(10**6))

    def publish_and_consume(consumer, *events, start="earliest"):
        messages = [make_message(next(offsets), payload) for payload in events]
        add_file(tmp_path / "topic", "tracking_messages", messages)
        consumer.consume(FolderTopic(spark, str(tmp_path / "topic")), start)

    return publish_and_consume


def count_stored_rows(table_dir) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("part-*.parquet")
    )


def test_read_returns_compacted_data_and_only_later_batches(spark, frame, output):
    log = FactLog(spark, output)
    batch_df = frame("fact_log", [{"id": 1}]).selectExpr("*", "1L AS messages")
    for batch_id in (2, 9, 18, 19, 20, 100):
        log.append(batch_df, 1, batch_id)
        if batch_id == 18:
            log.compact()
    assert rows(log.read(), "batch_id") == [(18,), (19,), (20,), (100,)]


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        ("batch_hourly_fact", None),
        ("fact_stage_upsert", "keyed_facts"),
        ("fact_cross_run_merge", None),
        ("fact_latest_version", "current_facts"),
    ],
)
def test_dashboard_and_quality_gate_read_job_output(
    spark, odd_dir, output, plan, table
):
    facts_df = PLANS[plan](spark, odd_dir, output)
    expected = rows(facts_df.selectExpr("count(*)", "sum(clicks)", "sum(spend_hour)"))
    kpis_df = dashboard.dashboard_panels(spark, output, table).filter("panel = 'kpis'")
    assert_same_rows(rows(kpis_df, "fact_rows", "clicks", "spend"), expected)
    report_df = audits.fact_gate(spark, output, table=table)
    assert rows(report_df, "current_rows", "total_clicks") == [expected[0][:2]]


def test_quality_gate_raises_with_report_on_empty_table(spark, empty_dir):
    with pytest.raises(DataQualityError, match="empty") as exc_info:
        audits.fact_gate(spark, empty_dir, table="fact_stage")
    assert rows(exc_info.value.report, "logged_rows", "passed") == [(0, False)]
