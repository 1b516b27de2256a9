"""Test the CLI in-process using the shared test SparkSession."""

import signal

import pytest

from clickledger import cli
from clickledger.plans.catalog import PLANS
from clickledger.streaming.catalog import CONSUMERS
from clickledger.streaming.running_totals import (
    PartitionTotalsConsumer,
    RunningTotalsConsumer,
)
from tests.support import event, make_message, rows, write_tables


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda line: cli.main(line.split())


@pytest.mark.parametrize(("group", "names"), [("run", PLANS), ("consume", CONSUMERS)])
def test_help_lists_all_plans_and_consumers(command, capsys, group, names):
    with pytest.raises(SystemExit):
        command(f"{group} --help")
    assert set(names) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_plan(spark, command, odd_dir, tmp_path):
    result_dir = tmp_path / "result"
    assert (
        command(
            f"run top_publishers_by_spend --data {odd_dir} --count 2 --result {result_dir}"
        )
        == 0
    )
    assert rows(spark.read.parquet(str(result_dir)), "spend_rank") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("gate", "tables", "exit_code"),
    [
        ("job_dimension_gate", "odd", 0),
        ("job_dimension_gate", "empty", 1),
        ("job_dimension_gate --minimum-jobs 1000", "odd", 1),
        ("fact_gate --run-id 2", "odd", 0),
        ("fact_gate --run-id 3", "odd", 1),
        ("fact_gate", "empty", 1),
        ("scheduled_run", "empty", 1),
    ],
)
def test_quality_gates_set_exit_code(command, request, gate, tables, exit_code):
    assert (
        command(f"run {gate} --data {request.getfixturevalue(f'{tables}_dir')}")
        == exit_code
    )


def test_publish_consume_and_compute_kpis_end_to_end(spark, command, tmp_path):
    events = [event(bid=3), event(track="conversion")]
    jobs = [{"id": 1}]
    data_dir = write_tables(tmp_path, tracking_events=events, master_job=jobs)
    options = f"--topic {tmp_path}/topic --output {tmp_path}/output --once"
    assert (
        command(f"publish --events {data_dir}/tracking_events.parquet {options}") == 0
    )
    assert (
        command(f"consume hourly_fact --jobs {data_dir}/master_job.parquet {options}")
        == 0
    )
    assert (
        command(f"run kpi_totals --data {tmp_path}/output --result {tmp_path}/result")
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(1, 3.0, 1, 100.0)]


def test_sigterm_stops_consumer_after_current_batch(
    spark, command, tmp_path, monkeypatch
):
    def signal_and_write(*args):
        signal.raise_signal(signal.SIGTERM)
        return RunningTotalsConsumer.write_batch(*args)

    monkeypatch.setattr(PartitionTotalsConsumer, "write_batch", signal_and_write)
    data_dir = write_tables(tmp_path, tracking_messages=[make_message(0, event())])
    options = f"--topic {data_dir}/tracking_messages.parquet --output {tmp_path}/output"
    assert command(f"consume partition_totals {options}") == 0
    assert rows(
        PartitionTotalsConsumer(spark, f"{tmp_path}/output").result(), "consumed"
    ) == [(1,)]
