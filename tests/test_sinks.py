"""Tests for sink behavior after repeated, failed and interrupted writes."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from clickledger.schema import to_ddl
from clickledger.sinks.batch_log import BatchLog
from clickledger.sinks.dated_table import DatePartitionedTable
from clickledger.sinks.snapshots import SNAPSHOTS_TO_RETAIN, SnapshotTable
from tests.support import rows

FIELDS = {"dates": "date", "job_id": "bigint", "clicks": "bigint"}
KEY_COLUMNS = ["dates", "job_id"]
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


@pytest.fixture
def facts(spark):
    return lambda *values: spark.createDataFrame(list(values), to_ddl(FIELDS))


def with_failing_column(df):
    return df.withColumn("clicks", raise_error("lost").cast("bigint"))


def test_batch_log_append_is_idempotent_per_run(spark, facts, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), FIELDS)
    for run_id in (1, 1, 2):
        assert log.append(facts((MONDAY, 1, 5)), run_id, batch_id=0) == 1
    assert rows(log.read()) == [(MONDAY, 1, 5, 1, 0), (MONDAY, 1, 5, 2, 0)]


def test_empty_and_failed_batches_leave_no_files(spark, facts, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), FIELDS)
    assert log.append(facts(), 1, 0) == 0
    with pytest.raises(SparkRuntimeException):
        log.append(with_failing_column(facts((MONDAY, 1, 5))), 1, 1)
    assert rows(log.read()) == []
    assert list(tmp_path.glob("log/run_id=1/*")) == []


@pytest.mark.parametrize("table_type", [BatchLog, DatePartitionedTable, SnapshotTable])
def test_rejects_incompatible_table_layout(spark, tmp_path, table_type):
    (tmp_path / "part-0.parquet").touch()
    for path in (tmp_path, tmp_path / "part-0.parquet"):
        with pytest.raises(FileExistsError):
            table_type(spark, str(path), FIELDS)


def test_failed_publish_preserves_previous_snapshot(spark, facts, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), FIELDS, "dates")
    table.publish(facts((MONDAY, 1, 5), (None, 2, 6)))
    with pytest.raises(SparkRuntimeException):
        table.publish(with_failing_column(facts((MONDAY, 1, 9))))
    assert rows(table.read()) == [(MONDAY, 1, 5), (None, 2, 6)]


def test_retention_deletes_only_old_snapshots_from_same_writer(spark, facts, tmp_path):
    SnapshotTable(spark, str(tmp_path), FIELDS).publish(facts((MONDAY, 1, 0)), number=0)
    table = SnapshotTable(spark, str(tmp_path), FIELDS)
    latest_version = SNAPSHOTS_TO_RETAIN + 1
    for version in range(1, latest_version + 1):
        table.publish(facts((MONDAY, 1, version)), version)
    assert rows(table.read(), "clicks") == [(latest_version,)]
    assert rows(table.read(before=latest_version), "clicks") == [(latest_version - 1,)]
    assert table.newest(before=2) == 0


def test_replace_dates_preserves_other_partitions(spark, facts, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), FIELDS)
    table.replace_dates(facts((MONDAY, 1, 1), (TUESDAY, 1, 2), (None, 1, 3)))
    table.replace_dates(facts((TUESDAY, 2, 4), (None, 2, 5)))
    assert rows(table.read()) == [(MONDAY, 1, 1), (TUESDAY, 2, 4), (None, 2, 5)]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, facts, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), FIELDS)
    table.create_if_missing(facts((MONDAY, 1, 1), (None, None, 2), (None, 3, 3)))
    monday_partition = tmp_path / "table" / f"dates={MONDAY}"
    files_before = sorted(monday_partition.iterdir())
    table.upsert(facts((None, None, 7), (TUESDAY, 1, 8)), KEY_COLUMNS)
    assert rows(table.read()) == [
        (MONDAY, 1, 1),
        (TUESDAY, 1, 8),
        (None, 3, 3),
        (None, None, 7),
    ]
    assert sorted(monday_partition.iterdir()) == files_before


def test_interrupted_merge_recovers_without_data_loss_or_double_counting(
    spark, facts, tmp_path, monkeypatch
):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), FIELDS)
    table.create_if_missing(facts((MONDAY, 1, 1), (TUESDAY, 1, 2)))

    def add_ten_clicks(existing_df):
        return existing_df.withColumn("clicks", col("clicks") + 10)

    def clear_monday_partition_and_fail(_):
        for file in (tmp_path / "table" / f"dates={MONDAY}").iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_overwrite", clear_monday_partition_and_fail)
        table.merge([MONDAY, TUESDAY], add_ten_clicks, "change")
    for _ in range(2):
        table.merge([MONDAY, TUESDAY], add_ten_clicks, "change")
    assert rows(table.read()) == [(MONDAY, 1, 11), (TUESDAY, 1, 12)]
