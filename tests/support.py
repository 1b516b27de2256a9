"""Helpers for building input tables and comparing results with expected rows."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clickledger.plans import sql
from clickledger.schema import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching those returned by `collect_records`."""
    return datetime.fromisoformat(text)


def event(ts="2025-07-01 10:00:00", track="click", **fields) -> dict:
    defaults = {
        "create_time": "event",
        "bid": 1,
        "campaign_id": 10,
        "custom_track": track,
        "group_id": 20,
        "job_id": 1,
        "publisher_id": 5,
        "ts": None if ts is None else str(ts),
    }
    return defaults | fields


def make_message(
    offset: int, payload, arrival=None, partition: int = 0, delay: float = 1
) -> dict:
    """Build a message from an event or raw bytes. Events arrive one second late by default."""
    key = None
    if isinstance(payload, dict):
        arrival = arrival or at(payload["ts"]) + timedelta(seconds=delay)
        key = None if payload.get("job_id") is None else str(payload["job_id"]).encode()
        payload = json.dumps(payload).encode()
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": at(str(arrival or "2025-07-01 10:00:00")),
        "msg_key": key,
        "msg_value": payload,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(table_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file for the named table to a directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(make_arrow_table(name, rows), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    projected = [
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    ]
    return sorted(projected, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a data directory, with the shared views available."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql.prepend_views(query)))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return rows(run_sql(data_dir, query))


def physical_plan(df: DataFrame) -> str:
    """Return the query's full initial physical plan as formatted text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, plan_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the plan's reference SQL."""
    expected = run_sql(data_dir, (sql.SQL_DIR / f"{plan_name}.sql").read_text())
    actual = result.toArrow()
    if plan_name in sql.PLANS_WITHOUT_WRITE_TIME:
        for text in set(actual["updated_at"].to_pylist()):
            updated_at = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(
                tzinfo=UTC
            )
            assert (
                timedelta(0) <= datetime.now(UTC) - updated_at < timedelta(minutes=20)
            )
        actual = actual.drop_columns("updated_at")
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(rows(actual), rows(expected))
