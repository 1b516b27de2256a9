"""Tests for the JDBC source and sinks, using an embedded Derby database."""

from datetime import date

import pytest

from clickledger.plans.catalog import PLANS
from clickledger.plans.inputs import read_input_table
from clickledger.schema import FACT
from clickledger.session import session_settings
from clickledger.sources.database import (
    PASSWORD_ENV_VAR,
    SETTING_PREFIX,
    Database,
    embedded_database,
)
from clickledger.streaming.job import LostCheckpointError
from tests.support import (
    assert_matches_sql,
    event,
    make_message,
    rows,
    write_tables,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_database_loads_from_settings_and_hides_password(spark, monkeypatch):
    assert Database.from_settings(spark) is None
    # These are dummy credentials for the test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up-password")
    settings = {
        f"{SETTING_PREFIX}url": "jdbc:example",
        f"{SETTING_PREFIX}user": "loader",
    }
    with session_settings(spark, settings):
        db = Database.from_settings(spark)
    assert (db.url, db.user, db.password) == (
        "jdbc:example",
        "loader",
        "made-up-password",
    )
    assert db.password not in repr(db)


def test_reports_read_input_tables_from_database(spark, database, odd_dir, empty_dir):
    settings = {f"{SETTING_PREFIX}url": database.url}
    for name in ("master_job", "master_publisher", "fact_log"):
        database.append(
            read_input_table(spark, odd_dir, name).drop("created_at"), f"our_{name}"
        )
        settings[f"{SETTING_PREFIX}table.{name}"] = f"our_{name}"
    with session_settings(spark, settings):
        for name in (
            "id_domains",
            "job_dimension_check",
            "verify_fact_runs",
            "kpi_totals",
        ):
            assert_matches_sql(PLANS[name](spark, empty_dir), name, odd_dir)


def test_consumer_appends_to_existing_sql_table(spark, database, tmp_path):
    columns_ddl = ", ".join(map(" ".join, FACT.items())).replace(
        "string", "VARCHAR(40)"
    )
    database.transact(
        "CREATE TABLE ads (id BIGINT, company_id INT)",
        "INSERT INTO ads VALUES (1, 7)",
        f"CREATE TABLE ad_facts ({columns_ddl})",
        "INSERT INTO ad_facts (job_id, clicks) VALUES (1, 9), (1, 9)",
    )
    input_dir = write_tables(tmp_path, tracking_messages=[make_message(0, event())])
    with session_settings(spark, {f"{SETTING_PREFIX}url": database.url}):
        result_df = PLANS["stream_into_sql_table"](
            spark, input_dir, table="ad_facts", jobs="ads"
        )
        with pytest.raises(LostCheckpointError):
            PLANS["stream_into_sql_table"](
                spark, input_dir, table="ad_facts", jobs="ads"
            )
    assert result_df.dtypes == list(FACT.items())
    assert rows(result_df, "clicks", "company_id") == [(1, 7), (9, None), (9, None)]
