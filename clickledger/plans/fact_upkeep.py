"""Jobs that build, import, compact and correct hourly fact tables."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.operators import dashboard, versions
from clickledger.operators.dimensions import backfill_missing_companies
from clickledger.operators.events import with_event_time
from clickledger.operators.hourly import BACKFILL_SOURCE, fact_rows, aggregate_hourly
from clickledger.operators.keyed import compute_fingerprint, join_lookup
from clickledger.plans.inputs import (
    open_consumer_log,
    read_legacy_facts,
    fact_log,
    read_job_table,
    read_staged_facts,
    read_stored_events,
)
from clickledger.schema import FACT, FACT_LOG, HOUR_KEY
from clickledger.session import materialize, new_shared_path
from clickledger.sinks.dated_table import DatePartitionedTable, collect_distinct_dates
from clickledger.sinks.snapshots import SnapshotTable, replace_table
from clickledger.sources import legacy_csv
from clickledger.sources.files import Location
from clickledger.sources.tables import read_table, table_path


def hourly_fact(
    spark: SparkSession, data_dir: str, source: str = BACKFILL_SOURCE
) -> DataFrame:
    """Compute hourly facts with company ids from stored events, without writing them."""
    hourly_totals = aggregate_hourly(
        with_event_time(read_stored_events(spark, data_dir))
    )
    return fact_rows(hourly_totals, read_job_table(spark, data_dir), source).select(
        *FACT
    )


def batch_hourly_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = BACKFILL_SOURCE,
) -> DataFrame:
    """Backfill `hourly_fact` from stored events, overwriting only the affected date partitions."""
    path = table_path(output or new_shared_path(spark, "backfill"), "hourly_fact")
    table = DatePartitionedTable(spark, path, FACT)
    table.replace_dates(hourly_fact(spark, data_dir, source))
    return table.read()


def legacy_fact_import(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Import legacy exports into `legacy_facts`, writing invalid lines to `legacy_quarantine`.

    Lines are read from `csv_files` if given, otherwise from the `legacy_fact_lines` table.
    """
    output = output or new_shared_path(spark, "legacy_import")
    if csv_files:
        lines = legacy_csv.read_lines(spark, csv_files)
    else:
        lines = read_table(spark, data_dir, "legacy_fact_lines")
    replace_table(legacy_csv.invalid_lines(lines), output, "legacy_quarantine")
    return replace_table(legacy_csv.legacy_facts(lines), output, "legacy_facts")


def fact_latest_version(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the fact log into `current_facts`, keeping the latest version per key and run."""
    output = output or new_shared_path(spark, "compaction")
    current_facts = versions.current_rows(fact_log(spark, data_dir))
    return replace_table(current_facts, output, "current_facts", "dates")


def fact_cross_run_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge runs restarted from zero after checkpoint loss into `merged_facts`, one row per key."""
    merged = versions.merge_runs(versions.current_rows(fact_log(spark, data_dir)))
    return replace_table(
        merged, output or new_shared_path(spark, "run_merge"), "merged_facts", "dates"
    )


def fact_history_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union legacy and streamed facts into `fact_history`, preferring streamed rows on overlap."""
    history = versions.merge_legacy_history(
        fact_log(spark, data_dir), read_legacy_facts(spark, data_dir)
    )
    return replace_table(
        history, output or new_shared_path(spark, "history"), "fact_history", "dates"
    )


def fact_stage_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged restatements into `keyed_facts` and label rows as updated, inserted or kept.

    A new table is initialized with the latest logged version of each key.
    """
    path = table_path(output or new_shared_path(spark, "upsert"), "keyed_facts")
    table = DatePartitionedTable(spark, path, FACT)
    table.create_if_missing(versions.get_latest_log_rows(fact_log(spark, data_dir)))
    staged = versions.get_latest_staged_rows(read_staged_facts(spark, data_dir))
    existing_keys = table.read().select(*HOUR_KEY, lit("updated").alias("action"))
    changes = join_lookup(staged, existing_keys, HOUR_KEY, nulls_match=True)
    changes = materialize(changes.fillna({"action": "inserted"}))
    table.upsert(changes, HOUR_KEY)
    actions = changes.select(*HOUR_KEY, "action")
    return join_lookup(table.read(), actions, HOUR_KEY, nulls_match=True).fillna(
        {"action": "kept"}
    )


def _backfill_log_copy(
    table: DatePartitionedTable, source: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Sync a log copy and backfill company ids. Return the `id` and `dates` of backfilled rows."""
    table.recover()
    if table.location.exists():
        new_rows = materialize(source.join(table.read(), "id", "left_anti"))
        table.merge(
            collect_distinct_dates(new_rows),
            lambda existing: existing.unionByName(new_rows),
        )
    table.create_if_missing(source)
    enriched = backfill_missing_companies(table.read(), jobs)
    backfilled = materialize(enriched.filter("backfilled").select("id", "dates"))
    table.merge(
        collect_distinct_dates(backfilled),
        lambda existing: backfill_missing_companies(existing, jobs),
    )
    return backfilled


def fact_company_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill `company_id` on rows written before their job was added to the job table.

    Updates only the affected dates of `fact_log` in the output directory. Unless a consumer wrote
    that table, missing rows are first copied into it from the data directory's log.
    """
    output = output or new_shared_path(spark, "company_backfill")
    jobs = read_job_table(spark, data_dir)
    if table := open_consumer_log(spark, output):
        backfilled = table.fill_companies(jobs)
    else:
        table = DatePartitionedTable(spark, table_path(output, "fact_log"), FACT_LOG)
        backfilled = _backfill_log_copy(table, fact_log(spark, data_dir), jobs)
    facts = table.read().select("id", "job_id", "dates", "company_id")
    backfill_flags = backfilled.select("id", lit(True).alias("backfilled"))
    return facts.join(backfill_flags, "id", "left").fillna({"backfilled": False})


def compact_fact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop superseded versions from the log in a stopped consumer's output directory."""
    log = open_consumer_log(spark, data_dir)
    if log is None:
        raise FileNotFoundError(f"no consumer has written a fact log in {data_dir}")
    log.compact()
    return log.read().select(*FACT_LOG)


def fact_table_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact, restate and backfill `hourly_fact`, returning the dashboard panels for each stage.

    Each stage refreshes the `panels` table. Reruns are idempotent: a stage is applied once per
    change id, which is derived from the fingerprints of its rows and those of all earlier stages.
    """
    output = output or new_shared_path(spark, "fact_table")
    table = DatePartitionedTable(spark, table_path(output, "hourly_fact"), FACT)
    panels = SnapshotTable(
        spark, table_path(output, "panels"), dashboard.TABLE_PANEL_FIELDS
    )
    stages = {
        "compacted": versions.sum_across_runs(
            versions.current_rows(fact_log(spark, data_dir))
        ),
        "restated": versions.get_latest_staged_rows(read_staged_facts(spark, data_dir)),
        "backfilled": hourly_fact(spark, data_dir),
    }
    change_id, reports = uuid.NAMESPACE_OID, []
    for stage, changes in stages.items():
        facts = materialize(changes.select(*FACT))
        change_id = uuid.uuid5(change_id, compute_fingerprint(facts.drop("updated_at")))
        table.upsert(facts, HOUR_KEY, change_id.hex)
        stage_marker = Location(spark, output) / "stages" / change_id.hex
        stage_marker.write_text_once(str((panels.newest() or 0) + 1))
        snapshot_version = int(stage_marker.read_text())
        panels.publish(dashboard.build_table_panels(table.read()), snapshot_version)
        reports.append(
            panels.read(before=snapshot_version + 1).select(
                lit(stage).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, reports)
