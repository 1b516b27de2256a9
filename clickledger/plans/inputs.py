"""Input table readers shared by the plans."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.events import decode
from clickledger.operators.versions import current_rows
from clickledger.schema import FACT_LOG, TABLES, empty_frame
from clickledger.sinks.fact_log import FactLog
from clickledger.sinks.snapshots import SNAPSHOT_PREFIX, SnapshotTable
from clickledger.sources.database import SETTING_PREFIX, Database
from clickledger.sources.files import Location
from clickledger.sources.legacy_csv import legacy_facts
from clickledger.sources.tables import read_parquet, read_table, table_path
from clickledger.sources.topics import FolderTopic

FACTS_SETTING = "spark.clickledger.facts"

# Fact tables written by jobs. By default, reports read the first one that exists.
FACT_TABLES = (
    "fact_log",
    "validated_facts",
    "hourly_fact",
    "keyed_facts",
    "merged_facts",
    "current_facts",
)


def _database_table(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"{SETTING_PREFIX}table.{name}", None)


def _is_consumer_log(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, table_path(data_dir, name)).count("run_id=*") > 0


def open_consumer_log(spark: SparkSession, data_dir: str) -> FactLog | None:
    """Return the directory's `fact_log` table if a consumer wrote it, otherwise None."""
    is_log = _is_consumer_log(spark, data_dir, "fact_log")
    return FactLog(spark, table_path(data_dir, "fact_log")) if is_log else None


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in any supported layout from `data_dir`, or from the database if configured.

    Undeclared table names use the fact log schema. Missing columns are filled with nulls.
    """
    fields = TABLES.get(name, FACT_LOG)
    location = Location(spark, table_path(data_dir, name))
    if table := _database_table(spark, name):
        database = Database.from_settings(spark)
        if database is None:
            raise ValueError(
                f"{name} is placed in a database, but {SETTING_PREFIX}url is not set"
            )
        df = database.read(table, fields)
        return empty_frame(spark, fields).unionByName(df, allowMissingColumns=True)
    if _is_consumer_log(spark, data_dir, name):
        return FactLog(spark, location.path).read().select(*fields)
    if location.count(f"{SNAPSHOT_PREFIX}*"):
        return SnapshotTable(spark, location.path, fields).read()
    return read_parquet(spark, location.path, fields)


def read_fact_table(
    spark: SparkSession, data_dir: str, name: str | None
) -> tuple[DataFrame, bool]:
    """Return the named or default fact table and whether it is a versioned log."""

    def table_exists(table: str) -> bool:
        return bool(_database_table(spark, table)) or (
            Location(spark, table_path(data_dir, table)).exists()
        )

    name = name or spark.conf.get(FACTS_SETTING, None)
    name = name or next(filter(table_exists, FACT_TABLES), "fact_log")
    has_versions = name == "fact_log" or _is_consumer_log(spark, data_dir, name)
    return read_input_table(spark, data_dir, name), has_versions


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracking_events")


def read_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "master_job")


def read_publisher_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "master_publisher")


def fact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "fact_log")


def read_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "fact_stage")


def current_facts(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read a fact table, dropping superseded versions so that sums do not double count."""
    facts, has_versions = read_fact_table(spark, data_dir, table)
    return current_rows(facts) if has_versions else facts


def read_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_facts(read_table(spark, data_dir, "legacy_fact_lines"))


def open_retained_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "tracking_messages"))


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_retained_topic(spark, data_dir).read()


def read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(read_raw_messages(spark, data_dir))
