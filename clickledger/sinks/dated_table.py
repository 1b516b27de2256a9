"""A date-partitioned Parquet table in which each change rewrites only the affected partitions."""

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.operators.keyed import upsert_by_key
from clickledger.schema import Fields
from clickledger.sinks.writes import parquet_writer
from clickledger.sources.files import Draft, Location, open_table_folder
from clickledger.sources.tables import read_or_empty, read_parquet

PENDING_DIR = "_pending"
APPLIED_DIR = "_applied"


def collect_distinct_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct `dates`. The result is bounded by the date range, not the row count."""
    return [row.dates for row in df.select("dates").distinct().collect()]


def date_partition_filter(dates: list[date | None]) -> Column:
    """Build a predicate matching the given dates that can be pushed down to the scan."""
    predicate = col("dates").isin(
        [lit(day.isoformat()).cast("date") for day in dates if day]
    )
    return predicate | col("dates").isNull() if None in dates else predicate


class DatePartitionedTable:
    """A Parquet table partitioned as `dates=D`. Supports one writer at a time.

    Spark's partition overwrite is not atomic, so an interruption could lose existing rows. A merge
    therefore stages the new partition data under `_pending`, copies it into place, and then writes
    a commit marker under `_applied`. The next writer completes any interrupted merge.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Fields):
        self.spark = spark
        self.location = open_table_folder(spark, path, "dates=")
        self.fields = fields

    def read(self, dates: list[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given date partitions."""
        df = read_or_empty(self.location, self.fields)
        return df if dates is None else df.filter(date_partition_filter(dates))

    def create_if_missing(self, df: DataFrame, change_id: str = "created") -> None:
        """Atomically create the table from `df` if it does not exist."""
        if self.location.exists():
            return
        with Draft(self.location) as staging:
            parquet_writer(df.select(*self.fields), "dates").save(staging.path)
            (staging / APPLIED_DIR / change_id).write_text_once("")
            staging.publish()

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, which must not read from this table."""
        self.recover()
        self._overwrite(df)

    def merge(
        self,
        dates: list[date | None],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the given date partitions with `transform`. Idempotent per `change_id`."""
        change_id = change_id or uuid.uuid4().hex
        if self.has_applied(change_id) or not dates:
            return
        merged = transform(self.read(dates)).select(*self.fields)
        if not self.location.exists():
            self.create_if_missing(merged, change_id)
            return
        with Draft(self.location / PENDING_DIR / change_id) as pending:
            parquet_writer(merged).save(pending.path)
            pending.publish()
        self._apply(change_id)
        pending.discard()

    def upsert(
        self, df: DataFrame, key_cols: Iterable[str], change_id: str | None = None
    ) -> None:
        """Upsert rows by `key_cols`, which must include `dates`."""
        self.merge(
            collect_distinct_dates(df),
            lambda existing: upsert_by_key(existing, df, key_cols),
            change_id,
        )

    def has_applied(self, change_id: str) -> bool:
        """Complete any interrupted merge, then return whether the change has been applied."""
        self.recover()
        return self._receipt(change_id).exists()

    def recover(self) -> None:
        """Complete any merge that was interrupted during the partition overwrite."""
        for change_id in (self.location / PENDING_DIR).names():
            if not self._receipt(change_id).exists():
                self._apply(change_id)

    def _receipt(self, change_id: str) -> Location:
        return self.location / APPLIED_DIR / change_id

    def _apply(self, change_id: str) -> None:
        pending = self.location / PENDING_DIR / change_id
        self._overwrite(read_parquet(self.spark, pending.path, self.fields))
        self._receipt(change_id).write_text_once("")

    def _overwrite(self, df: DataFrame) -> None:
        writer = parquet_writer(df.select(*self.fields), "dates")
        writer.save(
            self.location.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
