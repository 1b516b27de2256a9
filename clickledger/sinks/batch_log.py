"""An append-only table with idempotent batch writes."""

import time

from pyspark.sql import DataFrame, SparkSession

from clickledger.schema import BATCH_KEY, Fields, drop_fields
from clickledger.sinks.writes import write_once
from clickledger.sources.files import Location, open_table_folder
from clickledger.sources.tables import read_or_empty


def new_run_id() -> int:
    """Return the current epoch time in milliseconds, so later runs get higher IDs."""
    return time.time_ns() // 1_000_000


class BatchLog:
    """A Parquet table partitioned as `run_id=R/batch_id=B`. Batch IDs restart in each run."""

    def __init__(self, spark: SparkSession, path: str, fields: Fields):
        self.location = open_table_folder(spark, path, "run_id=")
        self.fields = drop_fields(fields, *BATCH_KEY)

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> int:
        """Append a batch and return its row count. Empty or already written batches are skipped."""
        return write_once(df.select(*self.fields), self._folder(run_id, batch_id))

    def read(self) -> DataFrame:
        """Read all rows, including their `run_id` and `batch_id`."""
        return read_or_empty(self.location, self.fields | BATCH_KEY)

    def read_batch(self, run_id: int, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return read_or_empty(self._folder(run_id, batch_id), self.fields)

    def _folder(self, run_id: int, batch_id: int) -> Location:
        return self.location / f"run_id={run_id}" / f"batch_id={batch_id}"
