"""Tables that are fully overwritten by publishing versioned snapshots."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.schema import Fields, empty_frame
from clickledger.sinks.writes import parquet_writer
from clickledger.sources.files import Draft, Location, open_table_folder
from clickledger.sources.tables import read_parquet, table_path

SNAPSHOT_PREFIX = "snapshot-"

# Retain the latest snapshot, the previous one for batch retries, and one more for slow readers.
SNAPSHOTS_TO_RETAIN = 3


class SnapshotTable:
    """A table of `snapshot-N` directories, where the highest N is the current version.

    An interrupted write leaves the previous snapshot current. A long-running job deletes only the
    expired snapshots that it wrote itself; snapshots from earlier runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        partition_column: str | None = None,
    ):
        self.location = open_table_folder(spark, path, SNAPSHOT_PREFIX)
        self.fields = fields
        self.folder_column = partition_column
        self._written: list[Draft] = []

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest snapshot number (below `before`, if given), or None if none exists."""
        names = [
            name for name in self.location.names() if name.startswith(SNAPSHOT_PREFIX)
        ]
        numbers = [int(name.removeprefix(SNAPSHOT_PREFIX)) for name in names]
        return max((n for n in numbers if before is None or n < before), default=None)

    def publish(self, df: DataFrame, number: int | None = None) -> None:
        """Write snapshot `number` (the next one by default), unless it already exists."""
        if number is None:
            number = (self.newest() or 0) + 1
        elif self._folder(number).exists():
            return
        with Draft(self._folder(number)) as draft:
            parquet_writer(df.select(*self.fields), self.folder_column).save(draft.path)
            draft.publish()
        self._written.append(draft)
        if len(self._written) > SNAPSHOTS_TO_RETAIN:
            self._written.pop(0).discard()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot (below `before`, if given), or an empty DataFrame."""
        number = self.newest(before)
        if number is None:
            return empty_frame(self.location.spark, self.fields)
        return read_parquet(self.location.spark, self._folder(number).path, self.fields)

    def _folder(self, number: int) -> Location:
        return self.location / f"{SNAPSHOT_PREFIX}{number:010d}"


def replace_table(
    df: DataFrame, output: str, name: str, partition_column: str | None = None
) -> DataFrame:
    """Publish a new snapshot of the named table in the output directory and read it back."""
    table = SnapshotTable(
        df.sparkSession, table_path(output, name), dict(df.dtypes), partition_column
    )
    table.publish(df)
    return table.read()
