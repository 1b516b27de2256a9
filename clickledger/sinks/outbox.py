"""Outbox of events that have been assigned a position in the publish order."""

import json
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from clickledger.operators.events import encode
from clickledger.operators.keyed import broadcast_if_small
from clickledger.operators.ordering import range_partition_with_index
from clickledger.schema import EVENT, Fields, empty_frame
from clickledger.sources.files import Draft, Location, open_table_folder
from clickledger.sources.tables import read_parquet

# The last column is a tiebreaker that lets the sort spread duplicates of an event across tasks.
PUBLISH_ORDER = ("ts", "create_time", "job_id", "position")

SORTED_EVENT: Fields = EVENT | {"slice": "int", "place": "bigint"}
NUMBERED_EVENT: Fields = EVENT | {"position": "bigint", "batch_no": "bigint"}


class OutboxEntry(NamedTuple):
    """Metadata for a sorted set of events: its batches and the batch ranges to publish."""

    number: int
    change_id: str
    batch_size: int
    slice_sizes: list[tuple[int, int]]
    # The first batch number of each range, followed by the exclusive end of the last range.
    bounds: list[int]

    def ranges(self) -> list[range]:
        return list(map(range, self.bounds, self.bounds[1:]))

    def slices(self, batches: range | None = None) -> list[dict]:
        """Return each slice's global start position, optionally only for the given batches."""
        base_position = (self.bounds[0] - 1) * self.batch_size
        starts = accumulate(
            (size for _, size in self.slice_sizes), initial=base_position
        )
        batch_range = batches or range(self.bounds[0], self.bounds[-1])
        return [
            {
                "entry": self.number,
                "slice": slice_id,
                "opening": start,
                "size": self.batch_size,
            }
            for (slice_id, size), start in zip(self.slice_sizes, starts)
            if start < (batch_range.stop - 1) * self.batch_size
            and start + size > (batch_range.start - 1) * self.batch_size
        ]


class Outbox:
    """A table of `entry=N` directories, each holding a sorted set of events.

    A row stores only its index within its slice (sort partition). Its global position and batch
    number are derived from the slice sizes in the entry metadata, so events are written only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = open_table_folder(spark, path, "entry=")

    def add(
        self,
        events: DataFrame,
        change_id: str,
        batch_size: int,
        get_range_starts: Callable[[range], list[int]],
    ) -> OutboxEntry:
        """Append events, numbered after all earlier ones. Retrying the latest change is a no-op.

        `get_range_starts` returns the batch numbers at which publish ranges begin.
        """
        latest_dir = self.location.last("entry=*")
        last_entry = (
            self._entry(latest_dir)
            if latest_dir
            else OutboxEntry(0, "", batch_size, [], [1])
        )
        if last_entry.change_id == change_id:
            return last_entry
        sort_columns = [asc_nulls_last(name) for name in PUBLISH_ORDER]
        with Draft(self.location / f"entry={last_entry.number + 1:010d}") as draft:
            range_partition_with_index(events, sort_columns, "place").select(
                *SORTED_EVENT
            ).write.parquet(draft.path)
            written_df = read_parquet(self.spark, draft.path, SORTED_EVENT)
            # Collects one row per shuffle partition, regardless of the event count.
            slice_sizes = sorted(
                map(tuple, written_df.groupBy("slice").count().collect())
            )
            num_batches = -(-sum(size for _, size in slice_sizes) // batch_size)
            batches = range(last_entry.bounds[-1], last_entry.bounds[-1] + num_batches)
            bounds = sorted({batches.start, *get_range_starts(batches), batches.stop})
            entry = OutboxEntry(
                last_entry.number + 1, change_id, batch_size, slice_sizes, bounds
            )
            (draft / "_entry").write_text_once(json.dumps(entry))
            draft.publish()
        return entry

    def read(self) -> DataFrame:
        """Read all events as messages, with their `position` and `batch_no`."""
        entries = (self._entry(self.location / name) for name in self.location.names())
        return self._messages(
            [slice_info for entry in entries for slice_info in entry.slices()]
        )

    def read_range(self, entry: OutboxEntry, batches: range) -> DataFrame:
        """Read the messages in a batch range, scanning only the slices that contain them."""
        messages = self._messages(entry.slices(batches))
        return messages.filter(col("batch_no").between(batches[0], batches[-1]))

    def _entry(self, entry_dir: Location) -> OutboxEntry:
        return OutboxEntry(*json.loads((entry_dir / "_entry").read_text()))

    def _messages(self, slices: list[dict]) -> DataFrame:
        if not slices:
            return encode(empty_frame(self.spark, NUMBERED_EVENT))
        events = read_parquet(
            self.spark, self.location.path, SORTED_EVENT | {"entry": "bigint"}
        )
        for name in ("entry", "slice"):
            ids = [slice_info[name] for slice_info in slices]
            events = events.filter(col(name).between(min(ids), max(ids)))
        slice_starts = self.spark.createDataFrame(pa.Table.from_pylist(slices))
        numbered_events = (
            events.join(
                broadcast_if_small(slice_starts, len(slices)), ["entry", "slice"]
            )
            .withColumn("position", col("opening") + col("place"))
            .withColumn("batch_no", expr("position div size + 1"))
        )
        return encode(numbered_events.select(*NUMBERED_EVENT))
