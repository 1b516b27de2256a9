"""Base classes for streaming jobs: checkpointing, run IDs, journaling and query lifecycle."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickledger.functions.times import utc_date
from clickledger.schema import Fields
from clickledger.session import new_shared_path, is_local_mode, session_settings
from clickledger.sinks.batch_log import BatchLog, new_run_id
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.sources.files import Location
from clickledger.sources.tables import table_path
from clickledger.sources.topics import Topic
from clickledger.streaming.journal import Journal, JournalError

DEFAULT_INTERVAL = "10 seconds"
POLL_SECONDS = 0.1

STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Stateful streams disable adaptive query execution (AQE). Re-enable it inside `foreachBatch`,
# where ordinary batch joins and writes need it to split skewed partitions.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# A query copies the session config on startup, so two jobs must not set theirs concurrently.
_start_lock = threading.Lock()


class LostCheckpointError(RuntimeError):
    """Raised when a job would reprocess data that is already in its output."""


class StreamJob:
    """A streaming query with its output and checkpoint directories.

    Subclasses define the streaming logic in `transform` and write each micro-batch in
    `write_batch`, which must be idempotent. If `output` is omitted, the job uses a new directory
    under `spark.checkpoint.dir`.
    """

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        self.spark = spark
        self.output = Location(spark, output or new_shared_path(spark, self.name))
        default_checkpoint = self.output / "checkpoints" / self.name
        self.checkpoint = (
            Location(spark, checkpoint) if checkpoint else default_checkpoint
        )
        self.journal = Journal(spark, (self.output / "journal" / self.name).path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        """Write one micro-batch and return the number of rows written."""
        raise NotImplementedError

    def batch_notes(self, written_rows: int) -> dict[str, object]:
        """Return extra journal fields for the batch that was just written."""
        return {}

    def sink(
        self, writer: DataStreamWriter, written_rows: dict[int, int]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with session_settings(batch_df.sparkSession, BATCH_SETTINGS):
                written_rows[batch_id] = count = self.write_batch(batch_df, batch_id)
            self.journal.note_written(
                self.run_id, batch_id, count, **self.batch_notes(count)
            )

        return writer.foreachBatch(process_batch)

    @cached_property
    def run_id(self) -> int:
        """The run ID, persisted in the checkpoint so it is stable across restarts."""
        run_id_file = self.checkpoint / "run_id"
        run_id_file.write_text_once(str(new_run_id()))
        return int(run_id_file.read_text())

    def next_batch_id(self) -> int:
        """Return the next batch ID, which equals the number of batches this run has committed."""
        return max(map(int, (self.checkpoint / "commits").names()), default=-1) + 1

    def claim(self, source: str, from_start: bool = True) -> None:
        """Register this run as a source's reader. Raise if it would reprocess earlier input."""
        key = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.name} {source}").hex
        claim_file = self.checkpoint / "claims" / key
        if (
            not claim_file.exists()
            and self.first_reader(key) != self.run_id
            and from_start
        ):
            raise LostCheckpointError(
                f"{self.name} has read {source} into this output under another checkpoint: restore"
                " that checkpoint, take a new output, or start a consumer at 'latest'"
            )
        claim_file.write_text_once(source)

    def first_reader(self, key: str) -> int:
        """Return the first run ID to read a source into this output, recording this one if none."""
        reader_file = self.journal.location / "_readers" / key
        reader_file.write_text_once(str(self.run_id))
        return int(reader_file.read_text())

    def change_id(self, batch_id: int) -> str:
        """Return the batch's idempotency key, which is stable across retries."""
        return f"{self.run_id}-{batch_id}"

    def table_path(self, name: str) -> str:
        return table_path(self.output.path, name)

    def of_this_run(self, df: DataFrame) -> DataFrame:
        return df.filter(col("run_id") == self.run_id)

    def batches(self) -> DataFrame:
        """Return the journal records for this run's committed batches, excluding skipped ones."""
        num_commits = self.next_batch_id()
        records_df = self.of_this_run(self.journal.read()).filter(
            col("batch_id") < num_commits
        )
        if (num_records := records_df.count()) < num_commits:
            raise JournalError(
                f"the journal has only {num_records} of {num_commits} committed batches"
            )
        return records_df.filter(col("note") == "batch")

    @contextmanager
    def running(
        self,
        stream_df: DataFrame,
        interval: str | None,
        settings: Mapping[str, str] | None = None,
    ) -> Iterator[StreamingQuery]:
        """Run the query within the context, triggered at `interval` or else by `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query_name = f"{self.name}-{self.run_id}"
        writer = (
            self.transform(stream_df)
            .writeStream.queryName(query_name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
        )
        with self.journal.recording(query_name, self.run_id) as recorder:
            with _start_lock, session_settings(
                self.spark, self._unset_settings(settings or {})
            ):
                query = self.sink(writer, recorder.written_rows).start()
            try:
                yield query
            finally:
                query.stop()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        with self.running(stream_df, interval=None) as query:
            query.awaitTermination()

    def run_until(
        self,
        stop_event: threading.Event,
        stream_df: DataFrame,
        interval: str = DEFAULT_INTERVAL,
    ) -> None:
        """Run until `stop_event` is set, then finish the current batch. Query errors propagate."""
        with self.running(stream_df, interval) as query:
            while not stop_event.is_set() and not query.awaitTermination(POLL_SECONDS):
                pass
            await_current_batch(query)

    def _unset_settings(self, extra_settings: Mapping[str, str]) -> dict[str, str]:
        """Return the job's default settings, excluding any already set on the session."""
        defaults = {**STATE_SETTINGS, **self.settings, **extra_settings}
        if self.checkpoint.is_mounted():
            defaults |= MOUNTED_CHECKPOINT_SETTINGS
        if is_local_mode(self.spark):
            # Each batch commits every state partition, so the default of 200 is too high locally.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        return {
            key: defaults[key]
            for key in defaults
            if self.spark.conf.get(key, None) is None
        }


def await_current_batch(query: StreamingQuery) -> None:
    """Wait until the query is idle or has finished one more batch."""

    def get_last_batch_id() -> int | None:
        return query.lastProgress and query.lastProgress.batchId

    initial_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_id
    ):
        time.sleep(POLL_SECONDS)
    if query.exception():
        raise query.exception()


class Consumer(StreamJob):
    """A streaming job that reads topic messages."""

    # Whether results depend on batches being processed in message arrival order.
    needs_arrival_order = False
    # Optional callback, set by the caller, that returns the current batch's latest arrival date.
    batch_date: Callable[[], str] | None = None

    def batch_notes(self, written_rows: int) -> dict[str, object]:
        return {"batch_date": self.batch_date()} if self.batch_date else {}

    def subscribe(self, topic: Topic, start: str = "earliest") -> DataFrame:
        """Read the topic as a stream. `start` is ignored once the checkpoint contains offsets."""
        self.claim(topic.address, from_start=start != "latest")
        max_arrival_date = (
            utc_date(F.max("msg_time")).cast("string").alias("batch_date")
        )
        messages_df = topic.subscribe(
            self.checkpoint.path, start, self.needs_arrival_order
        )
        return messages_df.observe("arrivals", max_arrival_date)

    def consume(self, topic: Topic, start: str = "earliest") -> None:
        """Process all pending messages, then stop."""
        self.drain(self.subscribe(topic, start))

    def result(self) -> DataFrame:
        """Read the consumer's current results from storage."""
        raise NotImplementedError

    def batch_log(self, name: str, fields: Fields) -> BatchLog:
        return BatchLog(self.spark, self.table_path(name), fields)

    def carry_over(self, fields: Fields) -> SnapshotTable:
        """Return a table in the checkpoint directory that persists state between batches.

        Unlike state in a grouped Python function, it is processed with ordinary aggregations and
        joins, so a hot key never sends an entire batch to one task.
        """
        return SnapshotTable(self.spark, (self.checkpoint / "carry_over").path, fields)
