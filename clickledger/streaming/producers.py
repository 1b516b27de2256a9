"""Producers that stream stored events and publish each as a keyed JSON message.

The checkpoint tracks which event files have been sent, so a rerun sends only new ones.
"""

import json
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, xxhash64

from clickledger.functions.measures import total
from clickledger.operators.events import encode
from clickledger.schema import EVENT, Fields, to_ddl, empty_frame
from clickledger.sinks.outbox import OutboxEntry, Outbox
from clickledger.sources.files import Location
from clickledger.sources.tables import BATCH_BYTES, stream_parquet
from clickledger.sources.topics import Topic
from clickledger.streaming.job import DEFAULT_INTERVAL, StreamJob

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 50
DEFAULT_RANGE_BATCHES = 200_000

# Headers attached to each message in a numbered batch.
HEADERS: Fields = {"batch_no": "bigint", "attempt": "int"}
RECEIPT: Fields = {
    "first_batch_no": "bigint",
    "last_batch_no": "bigint",
    "messages": "bigint",
    "attempt": "int",
}


class Producer(StreamJob):
    """Publishes events as they arrive and journals per-batch and total message counts."""

    name = "producer"
    batch_bytes: int | None = BATCH_BYTES

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.topic = topic
        topic.prepare()

    def events_at(self, path: str) -> DataFrame:
        """Stream events from `path`, adding a `position` column with each file's row order."""
        self.claim(f"{Location(self.spark, path).uri} to {self.topic.address}")
        position = shiftleft(xxhash64("_metadata.file_path"), 32) + col(
            "_metadata.row_index"
        )
        events_df = stream_parquet(self.spark, path, EVENT, self.batch_bytes)
        return events_df.withColumn("position", position)

    def publish(self, path: str) -> None:
        """Publish all pending events at `path`, then stop."""
        self.drain(self.events_at(path))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        return self.topic.send(encode(batch_df), self.change_id(batch_id))

    def batch_notes(self, written_rows: int) -> dict[str, object]:
        return {"input_rows": written_rows}

    def messages_sent(self, first_batch_id: int = 0) -> int:
        """Count the messages this run sent from `first_batch_id` on, counting each batch once."""
        batches_df = self.batches().filter(col("batch_id") >= first_batch_id)
        return batches_df.agg(total("written_rows")).first()[0]

    def run_until(
        self,
        stop_event: threading.Event,
        stream_df: DataFrame,
        interval: str = DEFAULT_INTERVAL,
    ) -> None:
        """Run until `stop_event` is set, then publish events that arrived since the last batch."""
        super().run_until(stop_event, stream_df, interval)
        self.drain(stream_df)


class BatchProducer(Producer):
    """Publishes pending events oldest first, in numbered, fixed-size batches.

    Events are sorted into an outbox, so numbering is stable across retries and continues in later
    runs. Batch ranges are sent in ascending order, each by parallel tasks, and a receipt is written
    after each range. Retries skip ranges that have a receipt. Delivery is exactly-once for a folder
    topic and at-least-once for a broker, where only the in-flight range can be duplicated.
    """

    name = "numbering_producer"
    # Disable the size limit because the sort must span all pending files.
    batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        output: str | None = None,
        checkpoint: str | None = None,
        batch_size: int = DEFAULT_BATCH_SIZE,
        range_batches: int = DEFAULT_RANGE_BATCHES,
    ):
        if min(batch_size, range_batches) < 1:
            raise ValueError("batch_size and range_batches must be at least 1")
        super().__init__(spark, topic, output, checkpoint)
        self.batch_size = batch_size
        self.range_batches = range_batches
        self.outbox = Outbox(spark, self.table_path("outbox"))
        self.attempt = 1

    def publish(self, path: str) -> None:
        attempts_dir = self.checkpoint / "attempts"
        self.attempt = attempts_dir.count("[0-9]*") + 1
        (attempts_dir / str(self.attempt)).write_text_once("")
        super().publish(path)

    def range_starts(self, batch_range: range) -> list[int]:
        return list(batch_range[:: self.range_batches])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        entry = self.outbox.add(
            batch_df, self.change_id(batch_id), self.batch_size, self.range_starts
        )
        for batch_range in entry.ranges():
            receipt_file = self.output / "receipts" / f"{batch_range.start:015d}.json"
            if not receipt_file.exists():
                num_sent = self.send_range(entry, batch_range)
                receipt = dict(
                    zip(
                        RECEIPT,
                        (batch_range[0], batch_range[-1], num_sent, self.attempt),
                    )
                )
                receipt_file.write_text_once(json.dumps(receipt))
                log.info("confirmed: %s", receipt)
        return sum(size for _, size in entry.slice_sizes)

    def send_range(self, entry: OutboxEntry, batch_range: range) -> int:
        messages_df = self.outbox.read_range(entry, batch_range).withColumn(
            "attempt", lit(self.attempt)
        )
        return self.topic.send(
            messages_df, f"{entry.change_id}-{batch_range.start}", list(HEADERS)
        )

    def receipts(self) -> DataFrame:
        """Return each confirmed batch range with its message count and attempt number."""
        receipts_dir = self.output / "receipts"
        if not receipts_dir.exists():
            return empty_frame(self.spark, RECEIPT)
        return self.spark.read.json(receipts_dir.path, to_ddl(RECEIPT))
