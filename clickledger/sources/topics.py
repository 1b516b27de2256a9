"""The tracking topic, backed by Kafka or by a directory that emulates it.

Both backends return the `schema.MESSAGE` columns and accept `msg_key` and `msg_value`. Both split
a backlog into size-limited batches at arbitrary boundaries. Consumers that depend on arrival order
should set `whole_backlog` to receive the backlog in a single batch.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from clickledger.operators.keyed import broadcast_if_small
from clickledger.operators.ordering import with_running_sum
from clickledger.schema import MESSAGE, Fields, to_ddl
from clickledger.session import materialize
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.sinks.writes import write_and_count
from clickledger.sources.files import Draft, Location
from clickledger.sources.tables import BATCH_BYTES, read_parquet, stream_parquet

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "tracking-events"
START_POSITIONS = ("earliest", "latest")
CLIENT_SETTING_PREFIX = "spark.clickledger.kafka."

DEFAULT_PARTITIONS = 12
# Offsets are assigned in slices of 2^20 positions, so no single task numbers a whole partition.
SLICE_BITS = 20

# Require acks from all replicas, retry three times and wait up to 10 seconds for a broker.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.block.ms": "10000",
}


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    return start


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package.

    All `spark.clickledger.kafka.*` settings are passed to the Kafka client, e.g. for authentication.
    """

    kind = "kafka"

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    batch_messages: int = 500_000_000

    @property
    def address(self) -> str:
        """A stable topic identifier that does not depend on the broker list."""
        return f"{KAFKA_SCHEME}/{self.name}"

    def consumer_options(
        self, start: str, whole_backlog: bool = False
    ) -> dict[str, str]:
        """Return the Kafka source options.

        Offsets removed by retention are skipped; `topic_offset_gaps` reports them.
        """
        rate_limit = (
            {} if whole_backlog else {"maxOffsetsPerTrigger": str(self.batch_messages)}
        )
        return {
            **self._client_options(),
            **rate_limit,
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "failOnDataLoss": "false",
            # Keying by job causes partition skew, so split large partitions across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def producer_options(self) -> dict[str, str]:
        return PRODUCER_OPTIONS | self._client_options() | {"topic": self.name}

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers} | {
            f"kafka.{key.removeprefix(CLIENT_SETTING_PREFIX)}": value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(CLIENT_SETTING_PREFIX)
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka connector records to the message schema."""
        return records.select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("msg_partition"),
            col("timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        options = self.consumer_options("earliest", whole_backlog=True)
        return self.as_messages(self.spark.read.load(format="kafka", **options))

    def prepare(self) -> None:
        """No-op: topics are created on the broker."""

    def subscribe(self, checkpoint: str, start: str, whole_backlog: bool) -> DataFrame:
        """Return a message stream. `start` is ignored once the checkpoint contains offsets."""
        options = self.consumer_options(start, whole_backlog)
        return self.as_messages(self.spark.readStream.load(format="kafka", **options))

    def send(
        self, messages: DataFrame, batch_name: str, headers: Sequence[str] = ()
    ) -> int:
        """Send a batch and return the message count. Task retries may deliver duplicates."""
        columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
        if headers:
            pairs = [struct(lit(name), col(name).cast("string")) for name in headers]
            header_type = "struct<key: string, value: binary>"
            columns.append(
                array(*(pair.cast(header_type) for pair in pairs)).alias("headers")
            )
        records = messages.select(*columns)
        options = self.producer_options()
        return write_and_count(
            records, lambda writer: writer.save(format="kafka", **options)
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: an archive, a retained topic or one producer's output."""

    kind = "folder"

    spark: SparkSession
    path: str
    batch_bytes: int | None = BATCH_BYTES
    partitions: int = DEFAULT_PARTITIONS

    @property
    def address(self) -> str:
        return Location(self.spark, self.path).uri

    def read(self, headers: Fields | None = None) -> DataFrame:
        """Read all messages currently in the topic, including any requested headers."""
        fields = MESSAGE | (headers or {})
        reader = self.spark.read.schema(to_ddl(fields)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path).select(*fields)

    def prepare(self) -> None:
        """Create the directory so that consumers can subscribe before the first message."""
        Location(self.spark, self.path).make_folder()

    def subscribe(self, checkpoint: str, start: str, whole_backlog: bool) -> DataFrame:
        """Return a message stream. The first subscription checkpoints its start position."""
        start_dir = Location(self.spark, checkpoint) / "start"
        (start_dir / "setting").write_text_once(_validate_start_position(start))
        max_bytes = None if whole_backlog else self.batch_bytes
        messages = stream_parquet(self.spark, self.path, MESSAGE, max_bytes)
        if (start_dir / "setting").read_text() == "earliest":
            return messages
        end_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("end_offset"))
        )
        offsets_table = SnapshotTable(
            self.spark, (start_dir / "offsets").path, dict(end_offsets.dtypes)
        )
        offsets_table.publish(end_offsets, number=0)
        initial_offsets = offsets_table.read()
        return (
            messages.join(
                broadcast_if_small(initial_offsets, initial_offsets.count()),
                "msg_partition",
                "left",
            )
            .filter(
                col("end_offset").isNull() | (col("msg_offset") > col("end_offset"))
            )
            .select(*MESSAGE)
        )

    def send(
        self, messages: DataFrame, batch_name: str, headers: Sequence[str] = ()
    ) -> int:
        """Append a batch atomically and idempotently, and return the message count.

        Messages are hash-partitioned by key, and the first batch fixes the partition count.
        Offsets are contiguous and ordered by the `position` column if present.
        """
        topic_dir = Location(self.spark, self.path)
        batch_glob = f"batch-{'[0-9]' * 10}-"
        if topic_dir.count(batch_glob + batch_name):
            return messages.count()
        batch_number, end_offsets = 0, [0] * self.partitions
        if last_batch := topic_dir.last(f"{batch_glob}*"):
            batch_number, end_offsets = json.loads((last_batch / "_next").read_text())
        with Draft(topic_dir / f"batch-{batch_number:010d}-{batch_name}") as draft:
            self._placed(messages, end_offsets).select(
                *MESSAGE, *headers
            ).write.parquet(draft.path)
            written_df = read_parquet(self.spark, draft.path, MESSAGE)
            counts = dict(written_df.groupBy("msg_partition").count().collect())
            if counts:
                end_offsets = [
                    end + counts.get(partition, 0)
                    for partition, end in enumerate(end_offsets)
                ]
                (draft / "_next").write_text_once(
                    json.dumps([batch_number + 1, end_offsets])
                )
                draft.publish()
        return sum(counts.values())

    @staticmethod
    def _placed(messages: DataFrame, end_offsets: list[int]) -> DataFrame:
        """Assign partitions and offsets, continuing from each partition's end offset."""
        if "position" not in messages.columns:
            messages = materialize(
                messages.withColumn("position", monotonically_increasing_id())
            )
        key = col("msg_key").cast("binary")
        partition_hash = when(key.isNull(), xxhash64("position")).otherwise(
            xxhash64(key)
        )
        partitioned_df = messages.withColumns(
            {
                "msg_partition": pmod(partition_hash, len(end_offsets)),
                "msg_time": lit(datetime.now(UTC)),
                "msg_key": key,
                "msg_value": col("msg_value").cast("binary"),
                "slice": shiftright("position", SLICE_BITS),
            }
        )
        numbered_df = with_running_sum(
            partitioned_df, ["msg_partition"], ["position"], lit(1), "so_far"
        )
        base_offset = get(lit(end_offsets), col("msg_partition").cast("int"))
        return numbered_df.withColumn("msg_offset", base_offset + col("so_far") - 1)


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port][/name]`, else a `FolderTopic`."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    brokers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, brokers, name or DEFAULT_TOPIC)
