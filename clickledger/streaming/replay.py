"""Replay retained messages through a consumer to backfill its output or test its behaviour."""

from pyspark.sql import DataFrame

from clickledger.functions.times import utc_date
from clickledger.sinks.writes import parquet_writer, write_once
from clickledger.sources.files import Draft, Location
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.job import Consumer

# No-data batches only advance the watermark, which is wasted work when the next day is staged.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def replay(consumer: Consumer, topic: FolderTopic) -> DataFrame:
    """Replay the topic's unprocessed messages and return the consumer's result.

    Consumers that depend on arrival order receive whole days, oldest first, with as many days per
    batch as the topic's batch size allows. Other consumers read the source files in place.
    """
    if consumer.needs_arrival_order:
        replay_by_day(consumer, topic, topic.batch_bytes)
    else:
        consumer.consume(topic)
    return consumer.result()


def replay_by_day(
    consumer: Consumer, topic: FolderTopic, batch_bytes: int | None = 0
) -> None:
    """Replay new messages by UTC arrival date, with one batch per date by default.

    New files are partitioned into staged batches in parallel. The batches are then moved one at a
    time into the running consumer's input directory.
    """
    consumer.claim(topic.address)
    partitioner = DailyReplayPartitioner(consumer, batch_bytes)
    inbox = Inbox(consumer)
    partitioner.consume(topic)
    consumer.batch_date = inbox.latest_day
    stream_df = consumer.subscribe(inbox.topic)
    with consumer.running(stream_df, "0 seconds", DISABLE_NO_DATA_BATCHES) as query:
        query.processAllAvailable()
        for batch_dir in partitioner.waiting():
            batch_dir.move_to(inbox.folder / batch_dir.name)
            query.processAllAvailable()


class DailyReplayPartitioner(Consumer):
    """Partitions unprocessed files by arrival date and stages them as batches of whole days."""

    name = "day_sorter"
    needs_arrival_order = True

    def __init__(self, consumer: Consumer, batch_bytes: int | None):
        super().__init__(consumer.spark, (consumer.checkpoint / "sorting").path)
        self.batch_bytes = batch_bytes
        self.closes_windows = (
            consumer.needs_arrival_order and consumer.output_mode == "append"
        )
        self.sorted = self.output / "sorted"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        """Stage the replay batches, each named after its last date, and return their count."""
        target = self.sorted / f"{batch_id:010d}"
        if not target.exists():
            with Draft(target) as staging:
                dated_df = batch_df.withColumn("arrival_date", utc_date("msg_time"))
                parquet_writer(dated_df, "arrival_date").save(staging.path)
                for date_dirs in self._grouped(
                    [staging / name for name in staging.names()]
                ):
                    batch_dir = (
                        staging
                        / f"{target.name}_{date_dirs[-1].name.partition('=')[2]}"
                    )
                    for date_dir in date_dirs:
                        date_dir.move_to(batch_dir / date_dir.name)
                if self.closes_windows and staging.names():
                    # A trailing empty batch closes the windows that the final watermark has passed.
                    parquet_writer(batch_df.limit(0)).save(
                        (staging / f"{staging.names()[-1]}_end").path
                    )
                staging.publish()
        return len(target.names())

    def waiting(self) -> list[Location]:
        """Return the staged batches that have not been delivered, in replay order."""
        parent_dirs = (self.sorted / name for name in self.sorted.names())
        return [
            parent_dir / name
            for parent_dir in parent_dirs
            for name in parent_dir.names()
        ]

    def _grouped(self, date_dirs: list[Location]) -> list[list[Location]]:
        groups, group_bytes = [], 0
        for date_dir in date_dirs:
            group_bytes += date_dir.size()
            if not groups or (
                self.batch_bytes is not None and group_bytes > self.batch_bytes
            ):
                groups.append([])
                group_bytes = date_dir.size()
            groups[-1].append(date_dir)
        return groups


class Inbox:
    """A consumer's private folder topic, which receives replayed messages incrementally.

    A delivery is never split across micro-batches, regardless of its size.
    """

    def __init__(self, consumer: Consumer):
        self.folder = consumer.checkpoint / "inbox"
        self.folder.make_folder()
        self.topic = FolderTopic(consumer.spark, self.folder.path, batch_bytes=None)

    def deliver(self, name: str, messages_df: DataFrame) -> None:
        """Write the messages to the inbox unchanged. Idempotent for a given `name`."""
        write_once(messages_df, self.folder / name)

    def latest_day(self) -> str:
        """Return the last date in the batch that `replay_by_day` is processing, as 'yyyy-MM-dd'."""
        return self.folder.last("[0-9]*").name.split("_")[1]
