"""Streaming consumers that write to append-only tables."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from clickledger.functions.times import utc_date
from clickledger.operators.events import LATENESS_LIMIT_SECONDS, filter_on_time_events
from clickledger.operators.hourly import (
    aggregate_hourly_with_watermark,
    with_bid_measures,
)
from clickledger.schema import HOUR_KEY, MEASURES, MESSAGE, TYPED_EVENT, Fields
from clickledger.sinks.batch_log import BatchLog
from clickledger.sources.files import Location, open_table_folder
from clickledger.sources.tables import read_or_empty
from clickledger.streaming.job import Consumer

# Add one second because Spark treats an event time equal to the watermark as late, whereas a
# message exactly at the lateness limit is still on time.
WATERMARK_DELAY = f"{LATENESS_LIMIT_SECONDS + 1} seconds"


class AppendingConsumer(Consumer):
    """Appends each micro-batch to a table named after the consumer."""

    needs_arrival_order = True
    fields: Fields

    @cached_property
    def log(self) -> BatchLog:
        return self.batch_log(self.name, self.fields)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        return self.log.append(batch_df, self.run_id, batch_id)

    def result(self) -> DataFrame:
        return self.log.read().select(*self.fields)


class ClosedHourConsumer(AppendingConsumer):
    """Writes hourly aggregates of on-time events as windows close. Open windows stay in state."""

    name = "closed_hours"
    fields = HOUR_KEY | MEASURES

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_bid_measures(
            aggregate_hourly_with_watermark(
                filter_on_time_events(stream_df), LATENESS_LIMIT_SECONDS
            )
        )


class DeduplicatingConsumer(AppendingConsumer):
    """Deduplicates on-time events, writing each one in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates of an event to one task, whereas an aggregation
    combines them map-side. An event is new if it has appeared in only one batch.
    """

    name = "distinct_events"
    output_mode = "update"
    fields = TYPED_EVENT

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_on_time_events(stream_df)
            .filter(col("create_time").isNotNull())
            .withColumn("batch_time", current_timestamp())
            .withWatermark("event_time", WATERMARK_DELAY)
            .groupBy(*TYPED_EVENT)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )


class ArchiveConsumer(Consumer):
    """Archives raw messages, partitioned by arrival date, using Spark's exactly-once file sink."""

    name = "archive"

    @cached_property
    def archive(self) -> Location:
        return open_table_folder(
            self.spark, self.table_path("tracking_messages"), "arrival_date="
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("arrival_date", utc_date("msg_time"))

    def sink(
        self, writer: DataStreamWriter, written_rows: dict[int, int]
    ) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("arrival_date")
            .options(path=self.archive.path)
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.archive, MESSAGE | {"arrival_date": "date"})
