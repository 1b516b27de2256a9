"""Streaming consumers that keep running aggregates in Spark's state store and log each update."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hll_sketch_estimate, window

from clickledger.functions.measures import click_bid, count_track, sum_spend, total
from clickledger.functions.times import utc_date
from clickledger.operators.events import (
    LATENESS_LIMIT_SECONDS,
    decode,
    filter_on_time_events,
)
from clickledger.operators.hourly import (
    aggregate_hourly_with_watermark,
    with_bid_measures,
)
from clickledger.operators.keyed import first_per_key
from clickledger.operators.sketches import distinct_sketch
from clickledger.schema import HOUR_KEY, Fields
from clickledger.sinks.batch_log import BatchLog
from clickledger.streaming.job import Consumer


class RunningTotalsConsumer(Consumer):
    """Base consumer that appends the running totals of the keys updated in each micro-batch."""

    output_mode = "update"
    key: Fields
    figures: Fields

    @cached_property
    def log(self) -> BatchLog:
        return self.batch_log(self.name, self.key | self.figures)

    def write_batch(self, batch: DataFrame, batch_id: int) -> int:
        return self.log.append(batch, self.run_id, batch_id)

    def newest_versions(self) -> DataFrame:
        """Return the latest row logged for each key in the current run."""
        return first_per_key(
            self.of_this_run(self.log.read()), self.key, [desc("batch_id")]
        )

    def result(self) -> DataFrame:
        return self.newest_versions().select(*self.key, *self.figures)


class WatermarkedFactConsumer(RunningTotalsConsumer):
    """Compute hourly totals, finalized and evicted from state ten minutes after the hour ends."""

    name = "watermarked_fact"
    needs_arrival_order = True
    key = HOUR_KEY
    figures = {
        "messages": "bigint",
        "clicks": "bigint",
        "conversion": "bigint",
        "spend_hour": "double",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        # Drop future-dated events so one producer's clock skew can't advance the global watermark.
        admitted_df = decode(stream).filter(col("event_time") <= col("msg_time"))
        observed_df = admitted_df.observe("admitted", count("*").alias("admitted_rows"))
        return with_bid_measures(
            aggregate_hourly_with_watermark(observed_df, LATENESS_LIMIT_SECONDS)
        )

    def dropped_messages(self) -> int:
        """Return the number of messages dropped as late, based on the journal's row counts."""
        admitted_counts = self.batches().select("admitted_rows")
        negated_result_counts = self.result().select(-col("messages"))
        return (
            admitted_counts.union(negated_result_counts)
            .agg(total("admitted_rows"))
            .first()[0]
        )


class SlidingTrafficConsumer(RunningTotalsConsumer):
    """Aggregate on-time traffic per campaign in one-hour windows that slide every ten minutes."""

    name = "sliding_traffic"
    needs_arrival_order = True
    key = {"window_start": "timestamp", "campaign_id": "bigint"}
    figures = {"clicks": "bigint", "conversions": "bigint", "spend": "double"}

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_on_time_events(stream)
            .withWatermark("event_time", f"{LATENESS_LIMIT_SECONDS} seconds")
            .groupBy(window("event_time", "60 minutes", "10 minutes"), "campaign_id")
            .agg(
                count_track("click").alias("clicks"),
                count_track("conversion").alias("conversions"),
                sum_spend(click_bid()).alias("spend"),
            )
            .withColumn("window_start", col("window.start"))
        )


class DistinctCountConsumer(RunningTotalsConsumer):
    """Estimate distinct events and jobs per day and publisher using HyperLogLog sketches."""

    name = "distinct_counts"
    key = {"dates": "date", "publisher_id": "bigint"}
    figures = {
        "messages": "bigint",
        "distinct_events": "bigint",
        "distinct_jobs": "bigint",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream)
            .groupBy(utc_date("event_time").alias("dates"), "publisher_id")
            .agg(
                count("*").alias("messages"),
                hll_sketch_estimate(distinct_sketch("create_time")).alias(
                    "distinct_events"
                ),
                hll_sketch_estimate(distinct_sketch("job_id")).alias("distinct_jobs"),
            )
        )


class PartitionTotalsConsumer(RunningTotalsConsumer):
    """Track the message count, offset range, clicks and spend for each topic partition."""

    name = "partition_totals"
    key = {"msg_partition": "bigint"}
    figures = {
        "consumed": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "clicks": "bigint",
        "spend": "double",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream)
            .groupBy("msg_partition")
            .agg(
                count("*").alias("consumed"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count_track("click").alias("clicks"),
                sum_spend(click_bid()).alias("spend"),
            )
        )
