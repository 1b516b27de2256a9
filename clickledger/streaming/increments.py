"""Consumers whose fact table stores per-batch increments for each hour key.

Rows are additive and never superseded, so summing them gives correct totals. A batch's cost depends
only on its own messages, however late they are: there is no state store, and nothing is rewritten.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickledger.operators import dashboard
from clickledger.operators.events import arrival_class, decode, keep_payload_if
from clickledger.operators.hourly import (
    merge_hourly_aggregates,
    aggregate_hourly,
    with_bid_measures,
)
from clickledger.schema import (
    HOUR_KEY,
    MEASURES,
    MESSAGE,
    ADDITIVE_METRICS,
    TYPED_EVENT,
)
from clickledger.session import cached
from clickledger.sinks.batch_log import BatchLog
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.streaming.job import Consumer


class IncrementConsumer(Consumer):
    """Appends each batch's hourly totals to the table `<name>_facts`."""

    @cached_property
    def increments(self) -> BatchLog:
        return self.batch_log(
            f"{self.name}_facts", HOUR_KEY | ADDITIVE_METRICS | MEASURES
        )

    def add_events(self, events_df: DataFrame, batch_id: int) -> int:
        """Append a batch's hourly aggregates and return the number of affected keys."""
        totals_df = with_bid_measures(aggregate_hourly(events_df))
        return self.increments.append(totals_df, self.run_id, batch_id)

    def facts(self) -> DataFrame:
        """Aggregate the increments to one row per hour key."""
        return with_bid_measures(merge_hourly_aggregates(self.increments.read()))


class LateSplitConsumer(IncrementConsumer):
    """Aggregates on-time messages and routes the rest to a side table with their arrival class.

    Lateness is based on each message's own arrival time, so it is independent of batch boundaries.
    """

    name = "late_split"

    @cached_property
    def side_table(self) -> BatchLog:
        return self.batch_log(
            "untimely_messages", {"arrival": "string"} | MESSAGE | TYPED_EVENT
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        classified_df = decode(stream_df).withColumn("arrival", arrival_class())
        return keep_payload_if(classified_df, col("arrival") != "timely").drop("ts")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        is_on_time = col("arrival") == "timely"
        with cached(batch_df):
            self.side_table.append(batch_df.filter(~is_on_time), self.run_id, batch_id)
            return self.add_events(batch_df.filter(is_on_time), batch_id)

    def result(self) -> DataFrame:
        """Return hourly aggregates per arrival class from the fact and side tables."""
        on_time_df = self.facts().withColumn("arrival", lit("timely"))
        side_df = with_bid_measures(aggregate_hourly(self.side_table.read(), "arrival"))
        return on_time_df.unionByName(side_df).select(
            "arrival", *HOUR_KEY, "messages", *MEASURES
        )


class DashboardConsumer(IncrementConsumer):
    """Aggregates all messages and publishes the four panels as one snapshot after each batch.

    Each batch incrementally updates the previous batch's running totals. Only the first batch of
    a run aggregates the full table, so a lost checkpoint does not reset the dashboard.
    """

    name = "dashboard"

    @cached_property
    def totals(self) -> SnapshotTable:
        return self.carry_over(dashboard.ITEM_TOTAL_FIELDS)

    @cached_property
    def panels(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.table_path("panels"), dashboard.PANEL_FIELDS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        affected_key_count = self.add_events(decode(batch_df), batch_id)
        if affected_key_count:
            self.totals.publish(self._totals_after(batch_id), batch_id)
            self.panels.publish(dashboard.panels(self.totals.read()))
        return affected_key_count

    def result(self) -> DataFrame:
        """Return the stored panels. All KPIs are 0 until the first message is processed."""
        if self.panels.newest() is None:
            return dashboard.panels(self.totals.read())
        return self.panels.read()

    def _totals_after(self, batch_id: int) -> DataFrame:
        if self.totals.newest(before=batch_id) is None:
            increments_df = self.increments.read()
        else:
            increments_df = self.increments.read_batch(self.run_id, batch_id)
        return dashboard.update_item_totals(
            self.totals.read(before=batch_id), increments_df
        )
