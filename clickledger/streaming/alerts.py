"""Campaign alerts for spend thresholds and tracking inactivity."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import is_track
from clickledger.functions.times import HOUR, period_number, add_seconds, utc_date
from clickledger.operators.events import decode
from clickledger.operators.keyed import join_lookup
from clickledger.operators.ordering import with_running_sum, range_partition
from clickledger.schema import ARRIVAL_ORDER, MESSAGE_ID, Fields
from clickledger.session import cached
from clickledger.sinks.dated_table import DatePartitionedTable, collect_distinct_dates
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.streaming.append_only import AppendingConsumer

CAMPAIGN_DAY: Fields = {"campaign_id": "bigint", "dates": "date"}


class SpendAlertConsumer(AppendingConsumer):
    """Emits an alert for the first click at which a campaign's daily spend reaches a threshold.

    A ledger in the checkpoint stores the balance and highest alert per campaign and day, so alerts
    do not fire again after negative bids. Each batch reads and updates only its own dates.
    """

    name = "spend_alerts"
    fields = (
        CAMPAIGN_DAY
        | {"threshold": "int"}
        | MESSAGE_ID
        | {"msg_time": "timestamp", "spend": "double"}
    )

    thresholds = (10, 100, 1000)

    @cached_property
    def ledger(self) -> DatePartitionedTable:
        fields = CAMPAIGN_DAY | {"balance": "bigint", "highest_alert": "int"}
        return DatePartitionedTable(
            self.spark, (self.checkpoint / "ledger").path, fields
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream)
            .filter(
                is_track("click") & all_not_null("campaign_id", "bid", "event_time")
            )
            .select(
                "campaign_id",
                utc_date("event_time").alias("dates"),
                *ARRIVAL_ORDER,
                "bid"
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> int:
        # The ledger is updated last, so an applied batch has already had its alerts written.
        if self.ledger.has_applied(self.change_id(batch_id)):
            return 0
        with cached(batch), cached(
            range_partition(batch, [*CAMPAIGN_DAY, *ARRIVAL_ORDER])
        ) as clicks:
            dates = collect_distinct_dates(batch)
            alert_count = super().write_batch(
                self._alerts(clicks, self.ledger.read(dates)), batch_id
            )
            updates_df = batch.select(
                *CAMPAIGN_DAY, col("bid").alias("balance")
            ).unionByName(
                self.log.read_batch(self.run_id, batch_id).select(
                    *CAMPAIGN_DAY, col("threshold").alias("highest_alert")
                ),
                allowMissingColumns=True,
            )
            self.ledger.merge(
                dates,
                lambda existing_df: _merge_balances(existing_df, updates_df),
                self.change_id(batch_id),
            )
        return alert_count

    def _alerts(self, clicks: DataFrame, ledger: DataFrame) -> DataFrame:
        running_totals = with_running_sum(
            clicks, list(CAMPAIGN_DAY), ARRIVAL_ORDER, col("bid"), "added"
        )
        threshold = col("threshold")
        return (
            join_lookup(running_totals, ledger, CAMPAIGN_DAY)
            .withColumn("spend", (zeroifnull("balance") + col("added")).cast("double"))
            .withColumn("threshold", explode(lit(list(self.thresholds))))
            .filter(col("spend") >= threshold)
            .filter(col("highest_alert").isNull() | (threshold > col("highest_alert")))
            .groupBy(*CAMPAIGN_DAY, "threshold")
            .agg(F.min(struct(*ARRIVAL_ORDER, "spend")).alias("first"))
            .select(*CAMPAIGN_DAY, "threshold", "first.*")
        )


def _merge_balances(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(updates_df)
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            F.sum("balance").alias("balance"),
            F.max("highest_alert").alias("highest_alert"),
        )
    )


class InactivityConsumer(AppendingConsumer):
    """Reports campaigns with no messages for longer than the inactivity threshold.

    A gap is logged with a null end time as soon as other traffic shows that it exceeds the
    threshold, and again with its end time when the campaign's next message arrives.
    """

    name = "campaign_silences"
    fields = {
        "campaign_id": "bigint",
        "silent_from": "timestamp",
        "silent_until": "timestamp",
    }

    longest_pause = 6 * HOUR

    @cached_property
    def last_heard(self) -> SnapshotTable:
        fields = {
            "campaign_id": "bigint",
            "msg_time": "timestamp",
            "reported": "boolean",
        }
        return self.carry_over(fields)

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode(stream).select(
            "campaign_id", "msg_time", lit(False).alias("reported")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> int:
        # A reportable gap cannot fit in one `longest_pause` period, so min and max times suffice.
        periods = (
            batch.unionByName(self.last_heard.read(before=batch_id))
            .groupBy(
                "campaign_id",
                period_number("msg_time", self.longest_pause).alias("period"),
            )
            .agg(
                F.min("msg_time").alias("first_heard"),
                F.max("msg_time").alias("msg_time"),
                bool_and("reported").alias("reported"),
            )
        )
        next_msg_time = lead("first_heard").over(
            Window.partitionBy("campaign_id").orderBy("period")
        )
        with cached(periods.withColumn("silent_until", next_msg_time)) as gaps:
            (latest_micros,) = gaps.agg(unix_micros(F.max("msg_time"))).first()
            gap_end = coalesce(
                "silent_until", timestamp_micros(lit(latest_micros).cast("bigint"))
            )
            exceeds_threshold = gap_end > add_seconds("msg_time", self.longest_pause)
            is_ongoing = col("silent_until").isNull()
            last_seen = gaps.filter(is_ongoing).withColumn(
                "reported", exceeds_threshold
            )
            self.last_heard.publish(last_seen, batch_id)
            should_report = col("campaign_id").isNotNull() & ~(
                is_ongoing & col("reported")
            )
            alerts = gaps.filter(exceeds_threshold & should_report).withColumnRenamed(
                "msg_time", "silent_from"
            )
            return super().write_batch(alerts, batch_id)

    def result(self) -> DataFrame:
        """Return one row per inactivity gap, with its end time if it has ended."""
        grouped_gaps = super().result().groupBy("campaign_id", "silent_from")
        return grouped_gaps.agg(F.max("silent_until").alias("silent_until"))
