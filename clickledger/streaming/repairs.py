"""Correct stored hourly facts by replaying repaired messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import sum_spend, total
from clickledger.functions.payloads import INTEGER_FIELDS
from clickledger.operators.events import reject_reason, validate
from clickledger.operators.hourly import (
    STREAM_SOURCE,
    merge_hourly_aggregates,
    fact_rows,
    aggregate_hourly,
)
from clickledger.operators.keyed import join_lookup
from clickledger.operators.schema_drift import repaired_events
from clickledger.schema import (
    COUNTS,
    FACT,
    HOUR_KEY,
    MESSAGE,
    MESSAGE_ID,
    REJECT,
    ADDITIVE_METRICS,
)
from clickledger.session import cached, materialize
from clickledger.sinks.batch_log import BatchLog
from clickledger.sinks.dated_table import (
    DatePartitionedTable,
    collect_distinct_dates,
    date_partition_filter,
)
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.streaming.job import Consumer


def _is_incomplete() -> Column:
    """Check for a null integer field or event time, the only fields that a repair fills in."""
    return ~all_not_null(*INTEGER_FIELDS, "event_time")


def _validate_for_repair(messages: DataFrame) -> DataFrame:
    """Validate messages, retaining the raw payload of both incomplete and rejected ones."""
    validated_df = validate(messages.withColumn("payload", col("msg_value")))
    payload_col = when(_is_incomplete(), col("payload")).otherwise(col("msg_value"))
    return validated_df.withColumn("msg_value", payload_col).drop(
        "payload", "create_time", "ts"
    )


class RepairingConsumer(Consumer):
    """Writes each batch as received, then replaces the original messages with repaired versions.

    Each step idempotently appends its additions or retractions to a ledger and rebuilds the
    affected fact rows from both ledgers, so an interrupted or repeated replay never double-counts.
    """

    name = "repairing_fact"

    def __init__(
        self,
        spark: SparkSession,
        read_jobs: Callable[[], DataFrame],
        output: str | None = None,
    ):
        super().__init__(spark, output)
        self.read_jobs = read_jobs
        self.facts = DatePartitionedTable(spark, self.table_path("hourly_fact"), FACT)
        self.quarantine = SnapshotTable(
            spark, self.table_path("repair_quarantine"), REJECT
        )
        self.as_sent = self.batch_log("tallies_as_sent", HOUR_KEY | ADDITIVE_METRICS)
        self.corrections = self.batch_log(
            "tally_corrections", HOUR_KEY | ADDITIVE_METRICS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        with cached(_validate_for_repair(batch_df)) as validated_df:
            return self.store_as_sent(validated_df, batch_id) + self.replay(
                validated_df, batch_id
            )

    def store_as_sent(self, validated_df: DataFrame, batch_id: int) -> int:
        step = 2 * batch_id
        rejected_df = validated_df.filter("reason IS NOT NULL").select(*REJECT)
        self.quarantine.publish(
            self.quarantine.read(before=step).union(rejected_df), step
        )
        return self._book(
            self.as_sent, aggregate_hourly(validated_df.filter("reason IS NULL")), step
        )

    def replay(self, validated_df: DataFrame, batch_id: int) -> int:
        step = 2 * batch_id + 1
        join_keys = list(MESSAGE_ID)
        incomplete_df = validated_df.filter(_is_incomplete()).select(*MESSAGE)
        repaired_df = materialize(
            repaired_events(incomplete_df).filter(reject_reason().isNull())
        )
        unrepaired_df = self.quarantine.read(before=step).join(
            repaired_df, join_keys, "left_anti"
        )
        self.quarantine.publish(unrepaired_df, step)
        original_df = validated_df.filter("reason IS NULL").join(
            repaired_df, join_keys, "left_semi"
        )
        retractions_df = aggregate_hourly(original_df).withColumns(
            {name: -col(name) for name in ADDITIVE_METRICS}
        )
        deltas_df = merge_hourly_aggregates(
            aggregate_hourly(repaired_df).union(retractions_df)
        )
        return self._book(self.corrections, deltas_df, step)

    def _book(self, ledger: BatchLog, deltas_df: DataFrame, step: int) -> int:
        row_count = ledger.append(deltas_df, self.run_id, step)
        entries_df = ledger.read_batch(self.run_id, step)
        if row_count and not self.facts.location.exists() and self._booked_steps() == 1:
            # On the initial load, the ledger entries are already the totals, so skip the merge.
            self.facts.create_if_missing(
                self._fact_rows(entries_df), self.change_id(step)
            )
            return row_count
        keys_df = entries_df.select(*HOUR_KEY)
        dates = collect_distinct_dates(keys_df)

        def rebuild_facts(existing_df: DataFrame) -> DataFrame:
            ledger_df = (
                self.as_sent.read()
                .union(self.corrections.read())
                .filter(date_partition_filter(dates))
            )
            totals_df = merge_hourly_aggregates(
                join_lookup(ledger_df, keys_df, HOUR_KEY, "left_semi", nulls_match=True)
            )
            unchanged_df = join_lookup(
                existing_df, keys_df, HOUR_KEY, "left_anti", nulls_match=True
            )
            return unchanged_df.union(self._fact_rows(totals_df))

        self.facts.merge(dates, rebuild_facts, self.change_id(step))
        return row_count

    def _booked_steps(self) -> int:
        ledgers = (self.as_sent, self.corrections)
        return sum(ledger.location.count("run_id=*/batch_id=*") for ledger in ledgers)

    def _fact_rows(self, totals_df: DataFrame) -> DataFrame:
        non_empty_df = totals_df.filter("messages > 0")
        return fact_rows(non_empty_df, self.read_jobs(), STREAM_SOURCE).select(*FACT)

    def result(self) -> DataFrame:
        """Compare each hour key's original message count and spend with its repaired fact row."""
        before_df = self.as_sent.read().select(*HOUR_KEY, "messages", "bid_sum")
        return (
            before_df.unionByName(self.facts.read(), allowMissingColumns=True)
            .groupBy(*HOUR_KEY)
            .agg(
                total("messages").alias("messages_before"),
                sum(map(total, COUNTS)).alias("messages_after"),
                sum_spend("bid_sum").alias("spend_before"),
                total("spend_hour").alias("spend_after"),
                *(total(name).alias(name) for name in COUNTS),
            )
        )
