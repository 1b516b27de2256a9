"""Topic health checks: offset gaps, partition skew and late arrivals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    when,
)

from clickledger.functions import payloads
from clickledger.functions.measures import click_bid, is_track, sum_spend, total
from clickledger.functions.times import MINUTE, add_seconds, utc_date
from clickledger.operators.keyed import broadcast_if_small, first_per_key
from clickledger.session import materialize

# Offsets are compared within blocks of 2^20, so that no task sorts a whole topic partition.
OFFSET_BLOCK_BITS = 20


def _find_span_gaps(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Find gaps between offset ranges, each bounded by its `low` and `high` message."""
    previous_high = lag("high").over(
        Window.partitionBy(*group_cols).orderBy("low.msg_offset")
    )
    return (
        spans.withColumn("before", previous_high)
        .select(
            "msg_partition",
            (col("before.msg_offset") + 1).alias("first_missing"),
            (col("low.msg_offset") - 1).alias("last_missing"),
            (col("low.msg_offset") - col("before.msg_offset") - 1).alias(
                "missing_messages"
            ),
            col("before.msg_time").alias("time_before"),
            col("low.msg_time").alias("time_after"),
        )
        .filter(col("missing_messages") > 0)
    )


def find_offset_gaps(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each topic partition."""
    position = struct("msg_offset", "msg_time")
    message_spans = messages.select(
        "msg_partition",
        shiftright("msg_offset", block_bits).alias("block"),
        position.alias("low"),
        position.alias("high"),
    )
    offset = col("low.msg_offset")

    def aggregate_boundary(offset_agg: Callable, time_agg: Callable) -> Column:
        msg_time = time_agg("low.msg_time", offset)
        return struct(
            offset_agg(offset).alias("msg_offset"), msg_time.alias("msg_time")
        )

    blocks = materialize(
        message_spans.groupBy("msg_partition", "block").agg(
            aggregate_boundary(F.min, min_by).alias("low"),
            aggregate_boundary(F.max, max_by).alias("high"),
            (count("*") <= F.max(offset) - F.min(offset)).alias("has_gap"),
        )
    )
    # Offsets are unique, so only blocks with fewer messages than their range spans need sorting.
    gap_blocks = blocks.filter("has_gap").select("msg_partition", "block")
    candidates = message_spans.join(
        broadcast_if_small(gap_blocks, gap_blocks.count()),
        gap_blocks.columns,
        "left_semi",
    )
    return _find_span_gaps(candidates, "msg_partition", "block").unionByName(
        _find_span_gaps(blocks, "msg_partition")
    )


def profile_topic_partitions(events: DataFrame) -> DataFrame:
    """Report the load, message key statistics and busiest job for each topic partition."""
    key_job_counts = materialize(
        events.groupBy("msg_partition", "msg_key", "job_id").agg(
            count("*").alias("messages"),
            total(octet_length("msg_value")).alias("value_bytes"),
        )
    )

    def count_messages_if(condition: Column) -> Column:
        return total(when(condition, col("messages")))

    expected_key = payloads.encode_key().cast("binary")
    partition_stats = key_job_counts.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        count_messages_if(col("msg_key").isNull()).alias("null_keys"),
        count_distinct("msg_key").alias("distinct_keys"),
        count_messages_if(col("msg_key") != expected_key).alias("wrong_keys"),
    )
    job_counts = (
        key_job_counts.filter(col("job_id").isNotNull())
        .groupBy("msg_partition", col("job_id").alias("top_job_id"))
        .agg(F.sum("messages").alias("top_job_messages"))
    )
    top_jobs = first_per_key(
        job_counts, ["msg_partition"], [desc("top_job_messages"), "top_job_id"]
    )
    return partition_stats.join(top_jobs, "msg_partition", "left")


def compute_lateness_losses(
    events: DataFrame, limits_minutes: Sequence[int]
) -> DataFrame:
    """Compute the messages, clicks and spend that each lateness limit would drop per event date."""

    def aggregate_losses(minutes: int) -> Column:
        is_late = col("msg_time") > add_seconds("event_time", minutes * MINUTE)
        return struct(
            lit(minutes).alias("limit_minutes"),
            count("*").alias("messages"),
            count_if(is_late).alias("late_messages"),
            count_if(is_late & is_track("click")).alias("late_clicks"),
            sum_spend(when(is_late, click_bid())).alias("late_spend"),
        )

    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("dates"))
        .agg(array(*map(aggregate_losses, limits_minutes)).alias("limits"))
        .select("dates", inline("limits"))
    )
