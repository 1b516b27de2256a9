"""Batch jobs and reports over retained topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from clickledger.functions.payloads import INTEGER_FIELDS
from clickledger.operators import (
    delivery,
    schema_drift,
    sketches,
    topic_health,
    versions,
)
from clickledger.operators.events import encode, keep_payload_if, validate
from clickledger.plans.inputs import (
    read_decoded_messages,
    read_raw_messages,
    read_stored_events,
)
from clickledger.schema import (
    ARRIVAL_ORDER,
    EVENT,
    MESSAGE,
    MESSAGE_ID,
    REJECT,
    TYPED_EVENT,
)
from clickledger.session import cached, materialize, new_shared_path
from clickledger.sinks.batch_log import BatchLog, new_run_id
from clickledger.sinks.snapshots import replace_table
from clickledger.sources.tables import table_path

CANDIDATE_LIMITS_MINUTES = (1, 10, 60, 1440)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, with nulls for unparseable fields."""
    return read_decoded_messages(spark, data_dir).select(*MESSAGE_ID, *TYPED_EVENT)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split messages into the `good_events` and `quarantine` tables, and return the rejects."""
    output = output or new_shared_path(spark, "quarantine")
    is_valid = col("reason").isNull()
    with cached(validate(read_raw_messages(spark, data_dir)).drop("ts")) as validated:
        valid_events = validated.filter(is_valid).select(*ARRIVAL_ORDER, *TYPED_EVENT)
        replace_table(valid_events, output, "good_events")
        rejects = replace_table(
            validated.filter(~is_valid).select(*REJECT), output, "quarantine"
        )
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return rejects.select(*MESSAGE_ID, "msg_time", "reason", value_bytes)


def repair_mistyped_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair ids, bids and times with the wrong type and write the events as well-formed messages.

    The `repaired_messages` table is a topic directory that consumers can replay. Reruns are
    idempotent: each message is written only once.
    """
    repaired = materialize(
        schema_drift.repaired_events(read_raw_messages(spark, data_dir))
    )
    payload = [col(name).cast("binary") for name in ("msg_key", "msg_value")]
    messages = encode(repaired).select(
        "msg_offset", "msg_partition", "msg_time", *payload
    )
    path = table_path(output or new_shared_path(spark, "repairs"), "repaired_messages")
    table = BatchLog(spark, path, MESSAGE)
    table.append(
        messages.join(table.read(), list(MESSAGE_ID), "left_anti"), new_run_id(), 0
    )
    return repaired.select(
        *MESSAGE_ID, *INTEGER_FIELDS, "event_time", "repaired_fields"
    )


def store_topic_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge stored events and topic messages into the deduplicated `events` table.

    Only new events are inserted, and stored events take precedence. Rows and messages without the
    `create_time` join key cannot be matched and are written to `unidentified_events`.
    """
    output = output or new_shared_path(spark, "merged_events")
    fields = EVENT | {"origin": "string"}
    table = BatchLog(spark, table_path(output, "events"), fields)
    run_id = new_run_id()
    is_missing_id = col("create_time").isNull()
    stored_events = read_stored_events(spark, data_dir).withColumn(
        "origin", lit("store")
    )
    decoded = read_decoded_messages(spark, data_dir).withColumn("origin", lit("topic"))
    with cached(keep_payload_if(decoded, is_missing_id)) as topic_events:
        unique_stored_events = delivery.deduplicate_stored_events(stored_events)
        unique_topic_events = delivery.deduplicate_topic_events(topic_events)
        for batch_id, events in enumerate([unique_stored_events, unique_topic_events]):
            table.append(
                events.join(table.read(), "create_time", "left_anti"), run_id, batch_id
            )
        unidentified = stored_events.unionByName(
            topic_events, allowMissingColumns=True
        ).filter(is_missing_id)
        replace_table(unidentified.drop("event_time"), output, "unidentified_events")
    return table.read().select(*fields)


def fact_update_log_replay(
    spark: SparkSession, data_dir: str, trigger_seconds: int = versions.TRIGGER_SECONDS
) -> DataFrame:
    """Simulate every running-total version a consumer would have logged for the messages."""
    return versions.simulate_fact_versions(
        read_decoded_messages(spark, data_dir), trigger_seconds
    )


def fact_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly totals restated by late messages, with at-close and final values."""
    return versions.find_late_restatements(read_decoded_messages(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps left by lost messages, which a consumer skips silently."""
    return topic_health.find_offset_gaps(read_raw_messages(spark, data_dir))


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying on job, and count incorrectly keyed messages."""
    return topic_health.profile_topic_partitions(read_decoded_messages(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types sent by producers with the declared schema."""
    return schema_drift.profile_field_types(read_raw_messages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily data loss under lateness limits of 1 minute, 10 minutes, 1 hour and 1 day."""
    return topic_health.compute_lateness_losses(
        read_decoded_messages(spark, data_dir), CANDIDATE_LIMITS_MINUTES
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's median and tail arrival delay."""
    return sketches.estimate_delay_quantiles(read_decoded_messages(spark, data_dir))
