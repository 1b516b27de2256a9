"""Tests for folder-backed topics and for Kafka topic behavior that needs no running broker."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clickledger.operators.events import encode
from clickledger.operators.topic_health import find_offset_gaps
from clickledger.schema import MESSAGE
from clickledger.session import session_settings
from clickledger.sources.topics import FolderTopic, KafkaTopic, open_topic
from clickledger.streaming.alerts import InactivityConsumer
from clickledger.streaming.producers import BatchProducer
from clickledger.streaming.running_totals import PartitionTotalsConsumer
from tests.support import add_file, event, make_message, rows

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_open_topic_selects_topic_type_from_uri(spark):
    assert open_topic(spark, "kafka://a:1,b:2/clicks") == KafkaTopic(
        spark, "a:1,b:2", "clicks"
    )
    assert open_topic(spark, "kafka://a:1").name == "tracking-events"
    assert open_topic(spark, "hdfs:///topic") == FolderTopic(spark, "hdfs:///topic")


def test_producer_options_set_acks_all_and_retries(spark):
    assert KafkaTopic(spark, "a:1", "clicks").producer_options() == {
        "kafka.bootstrap.servers": "a:1",
        "topic": "clicks",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.block.ms": "10000",
    }


def test_consumer_options_tolerate_data_loss_and_limit_batch_size(spark):
    topic = KafkaTopic(spark, "a:1", batch_messages=1000)
    options = topic.consumer_options("latest")
    assert options["startingOffsets"] == "latest"
    assert options["failOnDataLoss"] == "false"
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert "maxOffsetsPerTrigger" not in topic.consumer_options(
        "latest", whole_backlog=True
    )
    with pytest.raises(ValueError, match="start must be"):
        topic.consumer_options("yesterday")


def test_kafka_client_config_propagates_to_producer_and_consumer_options(spark):
    topic = KafkaTopic(spark, "a:1")
    with session_settings(spark, {"spark.clickledger.kafka.security.protocol": "SSL"}):
        for options in (topic.producer_options(), topic.consumer_options("earliest")):
            assert options["kafka.security.protocol"] == "SSL"


def test_converts_kafka_records_to_message_schema(spark):
    messages_df = KafkaTopic.as_messages(spark.createDataFrame([], KAFKA_RECORD_SCHEMA))
    assert messages_df.dtypes == list(MESSAGE.items())


def test_folder_topic_deduplicates_batches_and_assigns_new_offsets(
    spark, frame, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    batch_df = encode(frame("tracking_events", [event(), event(job_id=None)]))
    assert [topic.send(batch_df, batch_name) for batch_name in ("a", "a", "b")] == [
        2,
        2,
        2,
    ]
    assert rows(topic.read(), "msg_key") == [(b"1",), (b"1",), (None,), (None,)]
    assert len(set(rows(topic.read(), "msg_partition", "msg_offset"))) == 4
    assert (
        len(set(rows(topic.read().filter("msg_key IS NOT NULL"), "msg_partition"))) == 1
    )
    assert rows(find_offset_gaps(topic.read())) == []


def test_producer_does_not_resend_acknowledged_batch_ranges(
    spark, tmp_path, monkeypatch
):
    save_calls = []

    def fake_save(writer, format, **options):
        assert (format, options["topic"]) == ("kafka", "clicks")
        save_calls.append(options)
        if len(save_calls) == 3:
            raise ConnectionError("no broker")
        writer.parquet(str(tmp_path / "broker"), mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    add_file(
        tmp_path / "events",
        "tracking_events",
        [event(job_id=job) for job in range(10, 25)],
    )
    topic = KafkaTopic(spark, "a:1", "clicks")
    producer = BatchProducer(spark, topic, batch_size=2, range_batches=2)
    with pytest.raises(StreamingQueryException, match="no broker"):
        producer.publish(str(tmp_path / "events"))
    producer.publish(str(tmp_path / "events"))
    received_df = spark.read.parquet(str(tmp_path / "broker"))
    decoded_df = received_df.selectExpr(
        "int(string(key))", "int(string(headers[0].value))"
    )
    assert rows(decoded_df) == [(10 + i, i // 2 + 1) for i in range(15)]
    assert rows(producer.receipts()) == [
        (1, 2, 4, 1),
        (3, 4, 4, 1),
        (5, 6, 4, 2),
        (7, 8, 3, 2),
    ]


def test_consumer_reads_kafka_connector_records(spark, tmp_path, monkeypatch):
    def fake_load(reader, format, **options):
        assert (format, options["subscribe"]) == ("kafka", "clicks")
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(str(tmp_path / "broker"))

    message = make_message(7, event(bid=3))
    record = (
        message["msg_key"],
        message["msg_value"],
        "clicks",
        2,
        7,
        message["msg_time"],
    )
    spark.createDataFrame([record], KAFKA_RECORD_SCHEMA).write.parquet(
        str(tmp_path / "broker")
    )
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    consumer = PartitionTotalsConsumer(spark)
    consumer.consume(KafkaTopic(spark, "a:1", "clicks"))
    assert rows(consumer.result()) == [(2, 1, 7, 7, 1, 3.0)]


def test_consumes_new_file_with_old_modification_time(spark, tmp_path):
    consumer = PartitionTotalsConsumer(spark)
    for offset, mtime in enumerate([2e9, 1e9]):
        add_file(tmp_path, "tracking_messages", [make_message(offset, event())])
        os.utime(max(tmp_path.iterdir()), (mtime, mtime))
        consumer.consume(FolderTopic(spark, str(tmp_path)))
    assert rows(consumer.result(), "consumed") == [(2,)]


@pytest.mark.parametrize(
    ("consumer_type", "batch_sizes"),
    [(PartitionTotalsConsumer, [1, 1]), (InactivityConsumer, [2])],
)
def test_backlog_is_split_only_for_order_independent_consumers(
    spark, tmp_path, consumer_type, batch_sizes
):
    for offset in range(2):
        add_file(
            tmp_path / "topic", "tracking_messages", [make_message(offset, event())]
        )
    consumer = consumer_type(spark, str(tmp_path / "output"))
    consumer.consume(FolderTopic(spark, str(tmp_path / "topic"), batch_bytes=1))
    assert [size for (size,) in rows(consumer.batches(), "input_rows")] == batch_sizes
