"""Tests for size-based partitioning and join strategies of materialized intermediate results."""

import math

from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from clickledger.operators import steps
from clickledger.operators.clusters import find_component_roots
from clickledger.session import session_settings
from tests.support import physical_plan, rows
from tests.test_scaling import NO_BROADCAST_CONF


def test_compact_scales_partition_count_with_data_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(4000 * cores, numPartitions=8 * cores)
    input_df = ids_df.withColumn("content", when(col("id") % 2 == 0, lit(bytes(168))))
    assert steps.compact(input_df).rdd.getNumPartitions() == cores
    monkeypatch.setattr(steps, "TASK_BYTES", 150_000)
    compacted_df = steps.compact(input_df)
    assert compacted_df.rdd.getNumPartitions() == math.ceil(400_000 * cores / 150_000)
    assert rows(compacted_df) == rows(input_df)
    assert rows(steps.compact(input_df.filter("id < 0").distinct())) == []


def test_small_lookup_is_broadcast_and_large_lookup_join_splits_skewed_key(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).otherwise(id_col).alias("id")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key, xxhash64(id_col).alias("row_id")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        small_df, large_df = (
            steps.compact_lookup(spark.range(count)) for count in (10, 600_000)
        )
        assert "hashpartitioning" not in physical_plan(skewed_df.join(small_df, "id"))
        joined_df = skewed_df.join(large_df, "id").withColumn(
            "task", spark_partition_id()
        )
        assert "Broadcast" not in physical_plan(joined_df)
        key_partitions = rows(joined_df, "id", "task")
    assert len(key_partitions) == 90_000
    assert (
        len(
            {partition_id for join_key, partition_id in key_partitions if join_key == 0}
        )
        > 1
    )


def test_lookup_is_not_broadcast_when_hash_table_exceeds_limit(spark):
    narrow_df = spark.range(steps.BROADCAST_BYTES // steps.FIELD_BYTES // 2)
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = spark.range(10).join(steps.compact_lookup(narrow_df), "id")
        assert "Broadcast" not in physical_plan(joined_df)


def test_finds_connected_components_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", 0)
    edges_df = (
        spark.range(16).filter("id % 8 > 0").selectExpr("id AS high", "id - 1 AS low")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        roots = rows(find_component_roots(edges_df))
    assert roots == [(node, node // 8 * 8) for node in range(16) if node % 8]
