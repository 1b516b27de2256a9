"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from clickledger import session
from clickledger.operators.dimensions import with_company
from clickledger.plans.catalog import PLANS
from clickledger.session import SHARED_FOLDER_SETTING, new_shared_path, session_settings
from tests.support import physical_plan, rows

# Lower the size thresholds so that Spark treats the small test tables as large.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


def parse_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the first scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("hourly_fact", "HashAggregate"),
        ("duplicate_click_charges", "HashAggregate"),
        ("fact_update_log_replay", "HashAggregate"),
        ("bid_change_history", "HashAggregate"),
        ("producer_clock_offsets", "HashAggregate"),
        ("message_schema_drift", "HashAggregate"),
        ("approx_heavy_jobs", "ObjectHashAggregate"),
        ("kpi_totals", "WindowGroupLimit"),
    ],
)
def test_hot_key_is_reduced_before_first_shuffle(spark, odd_dir, name, reduction):
    operators = parse_plan_operators(physical_plan(PLANS[name](spark, odd_dir)))
    assert operators[operators.index("Exchange") - 1] == reduction
    assert not re.search("Cartesian|NestedLoop|Python", " ".join(operators))


def test_well_formed_payload_is_parsed_once_despite_downstream_filters(spark, odd_dir):
    plan = physical_plan(PLANS["fact_late_restatement"](spark, odd_dir))
    from_json_lines = [line for line in plan.splitlines() if "from_json" in line]
    primary_parse, fallback_parse = from_json_lines
    assert primary_parse.count("from_json") == 1
    assert fallback_parse.index("CASE WHEN NOT plain") < fallback_parse.index(
        "from_json"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(PLANS["click_spike_hours"](spark, odd_dir))
    assert "EqualTo(custom_track,click)" in plan
    assert (
        "ReadSchema: struct<bid:int,campaign_id:bigint,custom_track:string,ts:string>"
        in plan
    )
    assert "msg_value" not in physical_plan(PLANS["topic_offset_gaps"](spark, odd_dir))
    assert not re.search(
        "title|publisher_name", physical_plan(PLANS["id_domains"](spark, odd_dir))
    )


def test_skew_join_splits_hot_key_when_job_table_is_not_broadcast(spark):
    id_col = col("id")
    skewed_job_id = when(id_col % 3 == 0, 0).otherwise(id_col).alias("job_id")
    facts_df = spark.range(90_000, numPartitions=8).select(
        skewed_job_id, xxhash64(id_col).alias("row_id")
    )
    jobs_df = spark.range(90_000).withColumn("company_id", id_col)
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = with_company(facts_df, jobs_df).withColumn(
            "task", spark_partition_id()
        )
        result = rows(joined_df, "job_id", "company_id", "task")
    assert len(result) == 90_000 and all(
        job_id == company_id for job_id, company_id, _ in result
    )
    assert len({partition_id for job_id, _, partition_id in result if job_id == 0}) > 1


def test_decoding_does_not_shuffle(spark, large_sample_dir):
    assert "Exchange" not in physical_plan(
        PLANS["decode_messages"](spark, large_sample_dir)
    )


def test_intermediate_results_use_shared_folder(spark):
    assert new_shared_path(spark, "work").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        new_shared_path(spark, "work")
