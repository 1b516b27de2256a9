"""Test that iterative steps on small inputs use few tasks, whatever the shuffle partition count."""

import uuid
from contextlib import contextmanager

from clickledger.llm.mixing import compute_source_weights
from clickledger.llm.packing import place_pieces
from clickledger.operators.clusters import find_component_roots
from clickledger.session import session_settings
from tests.support import rows


@contextmanager
def wide_stages_at_most(spark, limit):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    num_partitions = 4 * sc.defaultParallelism + 5
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, shuffle_conf):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts = [stage.numCompletedTasks for stage in stages if stage]
    assert any(task_counts)
    assert sum(count >= num_partitions for count in task_counts) <= limit


def test_connected_components_use_few_tasks_for_few_edges(spark):
    edges = (
        spark.range(16).filter("id % 8 > 0").selectExpr("id AS high", "id - 1 AS low")
    )
    with wide_stages_at_most(spark, 1):
        actual = rows(find_component_roots(edges))
    assert actual == [(node, node // 8 * 8) for node in range(16) if node % 8]


def test_weight_bisection_uses_few_tasks_for_few_sources(spark):
    sizes = spark.range(1, 5).selectExpr(
        "string(id) AS source", "id * id * id AS n_tokens"
    )
    with wide_stages_at_most(spark, 1):
        actual = rows(compute_source_weights(sizes), "source", "quota")
    assert actual == rows(compute_source_weights(sizes), "source", "quota")


def test_packing_is_unchanged_when_slices_share_tasks(spark):
    pieces = spark.range(600).selectExpr("id AS doc_id", "3 + id % 2 * 4 AS length")
    with wide_stages_at_most(spark, 1):
        placements = rows(place_pieces(pieces, 10))
    assert placements == rows(place_pieces(pieces, 10))
    assert len({sequence for _, _, sequence, _ in placements}) == 300
