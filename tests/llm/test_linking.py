"""Test the cost of clustering a few near duplicates with a high shuffle partition count."""

import random

from clickledger.llm.jaccard import cluster_near_duplicates
from clickledger.session import session_settings
from tests.llm.support import make_corpus, random_text
from tests.support import rows


def test_small_cluster_runs_few_stages_with_all_shuffle_partitions(spark):
    sc = spark.sparkContext
    n_partitions = 2 * sc.defaultParallelism + 5
    # Synthetic data: slide a window over one text so that the near duplicates form a chain.
    words = random_text(random.Random(1), 140).split()
    docs = make_corpus(
        spark, [(n, " ".join(words[6 * n : 6 * n + 100])) for n in range(6)]
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", "wide linking")
    try:
        with session_settings(spark, shuffle_conf):
            assert rows(cluster_near_duplicates(docs), "component_id") == [(0,)] * 6
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("wide linking"))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    n_large_stages = sum(
        stage.numCompletedTasks >= n_partitions for stage in stages if stage
    )
    assert 0 < n_large_stages <= 32
