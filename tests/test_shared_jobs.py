"""Tests for campaign clusters and publisher overlap on edge-case graphs, against Python sets."""

import itertools
import random

from clickledger.operators.clusters import find_component_roots
from clickledger.operators.overlap import PUBLISHERS_PER_TILE, compute_publisher_overlap
from tests.support import event, rows


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(200), 200)))
    edges += itertools.pairwise(range(-200, -100))
    edges += [(1500, leaf) for leaf in range(1000, 1300)]
    edges += [rng.sample(range(2000, 2300), 2) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert rows(find_component_roots(edges_df)) == sorted(expected)


def test_publisher_overlap_across_multiple_tiles(frame):
    rng = random.Random(2)
    job_ids = [-65, -64, -1, 0, 1, 62, 63, 64, 2**63 - 1]
    job_sets = {
        publisher: set(rng.sample(job_ids, 3))
        for publisher in range(PUBLISHERS_PER_TILE + 99)
    }
    clicks = [
        event(job_id=job, publisher_id=id_)
        for id_, jobs in job_sets.items()
        for job in jobs
    ]
    expected = [
        (
            a,
            b,
            3,
            3,
            len(job_sets[a] & job_sets[b]),
            len(job_sets[a] & job_sets[b]) / len(job_sets[a] | job_sets[b]),
        )
        for a, b in itertools.combinations(job_sets, 2)
        if job_sets[a] & job_sets[b]
    ]
    assert (
        rows(compute_publisher_overlap(frame("tracking_events", clicks * 2)))
        == expected
    )
