"""Connected components of campaigns linked by shared jobs.

Components are found by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The number of steps is logarithmic in the path length,
the edge count never increases, and no step collects a node's adjacency list.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import total
from clickledger.operators.keyed import join_lookup
from clickledger.operators.steps import SizedFrame, store
from clickledger.session import materialize


def _with_min_neighbour(edges: SizedFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.rows.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return edges.sized(edges.rows.join(edges.lookup(min_neighbours), join_key, "left"))


def _large_star(edges: SizedFrame) -> SizedFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    joined = _with_min_neighbour(edges, "low")
    new_edges = joined.select("high", coalesce("least", "low").alias("low"))
    # Small edge sets need no shuffle, so recomputing them is cheaper than materializing them.
    return replace(edges, rows=new_edges) if edges.is_small else store(new_edges)


def _small_star(edges: SizedFrame) -> SizedFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = joined.select(high.alias("high"), col("least").alias("low"))
    return store(edges.sized(new_edges.distinct()))


def _is_star_forest(edges: SizedFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = edges.rows.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    return edges.sized(
        by_node.agg(not_converged.alias("unsettled")).filter("unsettled")
    ).isEmpty()


def reduce_to_stars(edges: SizedFrame) -> SizedFrame:
    """Find component roots as in `find_component_roots`, for already materialized edges."""
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node. Edges must have `high` > `low`."""
    return reduce_to_stars(store(edges.distinct())).rows


def cluster_campaigns(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each campaign linked to a job with its cluster's id, campaign count and job count."""
    job_campaigns = materialize(
        events.select("job_id", "campaign_id")
        .union(jobs.select("id", "campaign_id"))
        .filter(all_not_null("job_id", "campaign_id"))
        .distinct()
    )
    # Connect a job's campaigns to its minimum campaign id (the anchor) to avoid pairwise edges.
    anchors = job_campaigns.groupBy("job_id").agg(F.min("campaign_id").alias("anchor"))
    edges = materialize(
        join_lookup(job_campaigns, anchors, ["job_id"])
        .groupBy("campaign_id", "anchor")
        .agg(count("*").alias("jobs"))
    )
    is_anchor = col("campaign_id") == col("anchor")
    roots = find_component_roots(
        edges.filter(~is_anchor).drop("jobs").toDF("high", "low")
    )
    campaigns = (
        edges.groupBy("campaign_id")
        .agg(total(when(is_anchor, col("jobs"))).alias("anchored_jobs"))
        .join(roots.toDF("campaign_id", "root"), "campaign_id", "left")
        .withColumn("cluster_id", coalesce("root", "campaign_id"))
    )
    cluster_sizes = campaigns.groupBy("cluster_id").agg(
        count("*").alias("cluster_campaigns"),
        F.sum("anchored_jobs").alias("cluster_jobs"),
    )
    return join_lookup(
        campaigns.select("campaign_id", "cluster_id"), cluster_sizes, ["cluster_id"]
    )
