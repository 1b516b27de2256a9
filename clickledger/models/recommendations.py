"""Publisher recommendations for jobs, using item-to-item collaborative filtering.

The affinity of a publisher to a candidate is the share of its jobs that also use the candidate.
A candidate's score for a job is the mean affinity over the job's publishers. It depends only on
that set of publishers, so each distinct set is scored once, keyed by its minimum job id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from clickledger.functions.measures import total
from clickledger.functions.times import utc_timestamp_literal
from clickledger.operators.events import filter_valid_clicks
from clickledger.operators.keyed import join_lookup, top_n_per_key
from clickledger.operators.ordering import with_global_index
from clickledger.operators.overlap import compute_publisher_overlap
from clickledger.session import materialize

# Affinities are fixed-point integers, so sums are order-independent and ties are preserved.
AFFINITY_SCALE = 10**9


def _compute_affinities(interactions: DataFrame) -> DataFrame:
    """Compute the share of each publisher's jobs that also use each `candidate`."""

    def build_affinity(source: str, target: str) -> Column:
        share = col("shared_jobs") / col(f"jobs_{source}")
        return struct(
            col(f"publisher_{source}").alias("publisher_id"),
            col(f"publisher_{target}").alias("candidate"),
            col(f"jobs_{target}").alias("popularity"),
            floor(share * AFFINITY_SCALE).alias("affinity"),
        )

    directed_pairs = array(build_affinity("a", "b"), build_affinity("b", "a"))
    return compute_publisher_overlap(interactions).select(inline(directed_pairs))


def _get_popular_candidates(
    interactions: DataFrame, job_publishers: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular publishers to give each job `top_n` unused candidates."""
    popularity = interactions.groupBy(col("publisher_id").alias("candidate")).agg(
        count("*").alias("popularity")
    )
    ranking = with_global_index(popularity, [desc("popularity"), "candidate"], "place")
    candidate_ranks = (
        job_publishers.groupBy("job_id")
        .agg(count("*").alias("used"))
        .select(
            "job_id", explode(sequence(lit(0), col("used") + top_n - 1)).alias("place")
        )
    )
    return join_lookup(candidate_ranks, ranking, ["place"], "inner").drop("place")


def recommend_publishers(events: DataFrame, cutoff_date: str, top_n: int) -> DataFrame:
    """Rank the `top_n` unused publishers for each job with clicks before `cutoff_date`.

    Publishers with no jobs in common score 0 and fill any remaining slots by popularity.
    """
    interactions = materialize(
        filter_valid_clicks(events, "job_id", "publisher_id")
        .filter(col("event_time") < utc_timestamp_literal(cutoff_date))
        .select("job_id", "publisher_id")
        .distinct()
        .repartition("job_id")
    )
    publisher_sets = interactions.groupBy("job_id").agg(
        sort_array(collect_list("publisher_id")).alias("used")
    )
    distinct_sets = materialize(
        publisher_sets.groupBy("used").agg(F.min("job_id").alias("job_id"))
    )
    job_publishers = distinct_sets.select(
        "job_id", explode("used").alias("publisher_id")
    )
    affinities = join_lookup(
        job_publishers,
        materialize(_compute_affinities(interactions)),
        ["publisher_id"],
        "inner",
    )
    candidates = (
        affinities.drop("publisher_id")
        .unionByName(
            _get_popular_candidates(interactions, job_publishers, top_n),
            allowMissingColumns=True,
        )
        .groupBy("job_id", col("candidate").alias("publisher_id"))
        .agg(
            total("affinity").alias("affinity"), F.max("popularity").alias("popularity")
        )
        .join(job_publishers, ["job_id", "publisher_id"], "left_anti")
    )
    order = [desc("affinity"), desc("popularity"), "publisher_id"]
    ranked = top_n_per_key(candidates, ["job_id"], order, top_n, "pick_no")
    score = col("affinity") / AFFINITY_SCALE / size("used")
    recommendations = join_lookup(
        publisher_sets,
        ranked.join(distinct_sets, "job_id").drop("job_id"),
        ["used"],
        "inner",
    )
    return recommendations.select(
        "job_id", "pick_no", "publisher_id", score.alias("score")
    )
