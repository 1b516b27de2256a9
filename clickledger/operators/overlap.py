"""Pairwise overlap between publishers in the jobs they deliver clicks for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from clickledger.functions.columns import all_not_null
from clickledger.operators.keyed import join_lookup
from clickledger.session import materialize

# A publisher's jobs are stored as bitset words, each covering 2^6 consecutive job IDs.
WORD_BITS = 6

# Target number of publishers that one task compares with all others sharing a bitset word.
PUBLISHERS_PER_TILE = 256


def compute_publisher_overlap(clicks: DataFrame) -> DataFrame:
    """Compute job counts, shared jobs and Jaccard similarity for each overlapping publisher pair.

    To avoid a self-join on clicks, they are aggregated into bitsets before the first shuffle and
    compared 64 job IDs at a time. Only intersecting bitsets produce a row, and those rows are
    pre-aggregated map-side. Words with many publishers are split into tiles to limit skew.
    """
    job_bit = call_function("shiftleft", lit(1).cast("bigint"), col("bit"))
    bitsets = materialize(
        clicks.filter(all_not_null("job_id", "publisher_id"))
        .withColumn("bit", pmod("job_id", lit(2**WORD_BITS)).cast("int"))
        .groupBy(shiftright("job_id", WORD_BITS).alias("word"), "publisher_id")
        .agg(bit_or(job_bit).alias("bits"))
    )
    tile_counts = bitsets.groupBy("word").agg(
        ceil(count("*") / PUBLISHERS_PER_TILE).alias("tiles")
    )
    tiled = join_lookup(bitsets, tile_counts, ["word"], "inner")

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        return tiled.select(
            "word",
            tile.alias("tile"),
            col("publisher_id").alias(f"publisher_{suffix}"),
            col("bits").alias(f"bits_{suffix}"),
        )

    salted = build_join_side("a", pmod(xxhash64("publisher_id"), "tiles"))
    replicated = build_join_side("b", explode(sequence(lit(0), col("tiles") - 1)))
    shared_bits = col("bits_a").bitwiseAND(col("bits_b"))
    pairs = (
        salted.join(replicated, ["word", "tile"])
        .filter((col("publisher_a") < col("publisher_b")) & (shared_bits != 0))
        .groupBy("publisher_a", "publisher_b")
        .agg(F.sum(bit_count(shared_bits)).alias("shared_jobs"))
    )
    job_counts = bitsets.groupBy("publisher_id").agg(F.sum(bit_count("bits")))
    for suffix in "ab":
        publisher_col = f"publisher_{suffix}"
        pairs = join_lookup(
            pairs, job_counts.toDF(publisher_col, f"jobs_{suffix}"), [publisher_col]
        )
    union_size = col("jobs_a") + col("jobs_b") - col("shared_jobs")
    return pairs.select(
        "publisher_a",
        "publisher_b",
        "jobs_a",
        "jobs_b",
        "shared_jobs",
        (col("shared_jobs") / union_size).alias("jaccard"),
    )
