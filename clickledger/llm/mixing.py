"""Source mixing by temperature sampling.

A source with share `p` of all tokens gets a weight proportional to `p ** exponent`: 1 keeps the
original distribution, and 0 makes it uniform. The exponent is found by bisection, and each weight
is converted to a token quota. A source fills its quota in epochs, each of which reads the source's
document blocks in a new random order; the last epoch is truncated at the quota.

Only built-in Spark functions are used. Sources are never collected to the driver, and no window
partition holds more than one block's documents or one source's block totals.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from clickledger.llm.words import extract_words
from clickledger.operators.keyed import join_lookup
from clickledger.operators.steps import FIELD_BYTES, compact, sized

# One pass over the sources evaluates every midpoint the next six bisection steps could need.
BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 4

# Fraction of the gap between corpus entropy and uniform entropy to close when no target is given.
DEFAULT_ENTROPY_GAIN = 0.75


@dataclass(frozen=True)
class MixTarget:
    """Entropy target and token budget constraints for a mix.

    The exponent is the largest whose weights reach `entropy_bits`. The token budget is
    `budget_share` times the corpus's token count. If a source would exceed `max_epochs`, the
    exponent is raised until that limit is met. If `budget_share` is None, the budget shrinks to fit
    the limit instead, down to `least_share` of the corpus; only then is the exponent raised.
    Without that floor, one tiny source can shrink the mix to almost nothing.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_share: float | None = 1.0
    least_share: float = 0.0

    def __post_init__(self) -> None:
        max_share = self.max_epochs if self.budget_share is None else self.budget_share
        if not 0 < max_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")
        if not 0 <= self.least_share <= max_share:
            raise ValueError(
                "least_share must be from 0 to the greatest share of the mix"
            )

    @property
    def most_boost(self) -> float:
        """Maximum upsampling factor: the ratio of a source's weight to its share of the corpus."""
        share = self.budget_share or self.least_share
        return self.max_epochs / share if share else math.inf


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the normalizer (`scale`), `entropy` and maximum upsampling (`boost`) per exponent."""
    raw_weight = F.pow("share", "exponent")
    normalizer = F.sum(raw_weight)
    stats = (
        shares.select("share", explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            normalizer.alias("scale"),
            (
                log2(normalizer) - F.sum(raw_weight * log2(raw_weight)) / normalizer
            ).alias("entropy"),
            (F.max(raw_weight / col("share")) / normalizer).alias("boost"),
        )
    )
    return sorted(
        sized(stats, len(exponents) * len(stats.columns) * FIELD_BYTES).collect()
    )


def _bisect(shares: DataFrame, is_too_uniform: Callable[[Row], bool]) -> Row:
    """Return stats for the smallest exponent in [0, 1] that is not too uniform, defaulting to 1."""
    low, high, n_steps = 0.0, 1.0, 2**BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        step = (high - low) / n_steps
        grid = _evaluate_exponents(shares, [low + step * i for i in range(n_steps + 1)])
        best = next((stats for stats in grid if not is_too_uniform(stats)), grid[-1])
        if best.exponent == low:
            break
        low, high = best.exponent - step, best.exponent
    return best


def compute_source_weights(
    token_counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute each source's `share`, `weight` and token `quota` from (`source`, `n_tokens`) rows.

    Null is treated as a regular source. Sources with no tokens are omitted.
    """
    sources = compact(
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"), count("*").alias("source_docs"))
        .filter("source_tokens > 0")
    )
    total_tokens, n_sources = sources.agg(F.sum("source_tokens"), count("*")).first()
    shares = sources.withColumn("share", col("source_tokens") / lit(total_tokens or 1))
    exponent, normalizer, budget = 1.0, 1.0, 0.0
    if n_sources:
        target_entropy = target.entropy_bits
        if target_entropy is None:
            corpus_entropy = _evaluate_exponents(shares, [1.0])[0].entropy
            target_entropy = corpus_entropy + DEFAULT_ENTROPY_GAIN * (
                math.log2(n_sources) - corpus_entropy
            )
        max_boost = target.most_boost
        best = _bisect(
            shares,
            lambda stats: stats.entropy > target_entropy or stats.boost > max_boost,
        )
        exponent, normalizer = best.exponent, best.scale
        budget = total_tokens * (target.budget_share or target.max_epochs / best.boost)
    weight = F.pow("share", lit(exponent)) / normalizer
    quota = F.round(weight * budget).cast("long")
    return shares.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def _draw_samples(
    token_counts: DataFrame, weights: DataFrame, block_docs: int, seed: int
) -> DataFrame:
    """Return each row once per epoch that samples it. Its `ticket` hash sets its block and order."""
    blocks_in_source = ceil(col("source_docs") / block_docs)
    with_blocks = join_lookup(
        token_counts, weights, ["source"], "inner", nulls_match=True
    ).withColumn("block", pmod("ticket", blocks_in_source))
    epochs = sequence(lit(0), expr("(quota - 1) div source_tokens").cast("int"))
    block_order = [xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    schedule = (
        with_blocks.groupBy("source", "block", "quota", "source_tokens")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "block_start",
            col("epoch") * col("source_tokens")
            + _exclusive_running_sum("block_tokens", ["source", "epoch"], block_order),
        )
        .filter("block_start < quota")
        .select("source", "block", "epoch", "block_start")
    )
    doc_order = [xxhash64("ticket", "epoch"), "ticket"]
    start = col("block_start") + _exclusive_running_sum(
        "n_tokens", ["source", "epoch", "block"], doc_order
    )
    return (
        join_lookup(
            with_blocks, schedule, ["source", "block"], "inner", nulls_match=True
        )
        .withColumn("position", (start + col("n_tokens") / 2) / col("quota"))
        .filter("position <= 1")
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    block_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per epoch that samples it, with `n_tokens`, `weight`, `epoch`, `position`.

    `token_count` gives a row's size and defaults to its word count. A document is sampled if its
    midpoint falls within the quota, so a source misses its quota by at most half a document,
    whatever that document's length. `position` ranges from 0 to 1 within each source, so sorting
    by it interleaves the sources evenly.

    Rows with no tokens, such as null or empty texts, are never sampled. Null is a separate source
    and a valid id. Rows with the same id, source and size are counted separately but sampled
    together. The result depends on the seed, not on partitioning. Empty input returns an empty
    DataFrame.
    """
    n_tokens = size(extract_words("text")) if token_count is None else token_count
    nonempty_docs = docs.select(
        struct("*").alias("document"),
        "doc_id",
        "source",
        explode(array(n_tokens.cast("long"))).alias("row_tokens"),
    ).filter("row_tokens > 0")
    key_cols = ["doc_id", "source", "row_tokens"]
    doc_sizes = compact(
        nonempty_docs.groupBy(*key_cols)
        .agg(F.sum("row_tokens").alias("n_tokens"))
        .withColumn("ticket", xxhash64(lit(seed), *key_cols))
    )
    samples = _draw_samples(
        doc_sizes,
        compute_source_weights(doc_sizes, target).filter("quota > 0"),
        block_docs,
        seed,
    )
    added_cols = ["weight", "epoch", "position"]
    mixed = join_lookup(
        nonempty_docs,
        samples.select(*key_cols, *added_cols),
        key_cols,
        "inner",
        nulls_match=True,
    )
    passthrough_cols = docs.drop("n_tokens", *added_cols).columns
    return mixed.select(
        *(col("document")[name].alias(name) for name in passthrough_cols),
        col("row_tokens").alias("n_tokens"),
        *added_cols,
    )
