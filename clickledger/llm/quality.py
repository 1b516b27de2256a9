"""Document quality rules, with results stored as metrics and a failure bitmask.

The texts are scanned once to compute the rule results. A policy is a bitmask of the rules it
enforces, so changing policies, comparing versions and running ablations are all bitwise operations
on those results. Only built-in Spark functions are used, and evaluating the rules needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bit_or,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clickledger.llm.words import has_word, let, null_to_empty, extract_words

REPEAT_WINDOW = 8

# Maps each rule name to its failure condition. A rule's position determines its bit, so add new
# rules at the end to stay compatible with stored results.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "no_sentences": "200 * n_sentence_ends < n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# The rules that every policy enforces.
BASE_RULES = ("few_words", "repeated_windows")


def build_rule_mask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules to enforce in addition to the base rules."""

    version: str
    rules: tuple[str, ...] = ()

    @property
    def mask(self) -> int:
        return build_rule_mask((*BASE_RULES, *self.rules))


LENIENT = QualityPolicy("v1")
STANDARD = QualityPolicy(
    "v2",
    (
        "symbols",
        "duplicate_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "small_vocabulary",
        "stuttering",
    ),
)
PROSE_ONLY = QualityPolicy("v3", (*STANDARD.rules, "no_sentences"))
POLICIES = (LENIENT, STANDARD, PROSE_ONLY)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda array: F.size(array) - F.size(array_distinct(array)))


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of repeated windows, given sorted (words, start) pairs."""

    def is_repeated(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given ascending start positions."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _build_sliding_windows(
    values: Column, combine: Callable[[Column, Column, int], Column], size: int
) -> Column:
    """Compute one value per window by combining its two halves. `size` must be a power of two."""
    if size == 1:
        return values
    half_size = size // 2

    def combine_halves(halves: Column) -> Column:
        count = F.size(halves) - half_size
        left_halves = F.slice(halves, 1, count)
        right_halves = F.slice(halves, half_size + 1, count)
        return zip_with(
            left_halves,
            right_halves,
            lambda left, right: combine(left, right, half_size),
        )

    return let(_build_sliding_windows(values, combine, half_size), combine_halves)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have no repeats, so windows are only sorted if their hashes contain a duplicate.
    """
    hashes = _build_sliding_windows(
        transform(words, lambda word: crc32(word)),
        lambda left, right, half_size: left.bitwiseXOR(shiftleft(right, 4 * half_size)),
        REPEAT_WINDOW,
    )
    ngrams = _build_sliding_windows(
        words, lambda left, right, _: concat_ws(" ", left, right), REPEAT_WINDOW
    )
    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    repeat_starts = let(sort_array(indexed_ngrams), _find_repeated_window_starts)
    return (
        when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(let(repeat_starts, _count_covered_words))
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(f"{char_class}+"), 0), ""))


def _compute_metrics(text: Column) -> Column:
    """Return a struct of all metrics used by the rules."""

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_matching_chars(text, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(array_distinct(words)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_letters": _count_matching_chars(text, r"[\p{L}\p{M}]"),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
            "n_sentence_ends": regexp_count(text, lit("[.!?。]+")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), has_word)
    return let(
        struct(extract_words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Emit the metrics from a generator so that Spark does not recompute them for a later filter.
    metrics = docs.select(
        passthrough_col, inline(F.array(_compute_metrics(null_to_empty("text"))))
    )
    bits = (
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn("failure_bits", sum(bits, lit(0).cast("long")))


def _masked_failure_bits(mask: int | Column) -> Column:
    return col("failure_bits").bitwiseAND(mask)


def compute_rule_results(docs: DataFrame) -> DataFrame:
    """Evaluate all rules and return each row's `doc_id`, metrics and `failure_bits`.

    Metrics cover the full text. For null or empty text they are all 0, which fails `few_words`.
    Rows with null or duplicate ids are evaluated normally. Empty input returns no rows.
    """
    return _evaluate_rules(docs, col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Add `base_failed`, `kept` and the `policy` version to the rule results."""
    return rule_results.withColumns(
        {
            "base_failed": _masked_failure_bits(build_rule_mask(BASE_RULES)) != 0,
            "kept": _masked_failure_bits(policy.mask) == 0,
            "policy": lit(policy.version),
        }
    )


def filter_documents(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    rule_results = _evaluate_rules(docs, struct("*").alias("document"))
    return apply_policy(rule_results, policy).filter("kept").select("document.*")


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words each policy retains, as is and with each rule toggled.

    `fails_with` is the bitwise OR of `failure_bits` over the documents that fail the rule. Results
    are pre-aggregated by failure bitmask. Empty input returns no rows.
    """
    counts_by_mask = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(bool(policy.mask & bit)).alias("enforced"),
            lit(policy.mask).alias("mask"),
            lit(bit).alias("bit"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]
    fails_rule = _masked_failure_bits(col("bit")) != 0
    passes_policy = _masked_failure_bits(col("mask")) == 0
    passes_if_toggled = _masked_failure_bits(col("mask").bitwiseXOR(col("bit"))) == 0

    def value_or_zero(condition: Column, column: str) -> Column:
        return when(condition, col(column)).otherwise(0)

    return (
        counts_by_mask.select("*", inline(F.array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.sum(value_or_zero(fails_rule, "docs")).alias("failing_docs"),
            bit_or(value_or_zero(fails_rule, "failure_bits")).alias("fails_with"),
            F.sum(value_or_zero(passes_policy, "docs")).alias("kept_docs"),
            F.sum(value_or_zero(passes_policy, "words")).alias("kept_words"),
            F.sum(value_or_zero(passes_if_toggled, "docs")).alias(
                "kept_docs_if_toggled"
            ),
            F.sum(value_or_zero(passes_if_toggled, "words")).alias(
                "kept_words_if_toggled"
            ),
        )
    )
