"""Detect credentials in text with a high-recall regex search and a random forest classifier.

Features include a candidate's length, character class transitions, dictionary coverage, letter
bigram frequencies, source path and surrounding words. The model is trained on findings labelled as
true or false positives. Ordinary long words also match as candidates, so the negative examples
should include some.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    reverse,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickledger.llm.batches import Batches, split_batches, map_batches, map_partitions
from clickledger.llm.tokenizing import load_tokenizer
from clickledger.llm.words import null_to_empty
from clickledger.session import materialize, new_shared_path

# A candidate is the value in an assignment, or a long run of characters typical of secret keys.
ASSIGNED_VALUE_PATTERN = r"""[=:][ \t]*["']?(?!//)([^\s"'=,;]{6,}=*)"""
KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
LONG_TOKEN_PATTERN = (
    rf"""(?<!{KEY_CHAR_PATTERN})({KEY_CHAR_PATTERN}{{16,}}+(?:=+(?![^\s"',;]))?)"""
)
CANDIDATE_REGEX = re.compile(f"{ASSIGNED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN}")
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
MIN_WORD_LENGTH = 4

# Lower case, upper case, digits and everything else.
CHARACTER_CLASSES = "aA0-"

FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64()}
    | dict.fromkeys(["path", "before", "value", "after"], pa.string())
)


def load_vocabulary_words(tokenizer_path: str) -> list[str]:
    """Load whole words from a tokenizer with an end-of-word suffix, for use as a dictionary."""
    model = load_tokenizer(tokenizer_path)[1]["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return sorted(word for word in words if word.isalpha())


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return each candidate's `doc_id`, character offset `start`, `path`, `value` and context."""

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        candidates = []
        for row in batch.to_pylist():
            text = row.pop("text")
            for match in CANDIDATE_REGEX.finditer(text):
                start, end = match.span(match.lastindex)
                context = {
                    "before": text[max(start - CONTEXT_CHARS, 0) : start],
                    "after": text[end : end + CONTEXT_CHARS],
                }
                candidates.append(
                    row | context | {"start": start, "value": text[start:end]}
                )
        return pa.RecordBatch.from_pylist(candidates, FINDINGS_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long"),
        col(path_col).cast("string").alias("path"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return map_batches(texts, scan_batch, from_arrow_schema(FINDINGS_SCHEMA).toDDL())


def _classify_character(character: str) -> str:
    matches = (character.islower(), character.isupper(), character.isdigit(), True)
    return CHARACTER_CLASSES[matches.index(True)]


def _build_word_automaton(dictionary: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        if len(word) >= MIN_WORD_LENGTH:
            automaton.add_word(word.lower())
    automaton.make_automaton()
    return automaton


def _count_letter_bigrams(dictionary: Iterable[str]) -> Counter:
    return Counter(bigram for word in dictionary for bigram in pairwise(word.lower()))


def _extract_shape_features(
    value: str, automaton: ahocorasick.Automaton, bigram_counts: Counter
) -> list[float]:
    """Compute length, entropy, dictionary coverage, bigram score and character transition rates.

    The bigram score separates keys from out-of-vocabulary words, which still use common bigrams.
    """
    size = max(len(value), 1)
    word_matches = automaton.iter(value.lower()) if len(automaton) else ()
    covered_positions = {
        end - offset for end, length in word_matches for offset in range(length)
    }
    transitions = Counter(pairwise(map(_classify_character, value)))
    return [
        len(value),
        sum(
            count / size * math.log2(size / count) for count in Counter(value).values()
        ),
        len(covered_positions) / size,
        sum(math.log1p(bigram_counts[bigram]) for bigram in pairwise(value.lower()))
        / size,
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(value))
        / size,
        *(transitions[pair] / size for pair in product(CHARACTER_CLASSES, repeat=2)),
    ]


def _extract_context_features() -> Column:
    """Return the words in the path and surrounding text, each prefixed with its origin."""

    def tokenize(column: str) -> Column:
        return regexp_extract_all(lower(null_to_empty(column)), lit(r"\p{L}+"), 0)

    def add_prefix(prefix: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return concat(
        array(concat_ws(":", lit("name"), try_element_at(tokenize("before"), lit(-1)))),
        add_prefix("before", F.slice(reverse(tokenize("before")), 1, CONTEXT_WORDS)),
        add_prefix("after", F.slice(tokenize("after"), 1, CONTEXT_WORDS)),
        add_prefix("path", tokenize("path")),
    )


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Nest each row in a `finding` struct and add the `shape` and `context` feature columns."""

    def add_shape_features(batches: Batches) -> Batches:
        automaton = bigram_counts = None
        for batch in split_batches(batches, "value"):
            automaton = automaton or _build_word_automaton(dictionary)
            bigram_counts = bigram_counts or _count_letter_bigrams(dictionary)
            features = [
                _extract_shape_features(value, automaton, bigram_counts)
                for value in batch["value"].to_pylist()
            ]
            yield batch.append_column(
                "shape", pa.array(features, pa.list_(pa.float64()))
            )

    with_context = findings.select(
        struct("*").alias("finding"),
        _extract_context_features().alias("context"),
        null_to_empty("value").alias("value"),
    )
    featurized = map_partitions(
        with_context,
        add_shape_features,
        f"{with_context.schema.toDDL()}, shape array<double>",
    )
    return featurized.withColumn("shape", array_to_vector("shape"))


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest pipeline, which Spark can save and load, and its training dictionary."""

    model: PipelineModel
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 200_000,
        n_trees: int = 40,
        vocab_size: int = 256,
    ) -> "SecretFilter":
        """Train on findings (`path`, `before`, `value`, `after`) labelled with `is_secret`.

        At most `max_findings` distinct findings are sampled by hash. Unlabelled rows are dropped,
        and other nulls are treated as empty. Raises `ValueError` unless both classes are present.
        """
        columns = ["path", "before", "value", "after", "is_secret"]
        valid_findings = labelled.select(*columns).dropna(subset="is_secret").distinct()
        n_partitions = labelled.sparkSession.sparkContext.defaultParallelism
        sample = valid_findings.orderBy(xxhash64(*columns)).limit(max_findings)
        sorted_sample = sample.repartition(n_partitions, *columns).sortWithinPartitions(
            *columns
        )
        label = col("finding.is_secret").cast("double")
        examples = materialize(
            _with_features(sorted_sample, dictionary).withColumn("label", label)
        )
        if examples.agg(F.max("label") - F.min("label")).first()[0] != 1:
            raise ValueError("training needs both real and false findings")
        stages = [
            CountVectorizer(
                inputCol="context", outputCol="words", vocabSize=vocab_size, binary=True
            ),
            VectorSizeHint(
                inputCol="shape",
                size=len(
                    _extract_shape_features("", _build_word_automaton(()), Counter())
                ),
            ),
            VectorAssembler(inputCols=["shape", "words"], outputCol="features"),
            RandomForestClassifier(
                numTrees=n_trees, maxDepth=12, featureSubsetStrategy="onethird", seed=0
            ),
        ]
        # Save and reload: a newly fitted forest references its session, which cannot always be
        # serialized to executors.
        model_path = new_shared_path(labelled.sparkSession, "secret-forest")
        Pipeline(stages=stages).fit(examples).save(model_path)
        return cls(PipelineModel.load(model_path), dictionary)

    def score(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each finding's `probability` of being a secret and the `is_secret` prediction."""
        featurized = _with_features(
            findings.drop("probability", "is_secret"), self.dictionary
        )
        probability = vector_to_array("probability")[1]
        return self.model.transform(featurized).select(
            "finding.*",
            probability.alias("probability"),
            (probability >= threshold).alias("is_secret"),
        )


def scan_secrets(
    docs: DataFrame, secret_filter: SecretFilter, path_col: str = "source"
) -> DataFrame:
    """Return each candidate's `doc_id`, `start`, `length`, `probability` and `is_secret` prediction.

    Positions are zero-based character offsets, and the matched values are omitted. Texts are
    scanned in full; null or empty text has no candidates, and a null path is treated as empty. Rows
    with null or duplicate ids are scanned normally. Empty input returns no rows. No shuffle is
    required.
    """
    length = F.length("value").cast("long").alias("length")
    scored = secret_filter.score(find_candidates(docs, path_col))
    return scored.select("doc_id", "start", length, "probability", "is_secret")
