"""Test the corpus pipeline stages, both end to end and individually."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, make_corpus, random_text
from tests.support import rows


def run_and_read_outputs(spark, input_rows, base_dir):
    make_corpus(spark, input_rows).write.parquet(str(base_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(base_dir), str(base_dir / "out"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return [
        spark.read.parquet(str(base_dir / "out" / f"{name}.parquet"))
        for name in stage_names
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 100) for _ in range(120)]
    footer = "\nAll rights reserved by nobody."
    clean_rows = [
        (n, text + footer, "web" if n >= 20 else "books")
        for n, text in enumerate(texts)
    ]
    # Synthetic data: low-quality text, a duplicate, and a near duplicate with a misspelled footer.
    low_quality = (200, texts[0].upper(), "books")
    duplicate = (201, *clean_rows[1][1:])
    near_duplicate = (
        202,
        texts[2] + " and a few words more" + footer.replace("y.", "ie."),
        "books",
    )
    *stage_dfs, packed_df = run_and_read_outputs(
        spark, [*clean_rows, low_quality, duplicate, near_duplicate], tmp_path
    )
    assert all(df.columns == DOCUMENT_SCHEMA.names for df in stage_dfs)

    filtered, line_deduped, doc_deduped, mixed = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert list(filtered) == [*range(120), 201, 202]
    assert list(line_deduped) == [*range(120), 202]
    assert doc_deduped == dict(enumerate(texts)) | {0: texts[0] + footer}
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    source_counts = Counter(source for (source,) in rows(stage_dfs[3], "source"))
    assert source_counts["books"] == 20 < source_counts["web"] < 70
    assert mixed.items() <= doc_deduped.items()
    assert [doc_id for (doc_id,) in rows(packed_df, "doc_id")] == list(mixed)


def test_tiny_source_does_not_cause_excessive_downsampling(spark):
    # Synthetic data: two large sources and one short document with a null source.
    input_rows = [(n, "word " * 100, "web" if n % 4 else "books") for n in range(1000)]
    docs = make_corpus(spark, [*input_rows, (1000, "word " * 20, None)])
    mixed_df = corpus_pipeline.balance_sources(spark, docs, "unused")
    source_counts = Counter(source for (source,) in rows(mixed_df, "source"))
    assert source_counts.total() >= 499 and source_counts[None] == 1
    assert source_counts["web"] < 3 * source_counts["books"]


def test_empty_input(spark, tmp_path):
    assert all(df.isEmpty() for df in run_and_read_outputs(spark, [], tmp_path))


@pytest.mark.parametrize(
    "stage, count",
    [
        (corpus_pipeline.keep_good_documents, 8),
        (corpus_pipeline.remove_repeated_lines, 12),
        (corpus_pipeline.keep_one_of_near_copies, 16),
        (corpus_pipeline.balance_sources, 14),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_rows, stage, count):
    result_df = stage(spark, make_corpus(spark, odd_rows), "unused")
    assert result_df.columns == DOCUMENT_SCHEMA.names
    actual = rows(result_df, "doc_id", "text")
    assert set(actual) <= set(odd_rows) and len(actual) == count
