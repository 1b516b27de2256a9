"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from clickledger.llm import (
    embeddings,
    jaccard,
    lines,
    mixing,
    packing,
    passages,
    quality,
    token_counts,
    token_files,
)
from clickledger.llm.tokenizing import tokenize, get_tokenizer_path
from clickledger.session import new_shared_path
from clickledger.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    output_dir = new_shared_path(spark, "quality-ledger")
    quality.compute_rule_results(read_documents(spark, data_dir)).write.parquet(
        output_dir
    )
    return spark.read.parquet(output_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and whether it passes the standard policy."""
    results = quality.apply_policy(_materialize_rule_results(spark, data_dir))
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *base_metrics, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each policy retains, as is and with each rule toggled."""
    return quality.compute_ablations(_materialize_rule_results(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in its packed sequence and a token id checksum."""
    tokenized = tokenize(docs, get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)
    pieces = packing.split_into_pieces(tokenized, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.place_pieces(with_checksums, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List document occurrences in a flattened source mix with the same word count as the corpus."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read them back and checksum each one's token ids."""
    store_dir = new_shared_path(spark, "token-store")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_store(
        read_documents(spark, data_dir), store_dir, tokenizer_path, EOS_TOKEN_ID
    )
    stored = token_files.read_token_store(spark, store_dir)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, connected component and keep flag."""
    return embeddings.find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.cluster_near_duplicates(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and list the removals per document."""
    return lines.dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document.

    Return each document's removal counts and a SHA-256 digest of its remaining bytes.
    """
    return passages.remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
