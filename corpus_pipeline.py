"""Clean raw documents and pack them into training sequences: `python corpus_pipeline.py --help`.

Each stage consumes the previous stage's output. Results are written as Parquet and read back,
so executor loss only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickledger.llm.jaccard import drop_near_duplicates
from clickledger.llm.lines import dedup_lines
from clickledger.llm.mixing import MixTarget, mix_sources
from clickledger.llm.quality import filter_documents
from clickledger.llm.queries import read_documents, packing_plan
from clickledger.llm.words import has_word
from clickledger.session import build_session, new_shared_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# The corpus has just been deduplicated, so downsample large sources and never upsample.
# Retain at least half of the words, regardless of the size of the smallest source.
MIX = MixTarget(max_epochs=1.0, budget_share=None, least_share=0.5)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_documents(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words."""
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(has_word("text"))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and drop documents with no words. Null counts as its own source."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), MIX).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on a directory's documents, writing each stage's result under `output`."""
    output = output or new_shared_path(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
        docs = spark.read.parquet(f"{output}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
