"""Read and write a corpus as binary shards of token ids.

Token ids are stored as their frequency rank in the corpus, so the 256 most frequent take one data
byte each. A token store is a directory containing:

- `ranking.bin`: the token id for each rank, as unsigned 32-bit integers;
- `shards/*.bin`: a header, one entry per document, the control bytes and the data bytes;
- `manifest.parquet`: each shard's name, size and position in document order.

All numbers are little-endian. Each task attempt writes uniquely named shards, and Spark commits the
manifest rows of only one attempt, so an executor failure cannot corrupt a store.
"""

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring, xxhash64

from clickledger.llm import varbyte
from clickledger.llm.batches import (
    Batches,
    split_batches,
    map_partitions,
    pack,
    task_count,
)
from clickledger.llm.ragged import lengths_to_offsets
from clickledger.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BATCH_BYTES, library_encoder
from clickledger.operators.ordering import with_running_sum
from clickledger.sources.files import Location

MAGIC = b"TOKVBYT1"
# Magic bytes, document count and token count.
HEADER = struct.Struct("<8sQQ")
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

TOKENS_PER_TASK = 16_000_000
PREFIX_CHARS = 32


def encode_shard(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.zeros(len(doc_ids), ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0)
    entries["has_id"] = doc_ids.is_valid()
    entries["n_tokens"] = lengths
    sections = (section.tobytes() for section in (entries, *varbyte.encode(ranks)))
    return b"".join([HEADER.pack(MAGIC, len(entries), len(ranks)), *sections])


def decode_shard(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a shard into document ids, per-document token counts and token ranks."""
    magic, num_docs, num_tokens = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a shard of a token store")
    entries = np.frombuffer(content, ENTRY_DTYPE, num_docs, HEADER.size)
    payload = np.frombuffer(content, np.uint8)[HEADER.size + entries.nbytes :]
    control, data = np.split(payload, [varbyte.control_size(num_tokens)])
    doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
    return (
        doc_ids,
        entries["n_tokens"].astype(np.int64),
        varbyte.decode(control, data, num_tokens),
    )


def count_token_frequencies(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Count occurrences (`uses`) of each token `id`. Each task shuffles one row per distinct id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
            ids, _ = library_encoder(tokenizer_path).encode(batch["text"], end_id)
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = map_partitions(
        docs.select("text"), count_partition, "id long, uses long"
    )
    return partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses"))


def write_token_store(
    docs: DataFrame, store_path: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Write each row's token ids, followed by `end_id`, to a new store sorted by ascending `doc_id`.

    Null text is treated as empty, and a document never spans shards. Every row is written: null
    ids sort first, and duplicate ids are ordered by the text's first 32 characters, then by its
    hash, so they can be spread across tasks. Empty input produces an empty store.
    Executors write through `pyarrow.fs`, so the path may be on a mount, HDFS or an object store.
    """
    spark = docs.sparkSession
    store = Location(spark, store_path)
    if store.names():
        raise FileExistsError(f"{store_path} is not empty")
    # Safe to collect: one row per distinct token id, so bounded by the vocabulary size.
    frequencies = count_token_frequencies(docs, tokenizer_path, end_id).toArrow()
    ids, counts = (column.to_numpy() for column in frequencies.columns)
    rank_to_id = ids[np.lexsort((ids, -counts))].astype(TOKEN_ID_DTYPE)
    id_to_rank = np.zeros(ids.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    (store / "ranking.bin").write_once(rank_to_id.tobytes())
    (store / "shards").make_folder()
    shards_uri = (store / "shards").uri

    def write_shards(batches: Batches) -> Batches:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        for shard_index, batch in enumerate(
            split_batches(batches, "text", TEXT_BATCH_BYTES)
        ):
            tokens, offsets = library_encoder(tokenizer_path).encode(
                batch["text"], end_id
            )
            partition_id = batch["slice"][0].as_py()
            name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{shards_dir}/{name}") as stream:
                stream.write(
                    encode_shard(batch["doc_id"], np.diff(offsets), id_to_rank[tokens])
                )
            yield pa.record_batch(
                {
                    "slice": [partition_id],
                    "number": [shard_index],
                    "name": [name],
                    "n_tokens": [len(tokens)],
                }
            )

    num_partitions = task_count(spark, counts.sum(), TOKENS_PER_TASK)
    # Range bounds come from a collected sample, so keep full texts out of the partition key. Split
    # identical rows by input partition id, which is stable across retries regardless of row order.
    tiebreakers = {
        "opening": substring("text", 1, PREFIX_CHARS),
        "digest": xxhash64("text"),
    }
    sorted_df = (
        docs.selectExpr("bigint(doc_id)", "text")
        .withColumns(tiebreakers | {"reader": spark_partition_id()})
        .repartitionByRange(num_partitions, "doc_id", *tiebreakers, "reader")
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "text", spark_partition_id().alias("slice"))
    )
    manifest_df = map_partitions(
        sorted_df, write_shards, "slice long, number long, name string, n_tokens long"
    )
    manifest_df.write.parquet((store / "manifest.parquet").path)


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`."""
    store = Location(spark, store_path)
    store_uri = store.uri
    manifest_df = spark.read.parquet((store / "manifest.parquet").path)
    num_tokens = manifest_df.agg(F.sum("n_tokens")).first()[0] or 0
    shards_df = with_running_sum(
        manifest_df, [], ["number"], col("n_tokens"), "end"
    ).select("name", (col("end") - col("n_tokens")).alias("start"))

    def read_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(store_uri)

        def read_bytes(name: str) -> bytes:
            with fs.open_input_stream(f"{root}/{name}") as stream:
                return stream.read()

        rank_to_id = np.frombuffer(read_bytes("ranking.bin"), TOKEN_ID_DTYPE)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, lengths, ranks = decode_shard(
                read_bytes(f"shards/{shard['name']}")
            )
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pack(rank_to_id[ranks], offsets),
                }
            )

    repartitioned_df = shards_df.repartition(
        task_count(spark, num_tokens, TOKENS_PER_TASK), "name"
    )
    return map_partitions(
        repartitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )
