"""Find the few keys shared by multiple owners in a large set of mostly single-owner keys.

A corpus has about as many signatures as words, too many to store one per Spark row. Signatures are
hash-partitioned by key, and each row packs one batch's records for one partition (`lane`).

A key with multiple owners within a batch is already known to be shared. Its records are salted per
batch, and only one witness record goes to the key's home partition, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from clickledger.llm.batches import (
    Batches,
    group_by_min_size,
    map_partitions,
    pack,
    task_count,
    unpack,
)
from clickledger.llm.ragged import (
    flag_run_starts,
    run_starts_and_lengths,
    stable_argsort,
)

RECORDS_PER_PARTITION = 1_500_000
RECORDS_PER_SHUFFLE_BATCH = 400_000

UNDECIDED, WITNESS, SHARED = range(3)

# Parallel arrays of 64-bit hashes and structured records whose first field is `owner`.
Signatures = tuple[np.ndarray, np.ndarray]


def get_partition_count(spark: SparkSession, expected_records: float) -> int:
    return task_count(spark, expected_records, RECORDS_PER_PARTITION)


def _partitions_and_fingerprints(
    hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32).astype(np.uint32) % num_partitions, hashes.astype(np.uint32)


def hashes_to_keys(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map hashes to the keys `find_shared_keys` reports, given its `get_partition_count` result."""
    partition_ids, fingerprints = _partitions_and_fingerprints(hashes, num_partitions)
    return partition_ids.astype(np.int64) << 32 | fingerprints


def _has_multiple_owners(is_run_start: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run has more than one distinct owner."""
    starts, lengths = run_starts_and_lengths(is_run_start)
    return np.repeat(
        np.logical_or.reduceat(flag_run_starts(owners) & ~is_run_start, starts), lengths
    )


def _find_duplicate_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = stable_argsort(fingerprints)
    equals_previous = ~flag_run_starts(fingerprints[order])
    return order[equals_previous | np.roll(equals_previous, -1)]


def _partition_records(
    hashes: np.ndarray, records: np.ndarray, num_partitions: int
) -> Batches:
    partition_ids, fingerprints = _partitions_and_fingerprints(hashes, num_partitions)
    duplicate_indices = _find_duplicate_indices(fingerprints)
    is_run_start = flag_run_starts(hashes[duplicate_indices])
    duplicates = records.take(duplicate_indices)
    is_shared = _has_multiple_owners(is_run_start, duplicates["owner"])
    is_new = is_run_start | flag_run_starts(
        *(duplicates[name] for name in records.dtype.names)
    )
    is_undecided = np.ones(len(hashes), bool)
    is_undecided[duplicate_indices[is_shared | ~is_new]] = False
    for role, indices, salt in (
        (UNDECIDED, np.flatnonzero(is_undecided), 0),
        (WITNESS, duplicate_indices[is_shared & is_run_start], 0),
        (SHARED, duplicate_indices[is_shared & is_new], int(fingerprints.sum())),
    ):
        indices = indices[stable_argsort(partition_ids[indices])]
        starts, _ = run_starts_and_lengths(flag_run_starts(partition_ids[indices]))
        offsets = np.append(starts, len(indices))
        home_ids = partition_ids[indices[starts]].astype(np.int64)
        yield pa.record_batch(
            {
                "lane": ((home_ids + salt) % num_partitions).astype(np.int32),
                "home": home_ids,
                "role": np.full(len(home_ids), role, np.int8),
                "prints": pack(fingerprints[indices], offsets),
                "records": pack(records.take(indices), offsets),
            }
        )


def _to_record_batch(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    fields = {name: records[name].copy() for name in records.dtype.names}
    return pa.record_batch({"key": keys, **fields})


def _filter_shared_records(
    batch: pa.RecordBatch, record_dtype: np.dtype
) -> pa.RecordBatch:
    (fingerprints, offsets), (records, _) = unpack(batch["prints"], "u4"), unpack(
        batch["records"], record_dtype
    )
    roles = np.repeat(batch["role"].to_numpy(), np.diff(offsets))
    unsalted = np.flatnonzero(roles != SHARED)
    indices = unsalted[_find_duplicate_indices(fingerprints[unsalted])]
    is_run_start = flag_run_starts(fingerprints[indices])
    # A witness represents multiple owners, so a run with mixed roles also counts as shared.
    is_shared = _has_multiple_owners(
        is_run_start, records["owner"][indices]
    ) | _has_multiple_owners(is_run_start, roles[indices])
    shared_indices = np.append(
        indices[is_shared & (roles[indices] == UNDECIDED)],
        np.flatnonzero(roles == SHARED),
    )
    home_ids = batch["home"].to_numpy()[
        np.searchsorted(offsets, shared_indices, "right") - 1
    ]
    return _to_record_batch(
        home_ids << 32 | fingerprints[shared_indices], records.take(shared_indices)
    )


def find_shared_keys(
    df: DataFrame,
    compute_signatures: Callable[[Batches], Iterator[Signatures]],
    record_dtype: np.dtype,
    expected_records: float,
) -> DataFrame:
    """Return every record whose hash has multiple owners, at least once, with the hash's `key`.

    A key retains the lower 32 bits of its hash. Occasional key collisions can add false positives
    but never drop a record.
    """
    num_partitions = get_partition_count(df.sparkSession, expected_records)

    def partition_signatures(batches: Batches) -> Batches:
        for group in group_by_min_size(
            compute_signatures(batches),
            lambda chunk: len(chunk[0]),
            RECORDS_PER_SHUFFLE_BATCH,
        ):
            yield from _partition_records(
                *map(np.concatenate, zip(*group)), num_partitions
            )

    def filter_partition(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            yield _filter_shared_records(
                pa.concat_batches(partition_batches), record_dtype
            )

    # Sort so that a retried task builds the same batches and routes records to the same partitions.
    sorted_df = df.sortWithinPartitions(*df.columns)
    shuffle_schema = "lane int, home long, role byte, prints binary, records binary"
    shuffled_df = map_partitions(
        sorted_df, partition_signatures, shuffle_schema
    ).repartitionById(num_partitions, "lane")
    output_schema = from_arrow_schema(
        _to_record_batch(np.empty(0, np.int64), np.empty(0, record_dtype)).schema
    )
    return map_partitions(shuffled_df, filter_partition, output_schema.toDDL())
