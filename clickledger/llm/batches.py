"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

import clickledger
from clickledger.llm.ragged import lengths_to_offsets
from clickledger.session import new_shared_path
from clickledger.sources.files import Location

# Intermediate arrays use tens of bytes of memory per byte of text, so keep batches small.
BATCH_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]
Part = TypeVar("Part")

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Distribute this package to the executors, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(clickledger.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        target = Location(spark, f"{new_shared_path(spark, package_dir.name)}.zip")
        target.write_once(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to each Arrow batch, after splitting to limit `column` to `batch_bytes`."""

    def process_partition(batches: Batches) -> Batches:
        return map(func, split_batches(batches, column, batch_bytes))

    return map_partitions(df, process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches to limit `column` to `max_bytes`. An oversized value gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def group_by_min_size(
    parts: Iterable[Part], get_size: Callable[[Part], int], min_size: int
) -> Iterator[list[Part]]:
    """Group consecutive parts until their total size reaches `min_size`, skipping empty parts."""
    group, group_size = [], 0
    for part in filter(get_size, parts):
        group.append(part)
        group_size += get_size(part)
        if group_size >= min_size:
            yield group
            group, group_size = [], 0
    if group:
        yield group


def unpack(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as flat values and offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values and offsets into a binary column, which Spark transfers without decoding."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def task_count(spark: SparkSession, total_size: float, size_per_task: int) -> int:
    """Return the number of tasks needed to stay within `size_per_task` and use all cores."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )
