"""Helpers for atomic writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from clickledger.sources.files import Draft, Location


def write_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write the DataFrame and return its row count without recomputing it."""
    observation = Observation()
    save(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def parquet_writer(
    df: DataFrame, partition_column: str | None = None
) -> DataFrameWriter:
    """Return a Parquet writer, optionally partitioned by a column.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    if partition_column is None:
        return df.write.format("parquet")
    return (
        df.hint("rebalance", partition_column)
        .write.format("parquet")
        .partitionBy(partition_column)
    )


def write_once(df: DataFrame, target: Location) -> int:
    """Write to the target unless it exists or the DataFrame is empty. Return the row count.

    The DataFrame is evaluated even if the target exists: a retried micro-batch must run to
    completion for the stream to commit its state.
    """
    with Draft(target) as draft:
        row_count = write_and_count(df, lambda writer: writer.parquet(draft.path))
        if row_count and not target.exists():
            draft.publish()
    return row_count
