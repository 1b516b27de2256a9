"""Materialize the steps of an iterative job so that each step's cost scales with its row count.

Spark has no size statistics for a checkpoint. It would read even a tiny one with one task per
shuffle partition, and shuffle both sides of every join with it. Each step's size is therefore
measured as it is written. The application retains metadata for every task and a copy of every
broadcast, so unnecessary ones cost memory as well as time.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from clickledger.session import materialize, session_settings

FIELD_BYTES = 8
TASK_BYTES = 8 * 2**20
BROADCAST_BYTES = 4 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's fields.
ENTRY_BYTES = 48

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize rows and have Spark clean up the upstream shuffle files immediately."""
    with session_settings(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        # A DataFrame captures this setting at creation, so create a new one here.
        return materialize(rows.select("*"))


def sized(rows: DataFrame, size: float) -> DataFrame:
    """Coalesce the final stage based on `size` in bytes, targeting at least one task per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(math.ceil(size / TASK_BYTES), parallelism))


def _fits_broadcast(count: int, size: int) -> bool:
    return size + count * ENTRY_BYTES <= BROADCAST_BYTES


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        return _fits_broadcast(self.count, self.size)

    def as_lookup(self) -> DataFrame:
        """Return the rows as the lookup side of a join, with a broadcast hint if they are small.

        Larger lookups use a shuffle join, where adaptive execution can split skewed partitions.
        """
        return broadcast(self.rows) if self.is_small else self.rows

    def sized(self, derived: DataFrame) -> DataFrame:
        """Coalesce `derived` using this frame's size, which it must not exceed."""
        return sized(derived, self.size)

    def lookup(self, derived: DataFrame) -> DataFrame:
        """Prepare a numeric lookup of at most `count` rows, materializing it if it may be large."""
        if _fits_broadcast(self.count, self.count * FIELD_BYTES * len(derived.columns)):
            return broadcast(self.sized(derived))
        return compact_lookup(self.sized(derived))


def store(rows: DataFrame) -> SizedFrame:
    """Materialize a flat DataFrame and record its row count and estimated size."""
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (
        coalesce(octet_length(name), lit(0)) for name in variable_width_cols
    )
    row_bytes = sum(byte_lengths, lit(FIELD_BYTES * len(rows.columns)).cast("long"))
    observation = Observation()
    materialized = materialize_with_shuffle_cleanup(
        rows.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    metrics = observation.get
    size = metrics["bytes"] or 0
    return SizedFrame(sized(materialized, size), metrics["rows"], size)


def compact(rows: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame and coalesce it based on its size and the available cores."""
    return store(rows).rows


def compact_lookup(rows: DataFrame) -> DataFrame:
    """Compact the lookup side of a join, adding a broadcast hint if its measured size is small."""
    return store(rows).as_lookup()
