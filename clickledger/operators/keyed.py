"""Per-key selection and joins that stay parallel under key skew."""

from collections.abc import Iterable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, struct, to_json, xxhash64

# Row limit for explicit broadcasts: tens of megabytes at a few numeric columns per row.
BROADCAST_ROWS = 1_000_000


def top_n_per_key(
    rows: DataFrame,
    key: Iterable[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows per key, ranked from 1 in `rank_col`. Null keys compare equal.

    Spark also applies the limit before the shuffle, so each task emits at most `count` rows per
    key, regardless of how many it read.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def first_per_key(
    rows: DataFrame, key: Iterable[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_n_per_key(rows, key, order_by, 1, "position_in_key").drop(
        "position_in_key"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Iterable[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup with few rows per join key.

    No broadcast is forced: Spark chooses one only if the lookup is below its size threshold.
    Otherwise, adaptive query execution (AQE) splits the skewed partitions of the shuffle join. It
    can do that only if neither side reuses an aggregation's partitioning, hence the rebalance.
    """
    key_aliases = {name: f"lookup_{name}" for name in key}
    equals = equal_null if nulls_match else eq
    condition = [equals(col(name), col(alias)) for name, alias in key_aliases.items()]
    rebalanced_lookup = lookup.withColumnsRenamed(key_aliases).hint("rebalance")
    return rows.join(rebalanced_lookup, condition, how).drop(*key_aliases.values())


def broadcast_if_small(lookup: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup if its row `count` is at most `BROADCAST_ROWS`."""
    return broadcast(lookup) if count <= BROADCAST_ROWS else lookup


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Return `existing` with `updates` upserted, using null-safe key matching."""
    unchanged = join_lookup(
        existing, updates.select(*key), key, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(updates.select(*existing.columns))


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum built from the row count and the sum of row hashes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return "{}_{}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())
