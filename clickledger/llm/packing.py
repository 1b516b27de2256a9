"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space) in the open sequences,
by descending size. In that order, each gap is pushed onto a stack and each piece pops the top gap,
which is the smallest free gap it fits in. The stack is never materialized: a row's rank determines
its stack level, and within a level each piece follows its assigned gap. Pieces competing for the
same gap therefore get successive gaps, by rank. The gap sizes are then updated and the step repeats.

Only size histograms of the pieces and gaps are collected to the driver: at most two counts per
token of sequence capacity. New sequences are opened only when those counts prove they are needed.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from clickledger.llm.tokenizing import TOKEN_ID_DTYPE
from clickledger.operators.ordering import with_global_index
from clickledger.operators.steps import FIELD_BYTES, sized
from clickledger.session import materialize

# Row kinds in a packing step. Gaps sort before pieces of the same size.
GAP, WAITING, PLACED = 0, 1, 2

ROW_BYTES = 7 * FIELD_BYTES


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row's `ids` into pieces of `capacity` tokens. The last piece may be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Rows with no token ids are dropped.
    """
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    last_index = expr(f"(length(ids) - 1) div {piece_bytes}").cast("int")
    return (
        tokenized.filter(length("ids") > 0)
        .select("doc_id", "ids", explode(sequence(lit(0), last_index)).alias("piece"))
        .withColumn(
            "ids", substring("ids", col("piece") * piece_bytes + 1, piece_bytes)
        )
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
            "ids",
        )
    )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return suffix sums: for each size, the total over that size and all larger sizes."""
    return counts[::-1].cumsum()[::-1]


def min_sequences_needed(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given piece and gap size histograms.

    For every size, the pieces at least that long must fit by both token count and piece count.
    """
    capacity = len(pieces) - 1
    sizes = np.flatnonzero(pieces)
    excess_tokens = _reverse_cumsum((pieces - gaps) * np.arange(capacity + 1))[sizes]
    cumulative_gaps = _reverse_cumsum(gaps)
    excess_pieces = _reverse_cumsum(pieces)[sizes] - [
        cumulative_gaps[size::size].sum() for size in sizes
    ]
    bounds = np.maximum(
        -(-excess_tokens // capacity), -(-excess_pieces // (capacity // sizes))
    )
    return int(bounds.max(initial=0))


def slots_per_gap(pieces: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return the number of pieces that can be assigned to a gap of each size in one step.

    The limit is one unless pieces outnumber gaps. In that case a gap can receive as many as are
    guaranteed to fit, which reduces the number of steps when pieces are short.
    """
    shortest, longest = np.flatnonzero(pieces)[[0, -1]]
    sizes = np.arange(len(gaps))
    guaranteed_slots = np.maximum(sizes // longest, sizes >= shortest)
    slot_limit = bisect_left(
        sizes,
        pieces.sum(),
        key=lambda limit: np.minimum(guaranteed_slots, limit) @ gaps,
    )
    return np.minimum(guaranteed_slots, slot_limit)


def _count_pieces_and_gaps(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return size histograms of the pending pieces and the gaps."""
    counts = np.zeros((2, capacity + 1), np.int64)
    unplaced = state.filter(col("kind") != PLACED).groupBy("kind", "size").count()
    for kind, size, count in sized(unplaced, counts.size * ROW_BYTES).collect():
        counts[kind, size] = count
    return counts[WAITING], counts[GAP]


def _sweep_runs(pieces: np.ndarray, gaps: np.ndarray) -> pa.Table:
    """Return the first rank and starting stack depth of each (`kind`, `size`) run in the sweep."""
    slots = np.column_stack([slots_per_gap(pieces, gaps), np.ones_like(pieces)])[
        ::-1
    ].ravel()
    run_lengths = np.column_stack([gaps, pieces])[::-1].ravel() * slots
    kinds = np.tile([GAP, WAITING], len(pieces))
    depth_delta = np.where(kinds == GAP, run_lengths, -run_lengths)
    columns = {
        "kind": kinds.astype(np.int32),
        "size": np.repeat(np.arange(len(pieces))[::-1], 2),
        "slots": slots,
        "first_rank": run_lengths.cumsum() - run_lengths,
        "depth": depth_delta.cumsum() - depth_delta,
    }
    return pa.table(columns).filter(run_lengths > 0)


def _match(
    state: DataFrame, pieces: np.ndarray, gaps: np.ndarray, step_bytes: int
) -> DataFrame:
    """Match pieces to gaps, adding the gap's `sequence_id` and `room` to gaps and matched pieces."""
    sweep_runs = broadcast(
        state.sparkSession.createDataFrame(_sweep_runs(pieces, gaps))
    )
    slots = state.join(sweep_runs, ["kind", "size"]).select(
        "kind", "size", "doc_id", "id", explode(sequence(lit(1), "slots")).alias("slot")
    )
    ranked = with_global_index(
        slots, [desc("size"), "kind", "doc_id", "id", "slot"], "rank", step_bytes
    )
    is_gap = col("kind") == GAP
    run_offset = col("rank") - col("first_rank")
    level = col("depth") + when(is_gap, run_offset + 1).otherwise(-run_offset)
    gap = when(
        is_gap, struct(col("id").alias("sequence_id"), col("size").alias("room"))
    )
    # Each stack level holds at most one gap and one piece of each size.
    previous_gap = lag(gap).over(Window.partitionBy(level).orderBy("rank"))
    return (
        ranked.join(sweep_runs, ["kind", "size"])
        .withColumn("gap", coalesce(gap, previous_gap))
        .filter("slot = 1")
        .select("kind", "size", "doc_id", "id", "rank", "gap.*")
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Place the matched pieces in their gaps and subtract their lengths from the gap sizes."""
    is_gap = col("kind") == GAP
    has_gap = col("sequence_id").isNotNull()
    # Each unmatched piece gets its own window partition. A gap sorts after its assigned pieces.
    window = Window.partitionBy(coalesce("sequence_id", -1 - col("id"))).orderBy(
        desc("rank")
    )
    remaining = col("room") - F.sum(when(is_gap, 0).otherwise(col("size"))).over(window)
    return matched.withColumn("left", remaining).select(
        when(has_gap & ~is_gap, PLACED).otherwise(col("kind")).alias("kind"),
        when(is_gap, col("left")).otherwise(col("size")).alias("size"),
        "doc_id",
        "id",
        "sequence_id",
        (capacity - col("left") - col("size")).alias("offset"),
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and an `offset` in that sequence to rows with `doc_id` and `length`.

    Sequences are numbered from 0 and filled contiguously. Every row is placed, including those with
    null or duplicate ids; ties are broken by `doc_id`. Empty input returns an empty DataFrame. A
    length outside [1, `capacity`] raises an error; `split_into_pieces` never produces one.
    """
    spark = pieces.sparkSession
    size = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).otherwise(raise_error(lit(f"a piece must hold 1 to {capacity} tokens")))
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            size.alias("size"),
            "doc_id",
            monotonically_increasing_id().alias("id"),
        )
    )
    state = keyed_pieces.select(lit(WAITING).alias("kind"), "size", "doc_id", "id")
    placements = spark.range(0).select(
        "id", col("id").alias("sequence_id"), lit(0).alias("offset")
    )
    n_sequences = 0
    while True:
        pending, gaps = _count_pieces_and_gaps(state, capacity)
        if not pending.any():
            break
        n_new = min_sequences_needed(pending, gaps)
        new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
            lit(GAP).alias("kind"), lit(capacity).alias("size"), "id"
        )
        n_sequences += n_new
        gaps[capacity] += n_new
        step_input = state.unionByName(new_gaps, allowMissingColumns=True)
        step_bytes = int(pending.sum() + gaps.sum()) * ROW_BYTES
        matched = sized(_match(step_input, pending, gaps, step_bytes), step_bytes)
        state = materialize(sized(_fill_gaps(matched, capacity), step_bytes))
        placements = placements.union(
            state.filter(col("kind") == PLACED).select(*placements.columns)
        )
    return keyed_pieces.join(placements, "id").select(
        "row.*", "sequence_id", col("offset").cast("long")
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate placed pieces into each sequence's `ids`, keeping `pieces` for attention masks."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), boundaries.alias("pieces"))
    )
