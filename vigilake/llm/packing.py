"""Best-fit bin packing of token pieces into training sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space in each sequence),
largest first, and pairs them by bracket matching, with gaps as opening brackets and pieces as
closing brackets. This assigns each piece the smallest gap that fits and that no preceding piece
has taken. The gaps are then updated, and the step repeats until every piece is assigned.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import materialize, union_by_name

_OPENS, _CLOSES = 1, -1


def _count_by_size(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces and gaps by size. There are at most ``capacity`` distinct sizes."""
    sizes = pending.select(F.lit(0).alias("kind"), "size").union(
        gaps.select(F.lit(1), "size")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the counts by size.

    Pieces of at least a given size only fit gaps of at least that size. The bound covers the
    shortfall in those gaps, measured both in tokens and in whole multiples of that size.
    """
    sizes = np.arange(len(piece_counts))
    capacity = sizes[-1]
    surplus = piece_counts - gap_counts
    token_bound = -(-np.cumsum((surplus * sizes)[::-1]).max() // capacity)
    slot_bounds = (
        -(-(surplus @ (sizes // size)) // (capacity // size))
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, token_bound, *slot_bounds))


def _split_gaps_into_slots(gaps: DataFrame, max_length: int) -> DataFrame:
    """Split gaps that fit the longest piece several times, so they can be filled in one step."""
    n_splits = F.greatest(F.floor(F.col("size") / max_length) - 1, F.lit(0)).cast("int")
    sizes = F.array_append(
        F.array_repeat(F.lit(max_length), n_splits),
        F.col("size") - n_splits * max_length,
    )
    return gaps.select("sequence_id", F.explode(sizes).alias("size"))


def _with_nesting_depth(entries: DataFrame) -> DataFrame:
    """Range-sort the entries and add each one's ``rank`` and bracket nesting ``depth``.

    Range partitions exchange only the run lengths of entries with equal size and bracket: two
    runs per size, plus one for each partition boundary.
    """
    ordered = entries.orderBy(
        F.desc("size"), F.desc("bracket"), "sequence_id", "tie_break"
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    ranked = materialize(ordered.withColumns(position_cols))
    run_keys = ["range", "size", "bracket"]
    runs = ranked.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.sum("bracket").alias("change")
    )
    depth_before_run = F.sum("change").over(Window.orderBy("first")) - F.col("change")
    runs = runs.select(*run_keys, "first", depth_before_run.alias("before"))
    depth_before_entry = F.col("before") + F.col("bracket") * (
        F.col("rank") - F.col("first")
    )
    depth = depth_before_entry + (F.col("bracket") == _OPENS).cast("int")
    joined = ranked.join(F.broadcast(runs), run_keys)
    return joined.select(*entries.columns, "rank", depth.alias("depth"))


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each matched piece its gap's ``sequence_id`` and subtract its size from the gap.

    Gaps and pieces alternate at each depth, which has at most two entries per size.
    """
    entries = union_by_name(
        [
            pending.withColumn("bracket", F.lit(_CLOSES)),
            slots.withColumn("bracket", F.lit(_OPENS)),
        ]
    )
    depth_window = Window.partitionBy("depth").orderBy("rank")
    is_gap = F.col("bracket") == _OPENS
    updates = {
        "sequence_id": F.coalesce(
            "sequence_id", F.lag("sequence_id").over(depth_window)
        ),
        "size": F.col("size")
        - F.when(is_gap, F.lead("size", default=0).over(depth_window)).otherwise(0),
    }
    return materialize(
        _with_nesting_depth(entries).withColumns(updates).select(*entries.columns)
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and contiguous ``offset`` to rows with a ``length`` of 1 to capacity.

    Sequences are numbered from 0 and created only when the existing gaps provably can't hold the
    pending pieces. Ties in length are broken by row hash, so the layout does not depend on
    partitioning; duplicate rows are each packed. Other columns may be null and pass through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows, and
    a null or out-of-range length raises an error. Every column is shuffled in every step, so omit
    the token ids and add them afterwards with ``assemble_sequences``.
    """
    spark = pieces.sparkSession
    size = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("int")
    ).otherwise(F.raise_error(f"every length must be from 1 to {capacity}"))
    unassigned = pieces.drop("sequence_id", "offset")
    rows = unassigned.select(F.struct("*").alias("row"), size.alias("size"))
    pending = materialize(rows.withColumn("tie_break", F.xxhash64("row")))
    gaps = spark.range(0).select(
        F.col("id").alias("sequence_id"), F.lit(capacity).alias("size")
    )
    assigned = [pending.limit(0).withColumn("sequence_id", F.lit(None).cast("long"))]
    n_sequences = 0
    while (counts := _count_by_size(pending, gaps, capacity))[0].any():
        piece_sizes = np.flatnonzero(counts[0]).tolist()
        n_new = min_new_sequences(*counts)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).select(
            "id", F.lit(capacity)
        )
        n_sequences += n_new
        usable_gaps = gaps.where(F.col("size") >= piece_sizes[0]).union(new_sequences)
        entries = _match_pieces_to_slots(
            pending, _split_gaps_into_slots(usable_gaps, piece_sizes[-1])
        )
        piece_entries = entries.where(F.col("bracket") == _CLOSES).drop("bracket")
        assigned.append(piece_entries.where(F.col("sequence_id").isNotNull()))
        pending = piece_entries.where(F.col("sequence_id").isNull()).drop("sequence_id")
        free_slots = entries.where((F.col("bracket") == _OPENS) & (F.col("size") > 0))
        gaps = free_slots.groupBy("sequence_id").agg(
            F.sum("size").cast("int").alias("size")
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "tie_break"
    )
    end_offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return union_by_name(assigned).select(
        "row.*", "sequence_id", (end_offset - F.col("size")).alias("offset")
    )


def assemble_sequences(layout: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join a packed layout to its pieces' ``ids`` and return one training row per sequence.

    Each row has ``sequence_id``, ``ids``, and the ``lengths`` of its pieces for an attention mask.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = layout.select(join_key, "sequence_id", "offset").join(tokens, "key")
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return joined.groupBy("sequence_id").agg(
        F.flatten(ordered_ids).alias("ids"),
        F.transform(ordered_ids, lambda ids: F.size(ids)).alias("lengths"),
    )
