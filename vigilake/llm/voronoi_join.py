"""Exact Jaccard similarity self-join of shingle sets using Voronoi partitioning.

A region too large for one task is recursively partitioned around pivots, replicating the sets
near a boundary (Jacox and Samet, 2008; Silva and Reed, 2012). A region that pivots can't split,
such as a dense cluster of near-duplicates, is joined in block pairs of bounded size.

Members are rows of ``region``, ``earlier``, ``digest``, ``copies`` and ``shingles``. Two sets can
share several regions. Each member lists its set's preceding regions in ``earlier``, so a link is
counted only in the first shared region.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    materialize_for_join,
    materialize,
    union_by_name,
    top_per_key,
)
from vigilake.llm.batches import Ragged, sizes_to_offsets
from vigilake.llm.shingle_sets import (
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    label_connected_components,
    jaccard_link_matrix,
    intersection_sizes,
    region_link_matrix,
    assign_voronoi_regions,
)

SETS_PER_BLOCK = 1000

# Each set uses one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 500
_SET_COLUMNS = ["digest", "copies", "shingles"]


def assign_regions(
    sets: DataFrame, regions: Column, earlier_regions: Column
) -> DataFrame:
    """Explode each set into one row per region. All sets must list regions in the same order."""
    with_regions = sets.select(
        *_SET_COLUMNS, regions.alias("regions"), earlier_regions.alias("earlier")
    )
    members = with_regions.select("*", F.posexplode("regions").alias("place", "region"))
    preceding_regions = F.concat("earlier", F.slice("regions", 1, "place")).alias(
        "earlier"
    )
    return members.select("region", preceding_regions, *_SET_COLUMNS)


def _block_count(condition: Column, sets_per_block: int) -> Column:
    slots = F.sum(F.when(condition, 1 + F.size("shingles") / _SHINGLES_PER_SLOT))
    return F.least(F.ceil(slots / sets_per_block), F.count_if(condition))


def _assign_cells(
    large_region_members: DataFrame, threshold_pct: int, level: int
) -> DataFrame:
    """Add each member's Voronoi ``cells``, and the first pivot as ``centre`` if linked to it."""

    def assign_block_cells(block: pa.Table) -> pa.Table:
        pivots = block.filter(block["pivot"].is_valid()).sort_by("pivot")
        members = block.filter(block["pivot"].is_null()).drop_columns(
            ["pivot", "block"]
        )
        sets = Ragged.of(members["shingles"])
        pivot_sets = Ragged.of(pivots["shingles"])
        cell_mask = assign_voronoi_regions(sets, pivot_sets, threshold_pct)
        cells = Ragged(
            np.nonzero(cell_mask)[1], sizes_to_offsets(cell_mask.sum(axis=1))
        )
        is_linked = jaccard_link_matrix(sets, pivot_sets.take([0]), threshold_pct)[:, 0]
        centre = pc.if_else(is_linked, pivots["digest"][0], None)
        return members.append_column("cells", cells.to_arrow()).append_column(
            "centre", centre
        )

    digest_hash = F.xxhash64("digest", F.lit(level))
    pivots = top_per_key(
        large_region_members, ["region"], [digest_hash], NUM_PIVOTS, "pivot"
    )
    blocks = union_by_name(
        [
            large_region_members.withColumn("block", F.pmod(digest_hash, "blocks")),
            pivots.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            ),
        ]
    )
    schema = (
        "region long, earlier array<long>, digest binary, copies long, shingles array<long>,"
        " cells array<long>, centre binary"
    )
    return materialize(
        blocks.drop("blocks")
        .groupBy("region", "block")
        .applyInArrow(assign_block_cells, schema)
    )


def _find_splittable_regions(assigned: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells saves enough pairwise comparisons."""
    memberships = assigned.select(
        "region", F.posexplode("cells").alias("place", "cell")
    )
    cell_counts = memberships.groupBy("region", "cell").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("place") == 0).alias("counted_once"),
    )
    cost_ratio = F.sum(F.pow("members", 2)) / F.pow(F.sum("counted_once"), 2)
    region_costs = cell_counts.groupBy("region").agg(cost_ratio.alias("share"))
    return materialize_for_join(
        region_costs.where(F.col("share") <= MAX_SPLIT_COST_RATIO)
    )


def _build_block_pairs(
    members: DataFrame, is_resolved: Column, sets_per_block: int
) -> DataFrame:
    """Hash members into blocks and pair the blocks, skipping pairs where both are resolved."""
    block_counts = members.groupBy("region").agg(
        _block_count(~is_resolved, sets_per_block).alias("open"),
        _block_count(is_resolved, sets_per_block).alias("settled"),
    )
    digest_hash = F.xxhash64("digest")
    n_unresolved = F.col("open")
    block = F.when(
        is_resolved, n_unresolved + F.pmod(digest_hash, "settled")
    ).otherwise(F.pmod(digest_hash, n_unresolved))
    n_partners = F.when(is_resolved, n_unresolved).otherwise(
        n_unresolved + F.col("settled")
    )
    paired = members.join(
        materialize_for_join(block_counts.where(n_unresolved > 0)), "region"
    ).select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return paired.select(
        "region",
        "earlier",
        *_SET_COLUMNS,
        "block",
        low.alias("low"),
        high.alias("high")
    )


def _join_block_pairs(block_pairs: DataFrame, threshold_pct: int) -> DataFrame:
    def join_pair(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("digest")
        left_mask, right_mask = (
            pc.equal(pair["block"], pair[side]).to_numpy() for side in ("low", "high")
        )
        link_matrix = region_link_matrix(
            Ragged.of(pair["shingles"]), left_mask, right_mask, threshold_pct
        )
        roots = label_connected_components(link_matrix)
        has_link = link_matrix.any(axis=1)
        earlier_regions = Ragged.of(pair["earlier"])
        if len(earlier_regions.values) and has_link.any():
            link_matrix &= intersection_sizes(earlier_regions, earlier_regions) == 0
        n_links = link_matrix @ pair["copies"].to_numpy()
        columns = {
            "digest": pair["digest"],
            "root": pair["digest"].take(roots),
            "n_links": n_links,
        }
        return pa.table(columns).filter(has_link)

    schema = "digest binary, root binary, n_links long"
    return block_pairs.groupBy("region", "low", "high").applyInArrow(join_pair, schema)


def find_links_in_regions(
    members: DataFrame,
    threshold_pct: int,
    count_links: bool,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find similarity links within each region, as rows of ``digest``, ``root`` and ``n_links``.

    The digest-to-root edges preserve the connected components without enumerating all pairs.
    With ``count_links``, a digest's ``n_links`` sum to the total ``copies`` of its linked sets.
    Otherwise ``n_links`` is not meaningful, and sets linked to a cluster's centre are not compared
    with each other, so a cluster of near-duplicates is processed in linear time.
    """
    block_pairs, centre_edges = [], []
    while True:
        n_blocks = _block_count(F.lit(True), sets_per_block).alias("blocks")
        region_sizes = (
            members.groupBy("region").agg(n_blocks).where(F.col("blocks") > 1)
        )
        large_regions = materialize_for_join(region_sizes)
        small_region_members = members.join(large_regions, "region", "left_anti")
        block_pairs.append(
            small_region_members.withColumns(
                dict.fromkeys(["block", "low", "high"], F.lit(0))
            )
        )
        if large_regions.isEmpty():
            break
        assigned = _assign_cells(
            members.join(large_regions, "region"), threshold_pct, level=len(block_pairs)
        )
        splittable_regions = _find_splittable_regions(assigned)
        unsplittable_members = assigned.join(splittable_regions, "region", "left_anti")
        is_resolved = F.col("centre").isNotNull() & F.lit(not count_links)
        block_pairs.append(
            _build_block_pairs(unsplittable_members, is_resolved, sets_per_block)
        )
        centre_edges.append(
            unsplittable_members.where(is_resolved).select(
                "digest", F.col("centre").alias("root")
            )
        )
        if splittable_regions.isEmpty():
            break
        subregions = F.transform("cells", lambda cell: F.xxhash64("region", cell))
        splittable_members = assigned.join(splittable_regions, "region", "left_semi")
        members = assign_regions(splittable_members, subregions, F.col("earlier"))
    return materialize(
        union_by_name(
            [
                _join_block_pairs(union_by_name(block_pairs), threshold_pct),
                *centre_edges,
            ]
        )
    )
