"""Operations on sets of hashed shingles, used by the Jaccard join's tasks.

Two sets are linked if their Jaccard similarity meets the threshold. Thresholds are integer
percentages, so this check uses exact integer arithmetic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigilake.llm.batches import (
    Ragged,
    Words,
    sizes_to_offsets,
    concat_ranges,
    hash_ngrams,
    mix64,
    hash_strings,
)

NUM_PIVOTS = 16
# Split a region only if its subregions need at most this fraction of its comparisons.
MAX_SPLIT_COST_RATIO = 0.5

_SETS_PER_LEAF = 32
_MAX_MATRIX_CELLS = 1 << 22
_ROUNDING_MARGIN = 1e-9


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.replaced(hash_strings(words.distinct))
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width - 1), 0
    )
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(word_hashes.sizes - width + 1, word_hashes.sizes > 0)
    hashes = hash_ngrams(padded, width)[concat_ranges(starts, counts)].view(np.int64)
    shingles = Ragged(hashes, sizes_to_offsets(counts))
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(is_first_occurrence)


def _max_differences(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    return sizes * (100 - threshold_pct) // threshold_pct


def _part_counts(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    return 2 << np.ceil(np.log2(_max_differences(sizes, threshold_pct) + 1)).astype(
        np.int64
    )


def compute_signatures(
    sets: Ragged, common_shingles: pa.Array, threshold_pct: int
) -> Ragged:
    """Compute signature hashes for each set such that linked sets share at least one.

    Shingles are hash-partitioned into more parts than linked sets can have differences, so at
    least one part is identical in both (Arasu et al., 2006). In any content-based ordering, at
    most that many parts precede the first identical one. Parts with more shingles outside
    ``common_shingles`` rank first, which avoids pairing texts that share only boilerplate. The
    larger set of a pair determines the part count, so a set may be partitioned in two ways.
    """
    base_part_counts = _part_counts(sets.sizes, threshold_pct)
    num_copies = (sets.sizes > 0) * (
        1
        + (
            _part_counts(sets.sizes * 100 // threshold_pct, threshold_pct)
            > base_part_counts
        )
    )
    replicated = sets.take(np.repeat(np.arange(len(num_copies)), num_copies))
    part_counts = np.repeat(base_part_counts, num_copies) << concat_ranges(
        np.zeros_like(num_copies), num_copies
    )
    part_offsets = sizes_to_offsets(part_counts)
    part_ids = replicated.values & np.repeat(part_counts - 1, replicated.sizes)
    part_ids += np.repeat(part_offsets[:-1], replicated.sizes)

    hashes = mix64(concat_ranges(part_counts, part_counts).astype(np.uint64)).view(
        np.int64
    )
    np.add.at(hashes, part_ids, replicated.values)
    is_common = pc.is_in(replicated.values, value_set=common_shingles).to_numpy(
        zero_copy_only=False
    )
    scores = (
        np.bincount(part_ids, np.where(is_common, 1, 16), len(hashes))
        .clip(max=255)
        .astype(int)
    )
    sort_keys = np.repeat(np.arange(len(part_counts)), part_counts) * 256 - scores
    sorted_indices = np.sort((sort_keys << 32) + np.arange(len(hashes))) & 0xFFFFFFFF
    prefix_lengths = _max_differences(replicated.sizes, threshold_pct) + 1
    signatures = hashes[
        sorted_indices[concat_ranges(part_offsets[:-1], prefix_lengths)]
    ]
    return Ragged(
        signatures, sizes_to_offsets(prefix_lengths)[sizes_to_offsets(num_copies)]
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets, in bounded memory."""
    shared = np.intersect1d(
        pc.unique(left.values), pc.unique(right.values), assume_unique=True
    )
    sides = [
        (
            len(s.sizes),
            s.owners,
            pc.index_in(s.values, pa.array(shared)).fill_null(-1).to_numpy(),
        )
        for s in (left, right)
    ]
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    block_size = max(1, _MAX_MATRIX_CELLS // max(1, *counts.shape))
    for start in range(0, len(shared), block_size):
        matrices = []
        for num_rows, rows, columns in sides:
            in_block = (columns >= start) & (columns < start + block_size)
            matrices.append(
                np.zeros((num_rows, min(block_size, len(shared) - start)), np.float32)
            )
            matrices[-1][rows[in_block], columns[in_block] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def jaccard_link_matrix(left: Ragged, right: Ragged, threshold_pct: int) -> np.ndarray:
    """Return a boolean matrix of the pairs with Jaccard similarity of at least ``threshold_pct``."""
    return (100 + threshold_pct) * intersection_sizes(left, right) >= threshold_pct * (
        left.sizes[:, None] + right.sizes
    )


def assign_voronoi_regions(
    sets: Ragged, pivots: Ragged, threshold_pct: int
) -> np.ndarray:
    """Return a set-by-region membership matrix in which every linked pair shares a region.

    Each set is assigned to its nearest pivot's region. By the triangle inequality, it can link to
    a set in another region only if that pivot is at most twice the distance threshold further
    away. Sets within this bound are replicated, but only into regions with a lower index.
    """
    overlaps = intersection_sizes(sets, pivots)
    distances = 1 - overlaps / (sets.sizes[:, None] + pivots.sizes - overlaps)
    max_distances = (
        distances.min(axis=1, keepdims=True)
        + 2 * (1 - threshold_pct / 100)
        + _ROUNDING_MARGIN
    )
    at_or_before_nearest = np.arange(len(pivots.sizes)) <= distances.argmin(
        axis=1, keepdims=True
    )
    return (distances <= max_distances) & at_or_before_nearest


def region_link_matrix(
    sets: Ragged, left_mask: np.ndarray, right_mask: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Join the sets in ``left_mask`` to those in ``right_mask`` as a symmetric adjacency matrix.

    The sets are recursively partitioned into Voronoi regions as long as that saves comparisons.
    """
    adjacency = np.zeros((len(left_mask), len(left_mask)), bool)
    pending = [np.arange(len(left_mask))]
    while pending:
        members = pending.pop()
        if len(members) > _SETS_PER_LEAF:
            membership = assign_voronoi_regions(
                sets.take(members), sets.take(members[:NUM_PIVOTS]), threshold_pct
            )
            if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
                members
            ) ** 2:
                pending += [
                    members[region] for region in membership.T if region.sum() > 1
                ]
                continue
        rows = members[left_mask[members]]
        columns = members[right_mask[members]]
        adjacency[np.ix_(rows, columns)] = jaccard_link_matrix(
            sets.take(rows), sets.take(columns), threshold_pct
        )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
