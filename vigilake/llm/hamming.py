"""Multi-index search for binary codes within a Hamming radius (Norouzi et al., 2012).

Codes are rows of unsigned 64-bit words, split into blocks that are indexed separately. By the
pigeonhole principle, two codes within the radius are within a smaller per-block radius in at
least one block, so probing every block to that radius produces no false negatives.
"""

import numpy as np

from vigilake.llm.batches import Ragged, sizes_to_offsets


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between codes."""
    word_indices = range(left.shape[-1])
    return sum(
        np.bitwise_count(left[..., w] ^ right[..., w]).astype(np.int32)
        for w in word_indices
    )


def _flips(block_type: type, n_blocks: int, radius: int) -> list[np.ndarray]:
    """Return each block's XOR probe masks. Codes missed by all probes lie outside the radius."""
    masks = np.arange(np.iinfo(block_type).max + 1).astype(block_type)
    base_limit, remainder = divmod(radius + 1, n_blocks)
    popcounts = np.bitwise_count(masks)
    return [
        masks[popcounts < base_limit + (block < remainder)] for block in range(n_blocks)
    ]


def _build_inverted_index(keys: np.ndarray) -> Ragged:
    """Map every possible key to the indices of the matrix rows that contain it."""
    sizes = np.bincount(keys.ravel(), minlength=np.iinfo(keys.dtype).max + 1)
    rows = np.argsort(keys.ravel(), kind="stable") // keys.shape[1]
    return Ragged(rows.astype(np.int32), sizes_to_offsets(sizes))


class MultiProbeIndex:
    """Indexes a large set of codes once per block; queries probe neighboring keys."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # Lookups perform best when a block's key space is about as large as the number of codes.
        self._block_type = np.uint16 if len(codes) >= 1 << 15 else np.uint8
        self._tables = [
            _build_inverted_index(keys[:, None])
            for keys in codes.view(self._block_type).T
        ]
        self._flips: dict[int, list[np.ndarray]] = {}

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within ``radius`` of ``query``."""
        if radius not in self._flips:
            self._flips[radius] = _flips(self._block_type, len(self._tables), radius)
        is_candidate = np.zeros(len(self._codes), bool)
        keys = query.view(self._block_type)
        for table, key, masks in zip(self._tables, keys, self._flips[radius]):
            is_candidate[table.take(key ^ masks).values] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), query) <= radius
        ]


class ExpandedKeyIndex:
    """Indexes a small set of 64-bit codes under all neighboring keys; queries use exact lookups."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        blocks = zip(self._blocks(codes), _flips(np.uint16, 4, radius))
        self._tables = [
            _build_inverted_index(keys[:, None] ^ masks) for keys, masks in blocks
        ]
        self._is_used = [table.sizes > 0 for table in self._tables]

    @staticmethod
    def _blocks(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint16).reshape(-1, 4).T

    def matches(self, queries: np.ndarray) -> np.ndarray:
        """Return all distinct (query index, code index) pairs within the radius."""
        pairs = []
        for table, is_used, keys in zip(
            self._tables, self._is_used, self._blocks(queries)
        ):
            query_indices = np.flatnonzero(is_used.take(keys))
            candidates = table.take(keys[query_indices])
            query_indices = np.repeat(query_indices, candidates.sizes)
            distances = np.bitwise_count(
                queries[query_indices] ^ self._codes.take(candidates.values)
            )
            hits = np.flatnonzero(distances <= self._radius)
            pairs += zip(query_indices[hits].tolist(), candidates.values[hits].tolist())
        return np.array(sorted(set(pairs)), np.int64).reshape(-1, 2)
