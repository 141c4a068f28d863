"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import heapq
import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vigilake.llm.batches import (
    Batches,
    WordCache,
    Words,
    sizes_to_offsets,
    to_string_list,
    rebatch_by_text_size,
)
from vigilake.llm.common import select_id_and_text, broadcast_worker_factory
from vigilake.llm.tokenizing import (
    MAX_SLICE_BYTES,
    encodes_word_by_word,
    load_tokenizer,
    read_tokenizer,
)

_CHUNK_CACHE_SIZE = 1 << 18
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def merged_length(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols remaining after applying all possible BPE merges.

    The symbols form a linked list, and a heap orders adjacent pairs by rank and position. Stale
    entries, whose pair changed after they were pushed, are skipped when popped.
    """
    num_symbols = len(symbols)
    # The empty string is a sentinel for both ends of the list, since index -1 also points to it.
    symbols = [*symbols, ""]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 2))
    pairs = enumerate(zip(symbols, symbols[1:]))
    heap = [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_pos[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        num_merges += 1
        for pos in (prev_pos[left], left):
            if pos >= 0 and (pair := (symbols[pos], symbols[next_pos[pos]])) in ranks:
                heapq.heappush(heap, (ranks[pair], pos))
    return num_symbols - num_merges


class _TokenCounter:
    """Counts BPE tokens in the chunks from the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._suffix = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            s for s in model["vocab"] if len(s.removesuffix(self._suffix)) == 1
        }
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._count_chunk = lru_cache(_CHUNK_CACHE_SIZE)(self._merge_chunk)
        self._memo = (
            WordCache(self._count_each) if encodes_word_by_word(tokenizer) else None
        )

    def _merge_chunk(self, chunk: str) -> int:
        symbols = [*chunk[:-1], chunk[-1] + self._suffix]
        return merged_length(
            [symbol for symbol in symbols if symbol in self._alphabet], self._ranks
        )

    def _count(self, text: str) -> int:
        segments = self._added.split(text)
        count = len(segments) - 1
        for segment in filter(None, segments):
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for chunk, _ in self._splitter.pre_tokenize_str(normalized):
                count += self._count_chunk(chunk)
        return count

    def _count_each(self, texts: list[str]) -> pa.Array:
        return pa.array(np.fromiter(map(self._count, texts), np.int32, len(texts)))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self._memo is None:
            return self._count_each(to_string_list(texts)).to_numpy().astype(np.int64)
        words = Words.of(texts)
        counts = words.replaced(self._memo(words.distinct).to_numpy())
        return np.diff(sizes_to_offsets(counts.values)[counts.offsets])


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model.get("type") != "BPE" or not spec.get("pre_tokenizer"):
        raise ValueError(
            "token counts need a BPE tokenizer that splits texts before merging"
        )
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t.get(name) for t in added_tokens)
    ]
    if spec.get("normalizer") and any(
        token.get("normalized") for token in added_tokens
    ):
        unsupported.append("normalized added tokens")
    if unsupported:
        raise ValueError(f"token counts do not support: {', '.join(unsupported)}")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token
    inside a text counts as one token. Null and empty texts have zero bytes and tokens. A word of
    n symbols takes O(n log n) time, so very long words are safe. Duplicate rows and null ids pass
    through, and other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    get_counter = broadcast_worker_factory(
        docs.sparkSession, _TokenCounter, tokenizer_json
    )

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, MAX_SLICE_BYTES):
            texts = batch["text"].fill_null("")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": get_counter()(texts),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
