"""Detect documents that contain an exact or near-exact copy of a benchmark item.

A passage's similarity to an item is the weighted fraction of the item's shingles that it contains.
An item's anchors are its rarest shingles, chosen so that a passage with none of them scores below
the threshold (the prefix filter of Chaudhuri et al., 2006). Every shingle of every text is looked
up, and all passages of a text that contains an anchor are scored, so there are no false negatives.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import materialize, union_by_name, iter_batches
from vigilake.llm.batches import (
    Batches,
    Ragged,
    Words,
    sizes_to_offsets,
    hash_ngrams,
    hash_strings,
    to_string_list,
    rebatch_by_text_size,
)
from vigilake.llm.common import (
    document_key,
    select_id_and_text,
    join_documents,
    broadcast_worker_factory,
)

_FEATURE_WORDS = 2
_FILTER_SLOTS = 1 << 22
_DECIMALS = 9


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    span: int  # Passage length in shingles: the item padded by a quarter of its length on each side.
    shingles: np.ndarray  # Distinct and sorted.
    weights: np.ndarray

    def anchors(self, threshold: float) -> np.ndarray:
        """Return all but the lowest-weight shingles whose combined share is below the threshold."""
        order = np.argsort(self.weights, kind="stable")
        cumulative_shares = np.cumsum(self.weights[order]) / self.weights.sum()
        return self.shingles[order[cumulative_shares >= threshold - 10**-_DECIMALS]]

    def similarity(self, shingles: np.ndarray, positions: np.ndarray) -> float:
        """Return the highest passage similarity, given a text's shingles and their positions."""
        shingle_ids, is_in_item = _lookup_sorted(self.shingles, shingles)
        shingle_ids = shingle_ids[is_in_item]
        positions = positions[is_in_item]
        # At least one optimal passage starts at a hit. A hit counts toward passages that start
        # within one span before it, and after the previous hit of the same shingle.
        first_starts = np.searchsorted(positions, positions - self.span, side="right")
        order = np.argsort(shingle_ids, kind="stable")
        is_repeat = np.diff(shingle_ids[order]) == 0
        previous = order[:-1][is_repeat]
        repeats = order[1:][is_repeat]
        first_starts[repeats] = np.maximum(first_starts[repeats], previous + 1)
        weights = self.weights[shingle_ids]
        start = np.argmax(
            np.cumsum(np.bincount(first_starts, weights, len(positions)) - weights)
            + weights
        )
        stop = np.searchsorted(positions, positions[start] + self.span)
        return (
            self.weights[np.unique(shingle_ids[start:stop])].sum() / self.weights.sum()
        )


def _lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in a sorted array, and whether it is present."""
    indices = np.searchsorted(sorted_values, queries)
    return indices, sorted_values.take(indices, mode="clip") == queries


def _normalize_nfkc(words: pa.Array) -> pa.Array:
    """Normalize to NFKC. Arrow's built-in leaves accents decomposed, which would split words."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    normalized = [
        unicodedata.normalize("NFKC", word)
        for word in to_string_list(words.filter(is_non_ascii))
    ]
    return pc.replace_with_mask(words, is_non_ascii, pa.array(normalized, words.type))


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's alphanumeric tokens, ignoring case and Unicode compatibility forms."""
    words = Words.of(texts)
    lowercased = pc.utf8_lower(_normalize_nfkc(words.distinct))
    casefolded = pc.replace_substring(lowercased, "ß", "ss")
    tokens = pc.split_pattern_regex(casefolded, r"[^\pL\pN]+")
    hashes = Ragged(
        hash_strings(tokens.flatten()),
        sizes_to_offsets(tokens.value_lengths().to_numpy()),
    )
    return words.expanded(
        hashes.keep(pc.binary_length(tokens.flatten()).to_numpy() > 0).to_arrow()
    )


class SlidingSimHash:
    """Computes sliding-window SimHash fingerprints from prefix sums of bigram hash bits.

    Several counters are packed into each 64-bit word. Overflow between them cancels out on
    subtraction, as long as the count within one window fits in a counter.
    """

    def __init__(self, word_hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        features = np.insert(hash_ngrams(word_hashes, _FEATURE_WORDS), 0, 0)
        bits = np.unpackbits(features.view(np.uint8)).astype(self._counter, copy=False)
        self._totals = np.cumsum(bits.reshape(-1, 64).view(np.uint64), axis=0)

    def fingerprints(self, window_size: int, stride: int = 1) -> np.ndarray:
        """Return the SimHash of every ``stride``-th window of ``window_size`` bigrams."""
        counts = self._totals[window_size::stride] - self._totals[:-window_size:stride]
        return np.packbits(counts.ravel().view(self._counter) > window_size // 2).view(
            np.uint64
        )


class _BenchmarkScanner:
    """Indexes a batch of benchmark items and searches texts for them."""

    def __init__(self, table: pa.Table, width: int, threshold: float):
        word_counts = Ragged.of(table["words"]).sizes
        spans = word_counts + 2 * (word_counts // 4) - width + 1
        list_columns = (
            Ragged.of(table[name]).rows() for name in ("shingles", "weights")
        )
        self._width = width
        self._items = list(
            map(
                _BenchmarkItem,
                table["item_id"].to_pylist(),
                spans.tolist(),
                *list_columns,
            )
        )
        self._known = np.unique(Ragged.of(table["shingles"]).values)
        self._may_be_known = np.zeros(_FILTER_SLOTS, bool)
        self._may_be_known[self._known & (_FILTER_SLOTS - 1)] = True
        anchors = [item.anchors(threshold) for item in self._items]
        item_indices = np.repeat(np.arange(len(anchors)), list(map(len, anchors)))
        shingle_ids = np.searchsorted(self._known, np.concatenate(anchors))
        counts = np.bincount(shingle_ids, minlength=len(self._known))
        self._anchored = Ragged(
            item_indices[np.argsort(shingle_ids)], sizes_to_offsets(counts)
        )

    def _hits(
        self, word_hashes: Ragged
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, shingle ids, positions) for each text containing indexed shingles."""
        shingles = hash_ngrams(word_hashes.values, self._width).view(np.int64)
        positions = np.flatnonzero(
            self._may_be_known.take(shingles & (_FILTER_SLOTS - 1))
        )
        shingle_ids, is_known = _lookup_sorted(self._known, shingles[positions])
        text_ends = word_hashes.offsets[
            np.searchsorted(word_hashes.offsets, positions, side="right")
        ]
        is_hit = is_known & (positions + self._width <= text_ends)
        offsets = np.searchsorted(positions[is_hit], word_hashes.offsets)
        shingle_ids = Ragged(shingle_ids[is_hit], offsets)
        positions = Ragged(positions[is_hit], offsets)
        for text_index in np.flatnonzero(positions.sizes).tolist():
            yield text_index, shingle_ids.row(text_index), positions.row(text_index)

    def best_matches(self, texts: pa.Array) -> dict[tuple[int, int | None], float]:
        """Return the highest similarity for each candidate (text index, item id) pair."""
        scores = {}
        for text_index, shingle_ids, positions in self._hits(hash_words(texts)):
            shingles = self._known[shingle_ids]
            for item_index in np.unique(
                self._anchored.take(np.unique(shingle_ids)).values
            ).tolist():
                item = self._items[item_index]
                if (best_score := scores.get((text_index, item.item_id), 0.0)) < 1:
                    scores[text_index, item.item_id] = max(
                        best_score, item.similarity(shingles, positions)
                    )
        return scores


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's ``words``, its ``shingles``, and their IDF ``weights``."""

    def hash_items(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            word_hashes = hash_words(batch["text"])
            shingles = [
                np.unique(hash_ngrams(row, width)).view(np.int64)
                for row in word_hashes.rows()
            ]
            signed_hashes = Ragged(
                word_hashes.values.view(np.int64), word_hashes.offsets
            ).to_arrow()
            items = batch.drop_columns("text").append_column("words", signed_hashes)
            yield items.append_column("shingles", pa.array(shingles))

    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    keyed_items = distinct_items.withColumn("item", F.md5(F.to_json(F.struct("*"))))
    schema = "item_id long, item string, words array<long>, shingles array<long>"
    items = materialize(keyed_items.mapInArrow(hash_items, schema))
    postings = items.select("item", F.explode("shingles").alias("shingle"))
    weights = postings.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    pairs = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    weighted = postings.join(weights, "shingle").groupBy("item")
    weighted = weighted.agg(
        pairs["shingle"].alias("shingles"), pairs["weight"].alias("weights")
    )
    return materialize(items.drop("shingles").join(weighted, "item"))


def with_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each long line of an item as a separate item with the same id, to detect partial leaks."""
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    is_long = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words
    return benchmark.select("item_id", "text").union(lines.where(is_long))


class Decontaminator(NamedTuple):
    """Detects contamination by benchmark items, given as rows of ``item_id`` and ``text``.

    A passage matches if it contains at least ``threshold`` of the weight of an item's ``width``-word
    shingles; shingles common to many items are down-weighted. Case and punctuation are ignored. A
    passage is any window of up to 1.5 times the item's word count, and every match is found.
    At most ``words_per_pass`` benchmark words are broadcast at a time, so a larger benchmark
    takes multiple passes over the documents. Matching does not shuffle document text.

    Items and documents that are null or shorter than one shingle never match. Duplicate items
    count once, null ids pass through, and empty input produces no matches.
    """

    width: int = 5
    threshold: float = 0.8
    words_per_pass: int = 1 << 19

    def _scan(self, keyed_docs: DataFrame, items: DataFrame, schema: str) -> DataFrame:
        threshold = self.threshold
        get_scanner = broadcast_worker_factory(
            keyed_docs.sparkSession,
            _BenchmarkScanner,
            items.toArrow(),
            self.width,
            threshold,
        )

        def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                scores = get_scanner().best_matches(batch["text"])
                matches = [
                    (*pair, score)
                    for pair, score in scores.items()
                    if round(score, _DECIMALS) >= threshold
                ]
                if matches:
                    text_indices, item_ids, similarities = zip(*matches)
                    yield pa.record_batch(
                        {
                            "document": batch["document"].take(pa.array(text_indices)),
                            "item_id": pa.array(item_ids, pa.int64()),
                            "similarity": pa.array(similarities),
                        }
                    )

        return materialize(keyed_docs.mapInArrow(scan_batches, schema))

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        if self.width < 3:
            raise ValueError("shingles must have at least 3 words")
        keyed_docs = select_id_and_text(docs).select(
            document_key().alias("document"), "text"
        )
        match_cols = {
            "item_id": F.lit(None).cast("long"),
            "similarity": F.lit(None).cast("double"),
        }
        empty_df = keyed_docs.select("document").withColumns(match_cols).limit(0)
        items = _build_weighted_items(benchmark, self.width)
        max_item_words = items.agg(F.max(F.size("words"))).first()[0] or 1
        item_batches = iter_batches(
            items, "item", max(1, self.words_per_pass // max_item_words)
        )
        return union_by_name(
            [
                empty_df,
                *(
                    self._scan(keyed_docs, batch, empty_df.schema.toDDL())
                    for batch in item_batches
                ),
            ]
        )

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per matching ``doc_id`` and ``item_id``, with the highest ``similarity``."""
        matches = self._matches(docs, benchmark).groupBy("document.doc_id", "item_id")
        return matches.agg(F.max("similarity").alias("similarity"))

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows whose own text matches a benchmark item, preserving all columns."""
        contaminated = self._matches(docs, benchmark).select("document").distinct()
        return join_documents(docs, contaminated, "left_anti").select("row.*")
