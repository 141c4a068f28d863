"""Task kernels must be independent of batch boundaries and handle batches with no words."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_text
from vigilake.llm.batches import WordCache, rebatch_by_text_size
from vigilake.llm.decontamination import hash_words
from vigilake.llm.language_id import CrossParser
from vigilake.llm.shingle_sets import build_shingle_sets, compute_signatures

TEXTS = [random_text(1, 400), None, "", " \n", "!?", "One", random_text(2, 30), None]
NO_COMMON_SHINGLES = pa.array([], pa.int64())


@pytest.mark.parametrize(
    "kernel",
    [
        lambda texts: hash_words(texts).rows(),
        lambda texts: build_shingle_sets(texts, 3).rows(),
        lambda texts: compute_signatures(
            build_shingle_sets(texts, 5), NO_COMMON_SHINGLES, 80
        ).rows(),
        CrossParser([random_text(3, 50), "one"]).phrases,
    ],
    ids=["words", "shingles", "signatures", "phrases"],
)
def test_single_row_results_match_batch_results(kernel):
    texts = pa.array(TEXTS)
    single_row_results = [
        row.tolist() for i in range(len(texts)) for row in kernel(texts.slice(i, 1))
    ]
    assert single_row_results == [row.tolist() for row in kernel(texts)]


def test_rebatch_preserves_rows_and_respects_size_limit():
    batches = [
        batch["text"].tolist()
        for batch in rebatch_by_text_size([pa.record_batch({"text": TEXTS})], 50)
    ]
    assert sum(batches, []) == TEXTS and len(batches) > 1
    assert all(sum(len(text or "") for text in batch[:-1]) <= 50 for batch in batches)


def test_full_cache_returns_results_without_adding_entries():
    computed_words = []

    def compute_lengths(words: list[str]) -> pa.Array:
        computed_words.extend(words)
        return pa.array(np.array([len(word) for word in words], np.int32))

    cache = WordCache(compute_lengths, max_bytes=40)
    for words in (["a", "bb"], ["bb", "c" * 99, "a"], ["c" * 99, "a"]):
        assert cache(pa.array(words)).tolist() == list(map(len, words))
    assert computed_words == ["a", "bb", "c" * 99, "c" * 99]
