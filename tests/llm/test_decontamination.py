import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counter, read_input_rows
from vigilake.llm import queries
from vigilake.llm.batches import hash_ngrams
from vigilake.llm.decontamination import Decontaminator, SlidingSimHash
from vigilake.llm.hamming import ExpandedKeyIndex


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


@pytest.mark.parametrize("size", [1, 12, 255, 320])
def test_sliding_simhash_matches_per_window_computation(size):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 1_000, np.uint64)
    bits = np.unpackbits(hash_ngrams(word_hashes, 2).view(np.uint8)).reshape(-1, 64)
    windows = [
        bits[start : start + size] for start in range(0, len(bits) - size + 1, 2)
    ]
    expected = np.packbits([window.mean(axis=0) > 0.5 for window in windows]).view(
        np.uint64
    )
    assert np.array_equal(
        SlidingSimHash(word_hashes, size).fingerprints(size, 2), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 9, 11])
def test_index_finds_all_fingerprints_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((3_000, 64)) < rng.random((3_000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 3_000) ^ noise
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        ExpandedKeyIndex(fingerprints, radius).matches(probes), expected
    )


def test_finds_items_of_any_length_and_offset_across_multiple_passes(spark):
    items = [
        (size, random_text(size, size)) for size in (5, 6, 9, 14, 31, 58, 130, 400)
    ]
    rows = [
        (
            1_000 * size + offset,
            f"{random_text(offset + 1_000, offset)} {text} {random_text(2_000, offset % 3)}",
        )
        for size, text in items
        for offset in range(4)
    ]
    rows.append(
        (
            58_999,
            f"{random_text(3_000, 16_350)} {items[5][1]} {random_text(3_001, 30_000)}",
        )
    )
    decontaminator = Decontaminator(words_per_pass=1_600)
    matches_df = decontaminator.find(
        documents(spark, rows[::-1]), make_benchmark_df(spark, items)
    )
    assert row_counter(matches_df) == Counter(
        (doc_id, doc_id // 1_000, 1.0) for doc_id, _ in rows
    )


def test_drops_reformatted_and_edited_copies_and_keeps_clean_rows(spark):
    words = random_text(1, 60).split()
    item = " ".join(words)
    contaminated_rows = [
        (1, f"{random_text(2, 20)} ({'!! '.join(words).upper()})"),
        (
            2,
            " ".join(
                [
                    random_text(3, 20),
                    *words[:30],
                    "changed",
                    *words[31:],
                    random_text(4, 9),
                ]
            ),
        ),
        (3, item),
        (3, item),
        (None, item),
    ]
    clean_rows = [
        (3, random_text(5, 80)),
        (4, " ".join(words[:30])),
        (5, " ".join(words[30:])),
        (6, " ".join(reversed(words))),
        (7, None),
        (8, ""),
        (9, "too short"),
        (9, "too short"),
        (None, random_text(6, 80)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "too short")]
    )
    docs = documents(spark, contaminated_rows + clean_rows)
    clean_df = Decontaminator().drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert row_counter(clean_df, "doc_id", "text") == Counter(clean_rows)


def brute_force_similarities(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple, float]:
    """Return each overlapping document-item pair's best IDF-weighted containment over all windows."""

    def shingles(words: list[str]) -> set[tuple]:
        return set(zip(*(words[shift:] for shift in range(5))))

    item_freq = Counter(shingle for item in items for shingle in shingles(item))
    similarities = {}
    for item_id, item in enumerate(items):
        weights = {s: math.log1p(len(items) / item_freq[s]) for s in shingles(item)}
        window_size = len(item) + 2 * (len(item) // 4)
        for doc_id, text in enumerate(texts):
            if shingles(text) & weights.keys():
                windows = (
                    shingles(text[start : start + window_size])
                    for start in range(len(text))
                )
                matched_weight = max(
                    sum(weights.get(s, 0) for s in window) for window in windows
                )
                similarities[doc_id, item_id] = round(
                    matched_weight / sum(weights.values()), 9
                )
    return similarities


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_matches_brute_force_search(spark, threshold):
    # Generate synthetic items along with padded, truncated, reordered and edited copies.
    rng = random.Random(0)
    items = [random_words(rng, size) for size in range(9, 130, 5)]
    items += [items[3] + random_words(rng, 12), items[1] * 3]
    texts = []
    for item in items:
        half, fifth = len(item) // 2, (len(item) - 4) // 5
        copies = [
            *(
                item[:half] + random_words(rng, n) + item[half:]
                for n in (5, fifth, len(item))
            ),
            *(item[: len(item) - num_dropped] for num_dropped in (0, fifth, fifth + 1)),
            item[fifth:],
            item[half:] + item[:half],
            item[:half] * 3,
            apply_random_edits(rng, item, 2),
        ]
        texts += [
            random_words(rng, rng.randrange(9)) + c + random_words(rng, 7)
            for c in copies
        ]
        texts += [item[:half], item[half:]]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    matches_df = Decontaminator(threshold=threshold).find(
        documents(spark, doc_rows), make_benchmark_df(spark, item_rows)
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches_df.collect()}
    expected = {
        p: s
        for p, s in brute_force_similarities(texts, items).items()
        if s >= threshold
    }
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)


def test_shared_template_is_not_flagged_as_contamination(spark):
    template = random_text(1, 60)
    items = [(n, f"{template} {random_text(100 + n, 8)}") for n in range(20)]
    docs = documents(spark, [(1, f"{template} {random_text(2, 30)}"), (2, items[7][1])])
    assert row_counter(
        Decontaminator().find(docs, make_benchmark_df(spark, items))
    ) == {(2, 7, 1.0): 1}


def test_benchmark_leaks_query_matches_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = read_input_rows(sample_dir, table_name)
        texts = (" ".join(re.findall(r"\w+", row["text"].casefold())) for row in rows)
        return [(row[id_column], f" {text} ") for row, text in zip(rows, texts)]

    items = read_normalized_texts("benchmark", "item_id")
    docs = read_normalized_texts("documents", "doc_id")
    expected = Counter((d, i) for d, text in docs for i, item in items if item in text)
    matches_df = queries.benchmark_leaks(spark, sample_dir).where("similarity = 1")
    assert expected and row_counter(matches_df, "doc_id", "item_id") == expected


def test_query_and_pipeline_agree_on_quoted_benchmark_lines(spark, tmp_path):
    lines = [random_text(1, 13), random_text(2, 60), random_text(3, 12)]
    quotes = [*lines, "\n".join(lines), random_text(4, 30)]
    rows = [
        (n, f"{random_text(10 + n, 20)} {quote} {random_text(20, 9)}")
        for n, quote in enumerate(quotes)
    ]
    docs = documents(spark, rows)
    input_dir = str(tmp_path)
    docs.write.parquet(f"{input_dir}/documents.parquet")
    make_benchmark_df(spark, [(7, "\n".join(lines))]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    assert row_counter(queries.benchmark_leaks(spark, input_dir)) == Counter(
        (n, 7, 1.0) for n in (0, 1, 3)
    )
    clean_df = corpus_pipeline.remove_benchmark_leaks(spark, docs, input_dir)
    assert row_counter(clean_df, "doc_id") == Counter([2, 4])


@pytest.mark.parametrize("is_benchmark_empty", [False, True])
def test_empty_input_returns_no_matches(spark, is_benchmark_empty):
    docs, items = ([(1, random_text(1, 20))], [])[:: 1 if is_benchmark_empty else -1]
    assert (
        Decontaminator()
        .find(documents(spark, docs), make_benchmark_df(spark, items))
        .isEmpty()
    )
