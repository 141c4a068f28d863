import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import row_counter, collect_dicts, read_input_rows
from vigilake.llm import queries
from vigilake.llm.packing import assemble_sequences, pack_best_fit
from vigilake.llm.token_counts import count_tokens, merged_length
from vigilake.llm.tokenizing import load_tokenizer, read_tokenizer, tokenize_into_pieces

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's  we'll 'S don't\r\nA1b22 3.14",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301e ǅ",
    "no\u00a0break\u2003wide\u0085next\u001cfile\u200bzero\x00nul",
    "漢字かな 👩‍👩‍👧 ٣½Ⅷ",
    "ab" * 20_000,
    random_text(1, 5_000),
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.text("ab", max_size=30), st.randoms())
def test_heap_based_merge_matches_naive_bpe(text, rng):
    vocabulary = ["a", "b", "aa", "ab", "ba", "bb", "aab"]
    pairs = rng.sample(
        [(left, right) for left in vocabulary for right in vocabulary], 25
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    symbols = list(text)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        idx = min(candidates)[1]
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    assert merged_length(list(text), ranks) == len(symbols)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_counts_match_tokenizer_library(spark, name):
    token_ids = reference_token_ids(name, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (i, len((t or "").encode()), len(ids))
        for (i, t), ids in zip(EDGE_CASE_ROWS, token_ids)
    ]
    assert row_counter(count_tokens(documents(spark, EDGE_CASE_ROWS), name)) == Counter(
        expected
    )


def test_token_count_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    token_ids = reference_token_ids(
        queries.TOKENIZER_FILE, [doc["text"] for doc in docs]
    )
    expected = [
        (doc["doc_id"], len(ids), len(ids) > 2048) for doc, ids in zip(docs, token_ids)
    ]
    counts_df = queries.document_token_counts(spark, sample_dir)
    assert row_counter(counts_df, "doc_id", "n_tokens", "over_limit") == Counter(
        expected
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_library(spark, name):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64)]
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(name, [text for _, text in rows])
    ):
        for piece_idx, start in enumerate(range(0, len(ids) + 1, 64)):
            piece = [*ids, 1][start : start + 64]
            crc = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected[doc_id, piece_idx, start, len(piece), crc] += 1
    assert (
        row_counter(
            tokenize_into_pieces(documents(spark, rows), name, 64, 1, keep_ids=False)
        )
        == expected
    )


def count_valid_sequences(layout: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in layout:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def reference_best_fit_count(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(500, 1 + int(rng.lognormvariate(4.3, 0.9))),
        lambda rng: rng.choice([251, rng.randint(1, 500), rng.randint(120, 180)]),
        lambda rng: 3,
    ],
    ids=["long tail", "one hot length", "all tiny"],
)
def test_packing_is_valid_and_within_one_percent_of_serial_best_fit(
    spark, sql_settings, draw
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [(rng.choice([None, i % 700]), draw(rng)) for i in range(3_000)]
    pieces_df = with_conflicting_columns(table(spark, rows, "doc_id long, length long"))
    layout = collect_dicts(
        pack_best_fit(pieces_df.withColumn("offset", pieces_df["length"]), 500)
    )
    assert Counter((piece["doc_id"], piece["length"]) for piece in layout) == Counter(
        rows
    )
    assert {piece["size"] for piece in layout} == {"mine"}
    serial_count = reference_best_fit_count([length for _, length in rows], 500)
    assert count_valid_sequences(layout, 500) <= 1.01 * serial_count


def test_packing_assigns_pieces_by_best_fit_decreasing(spark):
    rows = [("a", 70), ("b", 60), ("c", 55), ("d", 39), ("e", 38), ("f", 30)]
    layout_df = pack_best_fit(table(spark, rows, "name string, length long"), 100)
    sequence_ids = dict(layout_df.select("name", "sequence_id").collect())
    assert [sequence_ids[name] for name in "abc"] == [
        sequence_ids[name] for name in "fde"
    ]


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    rows = [
        (1, random_text(1, 30)),
        (2, None),
        (3, "short"),
        (3, "short"),
        (None, random_text(2, 9)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), queries.TOKENIZER_FILE, 32, 1
    )
    layout_df = pack_best_fit(pieces_df.drop("ids"), 32)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(layout_df, pieces_df).collect()
    }
    expected_ids = {(row.doc_id, row.piece): row.ids for row in pieces_df.collect()}
    for row in layout_df.collect():
        actual_ids = sequences[row.sequence_id].ids[
            row.offset : row.offset + row.length
        ]
        assert actual_ids == expected_ids[row.doc_id, row.piece]
    assert all(sum(row.lengths) == len(row.ids) for row in sequences.values())


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="every length must be from 1 to 10"):
        pack_best_fit(table(spark, [(length,)], "length long"), 10)


def test_empty_input_returns_no_counts_or_sequences(spark):
    assert count_tokens(documents(spark, []), queries.TOKENIZER_FILE).isEmpty()
    layout_df = queries.pack_documents(documents(spark, []))
    assert layout_df.isEmpty()
    assert (
        layout_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
