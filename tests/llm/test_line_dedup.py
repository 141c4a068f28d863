import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    random_text,
    table,
)
from tests.support import row_counter, get_executed_plan
from vigilake.llm.line_dedup import (
    drop_repeated_lines,
    find_repeated_lines,
    within_edit_distance,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_within_edit_distance_matches_full_levenshtein(spark):
    sequences = [
        list(letters) for size in range(5) for letters in product("ab", repeat=size)
    ]
    pairs_df = table(
        spark, product(sequences, sequences), "a array<string>, b array<string>"
    )
    predicates = [
        within_edit_distance(F.col("a"), F.col("b"), bound) for bound in (1, 2)
    ]
    for a, b, *actual in pairs_df.select("a", "b", *predicates).collect():
        assert actual == [edit_distance(a, b) <= bound for bound in (1, 2)], (a, b)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_find_repeated_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [random_words(rng, rng.randint(4, 12)) for _ in range(12)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
        for _ in range(160)
    ]
    # Lines from a two-word vocabulary share many variants without being near-duplicates.
    lines += [rng.choices("xy", k=rng.randint(5, 11)) for _ in range(80)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(map(" ".join, lines[4 * n : 4 * n + 4]))) for n in range(60)]

    def is_duplicate(a: list[str], b: list[str]) -> bool:
        return a == b or (min(len(a), len(b)) >= 6 and edit_distance(a, b) <= max_edits)

    duplicates = find_repeated_lines(
        documents(spark, rows[::-1]), max_edits, min_words=6
    ).collect()
    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_duplicate(line, b) for b in lines[:n])
    ]
    assert sorted(4 * row.doc_id + row.line for row in duplicates) == expected
    for row in duplicates:
        duplicate_idx = 4 * row.doc_id + row.line
        original_idx = 4 * row.original_doc_id + row.original_line
        assert original_idx < duplicate_idx and is_duplicate(
            lines[duplicate_idx], lines[original_idx]
        )


def test_drop_repeated_lines_preserves_rows_and_columns_on_edge_cases(spark):
    long_line = random_text(1, 30_000)
    cases = [
        (1, "head\n\nbody\nhead\n \n", "head\n\nbody\n \n", 1),
        (2, " body\r\n\nnew  line", "\nnew  line", 1),
        (2, " body\r\n\nnew  line", "\nnew  line", 1),
        (3, "new\tline", "", 1),
        (4, None, None, 0),
        (5, "", "", 0),
        (None, "head\nHead", "Head", 1),
        (6, long_line, long_line, 0),
        (7, f"{long_line} more\nend", "end", 1),
        *[(8, random_text(2, 20), random_text(2, 20), 0)] * 2,
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    cleaned_df = drop_repeated_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "lines_removed"]
    expected = Counter(
        (doc_id, text, lines_removed, "mine")
        for doc_id, _, text, lines_removed in cases
    )
    assert (
        row_counter(cleaned_df, "doc_id", "text", "lines_removed", "line") == expected
    )
    assert not any(
        operator in get_executed_plan(cleaned_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_rejects_max_edits_too_large_for_min_words(spark):
    with pytest.raises(ValueError, match="half of min_words"):
        drop_repeated_lines(documents(spark, []), max_edits=2, min_words=4)
