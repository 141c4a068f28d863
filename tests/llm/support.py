"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "words",
    "count",
    "line",
    "place",
    "score",
    "size",
    "spans",
    "rank",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(2)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding columns to expose name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "si", "to", "vu", "ze", "ñé", "ök"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(random.Random(seed), count))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words
