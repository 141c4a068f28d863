"""Text predicates and the tokenizer shared by search and the trained models."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.names import DESCRIPTION_TEXT_TYPE

# Markers for redacted trade secrets, (b)(4), and personal information, (b)(6).
REDACTION_MARKERS = ("(b)(4)", "(b)(6)")


def has_value(column: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def fill_blank_label(column: str) -> Column:
    """Replace nulls and empty strings with '(blank)'."""
    return F.when(has_value(column), F.col(column)).otherwise("(blank)")


def contains_ignore_case(column: str, phrase: str) -> Column:
    """Check whether a string column contains the literal phrase, ignoring case."""
    return F.lower(column).contains(F.lower(F.lit(phrase)))


def is_description() -> Column:
    """Check whether a narrative segment is the reporter's description of the event."""
    return F.col("text_type_code") == DESCRIPTION_TEXT_TYPE


def is_redacted(text: Column) -> Column:
    """Check whether the text contains a redaction marker, ignoring case."""
    case_variants = [
        to_case(marker)
        for marker in REDACTION_MARKERS
        for to_case in (str.upper, str.lower)
    ]
    return reduce(operator.or_, map(text.contains, case_variants))


def space_delimited_tokens(text: Column) -> Column:
    """Replace runs of non-alphanumeric characters with spaces and lowercase the text."""
    return F.lower(F.regexp_replace(text, r"[^\p{L} \p{Nd}]+", " "))


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters and decimal digits."""
    return F.array_remove(F.split(space_delimited_tokens(text), " "), "")


def token_count(text: Column) -> Column:
    """Count the tokens in the text."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{Nd}]+"))


def distinct_terms(text: Column) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokenize(text))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def term_counts(text: Column) -> Column:
    """Return each ``term`` and its ``occurrences`` by run-length encoding the sorted tokens."""

    def run_length_encode(tokens: Column) -> Column:
        def mark_run_end(token: Column, index: Column) -> Column:
            return F.when(token == F.get(tokens, index + 1), 0).otherwise(index + 1)

        def to_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(tokens, end - 1).alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))).alias(
                        "occurrences"
                    ),
                ),
            )

        return _bind_once(
            F.array_remove(F.transform(tokens, mark_run_end), 0), to_term_counts
        )

    return _bind_once(F.sort_array(tokenize(text)), run_length_encode)


def unigrams_and_bigrams(text: Column) -> Column:
    """Return the text's unigrams followed by its bigrams."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.concat_ws(" ", token, F.get(tokens, i + 1))
        )
        return F.concat(tokens, bigrams)

    return _bind_once(tokenize(text), append_bigrams)
