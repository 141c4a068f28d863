import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import row_counter, read_input_rows
from vigilake.llm import queries
from vigilake.llm.language_id import CrossParser, fit_references, identify_languages

ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden draußen im garten"
)


def count_greedy_phrases(text: str, reference: str) -> int:
    count, phrase = 0, None
    for char in text:
        if phrase is not None and phrase + char in reference:
            phrase += char
        else:
            count, phrase = count + 1, char
    return count


@settings(deadline=None)
@given(
    st.lists(st.text("abc ", min_size=1, max_size=40), min_size=1, max_size=3),
    st.lists(st.text("abcd ", max_size=60), min_size=1, max_size=5),
)
def test_cross_parser_matches_naive_substring_search(references, texts):
    expected = [
        [count_greedy_phrases(text, reference) for reference in references]
        for text in texts
    ]
    assert CrossParser(references).phrases(pa.array(texts)).tolist() == expected


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark):
    mostly_german = f"{ENGLISH} " * 500 + f"{GERMAN} " * 2_000
    rows = [
        (1, "THE CHILDREN"),
        (1, "THE CHILDREN"),
        (None, "die Kinder"),
        (2, mostly_german),
    ]
    rows += [(3, None), (4, ""), (5, "12 + 34!")]
    references = {"en": ENGLISH, "de": GERMAN, "en-copy": ENGLISH}
    predictions = identify_languages(documents(spark, rows), references).collect()
    assert [row.lang_pred for row in predictions] == [
        "en",
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(0.4 < row.score <= 1 for row in predictions[:4])
    assert [row.score for row in predictions[4:]] == [0, 0, 0]


def test_references_are_bounded_and_do_not_depend_on_row_order(spark):
    rows = [(random_text(n, 60), f"l{n % 3}") for n in range(60)] + [
        ("x", None),
        ("1", "a"),
        (None, "b"),
    ]
    forward, backward = (
        fit_references(
            with_conflicting_columns(table(spark, r, "text string, lang string")),
            total_bytes=3_000,
        )
        for r in (rows, rows[::-1] * 2)
    )
    assert forward == backward and sorted(forward) == ["l0", "l1", "l2"]
    assert all(1_000 <= len(text.encode()) <= 1_200 for text in forward.values())


def test_handles_empty_training_data_and_empty_input(spark):
    empty_references = fit_references(table(spark, [], "text string, lang string"))
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]), empty_references
    )
    assert row_counter(predictions_df, "lang_pred") == {"und": 1}
    assert identify_languages(documents(spark, []), {"en": ENGLISH}).isEmpty()


def test_held_out_predictions_meet_accuracy_threshold(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(sample_dir, "documents")
    }
    predictions = (
        queries.document_languages(spark, sample_dir).where("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
