"""Tests for the jobs that populate the enrichment table."""

import pytest

from tests.support import row_counter, make_raw_df, make_report, run_statement
from vigilake.frames import create_local_df
from vigilake.operators import classify
from vigilake.operators.quality import IntegrityError
from vigilake.operators.star import Star

LONG_TEXT = "the unit was dropped on the floor before it was used"


@pytest.fixture
def inputs(spark, store, classifier):
    segments = [
        ("2", LONG_TEXT),
        ("10", LONG_TEXT),
        ("10", f"{LONG_TEXT} again"),
        ("3", "short"),
        (None, LONG_TEXT),
    ]
    raw_df = make_raw_df(
        spark, [make_report("1", *segments), make_report(None, ("4", LONG_TEXT))]
    )
    return store, Star.over_raw(raw_df).narratives, classifier


def get_enriched_keys(store) -> list[str]:
    return sorted(row_counter(store.enrichment.read(), "mdr_text_key").elements())


def test_classifier_applies_all_20_001_cues(spark):
    cues_df = spark.range(20_001).selectExpr(
        "format_string('<%05d>', id) AS cue",
        "'severity_bucket' AS taxonomy",
        "if(id = 1, 'Serious Injury', 'Death') AS label_name",
        "if(id = 1, 5, 2) AS weight",
    )
    expected = {
        "<20000>": "Death",
        "<00001> <00000> <20000>": "Serious Injury",
        "<00001> <00000> <10000> <20000>": "Death",
        "<20001>": "Unclear",
    }
    texts_df = create_local_df(
        spark, [{"narrative_text": t} for t in expected], "narrative_text string"
    )
    assert (
        dict(classify.CueClassifier(cues_df)(texts_df).drop("failure_mode").collect())
        == expected
    )


def test_quote_is_verbatim_excerpt_around_cue(spark, classifier):
    expected = {
        f"{'İ' * 400}. The İİ unit was DROPPED once. It broke.": "The İİ unit was DROPPED once.",
        "It fell. Dropped! Then it broke.": "It fell. Dropped! Then it broke.",
        f"{'a' * 500}dropped{'b' * 500}": f"{'a' * 150}dropped{'b' * 150}",
        "Nothing here speaks for any mode.": None,
    }
    texts_df = create_local_df(
        spark, [{"narrative_text": t} for t in expected], "narrative_text string"
    )
    assert (
        dict(
            classifier.with_quotes(texts_df).select("narrative_text", "quote").collect()
        )
        == expected
    )


@pytest.mark.parametrize("query", ["labelled_failures"])
def test_counts_all_labelled_segments_except_orphans(data_dir, query_rows):
    (check,) = run_statement("enrichment_check", data_dir)
    expected_count = check["distinct_segments"] - check["orphan_segments"]
    assert sum(row["segments"] for row in query_rows()) == expected_count
