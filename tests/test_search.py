"""Tests for keyword search, semantic search and search result summaries."""

import random
import re

import pyarrow as pa
import pytest

from tests.support import (
    row_counter,
    read_input_rows,
    raw_row,
    make_report,
    run_statement,
    write_inputs,
)
from vigilake.frames import first_per_key, create_local_df
from vigilake.operators import corpus, summaries
from vigilake.operators.notice import DISCLAIMER
from vigilake.operators.star import Star
from vigilake.queries.catalog import QUERIES
from vigilake.sources import schemas

FAILURE_PARAPHRASES = {
    "Leak": ["was leaking", "let fluid seep", "kept dripping"],
    "Fracture": ["snapped apart", "broke off", "had shattered"],
    "Lost Link": ["dropped its signal", "could not pair", "went offline"],
}


def make_search_requests(spark, *texts: str, filters=None):
    rows = [
        {"request_id": n, "query_text": t, "filters": filters}
        for n, t in enumerate(texts)
    ]
    return create_local_df(spark, rows, schemas.SEARCH_REQUESTS)


def make_paraphrased_reports() -> list[dict]:
    """Generate reports for three failures with three paraphrases each; half have no problem code."""
    rng, reports = random.Random(3), []
    for i in range(1200):
        problem = rng.choice(list(FAILURE_PARAPHRASES))
        part = rng.choice(["valve", "hub", "lead"])
        when = rng.choice(["today", "overnight"])
        segment = (
            f"{problem} {i}",
            f"the {part} {rng.choice(FAILURE_PARAPHRASES[problem])} {when}",
        )
        reports.append(
            make_report(str(i), segment, product_problems=[problem] * (i % 2))
        )
    return reports


@pytest.mark.parametrize("query", ["semantic_text_search"])
def test_semantic_hits_are_distinct_and_scored_by_cosine(query_rows):
    hits = query_rows()
    assert len({(hit["request_id"], hit["mdr_text_key"]) for hit in hits}) == len(hits)
    assert all(-1.001 < hit["score"] < 1.001 for hit in hits)


@pytest.mark.parametrize("query", ["failure_pattern_summary"])
def test_summaries_use_only_hits_from_same_request(data_dir, query_rows):
    summary_rows = query_rows()
    assert len(summary_rows) == len(read_input_rows(data_dir, "search_requests"))
    all_hits = run_statement("filtered_search", data_dir)
    texts = {
        d["mdr_text_key"]: d["narrative_text"]
        for d in run_statement("search_documents", data_dir)
    }

    for summary in summary_rows:
        hits = {
            h["mdr_text_key"]: h
            for h in all_hits
            if h["request_id"] == summary["request_id"]
        }
        report_keys = {hit["mdr_report_key"] for hit in hits.values()}
        redacted_count = sum(hit["redaction_flag"] for hit in hits.values())
        counts = summary["segments"], summary["reports"], summary["redacted"]
        assert counts == (len(hits), len(report_keys), redacted_count)
        assert ("are redacted" in summary["summary"]) == (redacted_count > 0)
        assert summary["summary"].endswith(DISCLAIMER)
        assert bool(summary["patterns"]) == bool(hits)
        listed_reports = [
            entry for pattern in summary["patterns"] for entry in pattern["listed"]
        ]
        report_columns = "mdr_report_key", "report_number", "event_type"
        expected_reports = {
            tuple(map(hit.get, report_columns)) for hit in hits.values()
        }
        assert {tuple(entry.values()) for entry in listed_reports} == expected_reports
        assert all(f"(key {key}, " in summary["summary"] for key in report_keys)
        for pattern in summary["patterns"]:
            key = pattern["mdr_text_key"]
            assert key in hits and pattern["reports"] == len(pattern["listed"])
            assert (pattern["quote"] is None) == (
                pattern["problem"] == summaries.NO_PATTERN_LABEL
            )
            if pattern["quote"]:
                assert f"segment {key}" in summary["summary"]
                assert pattern["quote"] in re.sub(r"\s+", " ", texts[key])


def test_supporting_reports_sorts_only_texts_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    conflicting_reports = [
        make_report(key, ("shared", f"{key} trocar seal was leaking")) for key in "ba"
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_device_event=[
            raw_row(report)
            for report in make_paraphrased_reports()[:50] + conflicting_reports
        ],
        search_requests=[{"request_id": 1, "query_text": "trocar"}],
    )
    dedup_key_counts = []

    def first_per_key_spy(df, keys, order):
        if "narrative_text" in df.columns:
            dedup_key_counts.append(row_counter(df, "mdr_text_key"))
        return first_per_key(df, keys, order)

    monkeypatch.setattr(corpus, "first_per_key", first_per_key_spy)
    result_df = QUERIES["supporting_reports"](spark, data_dir)
    assert row_counter(result_df, "mdr_text_key", "mdr_report_key") == {
        ("shared", "a"): 1
    }
    assert dedup_key_counts == [{"shared": 2}]
