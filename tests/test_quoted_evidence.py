"""Tests for queries that select a document to cite and quote the passage supporting its label."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    device,
    read_input_rows,
    raw_row,
    make_report,
    run_statement,
    write_inputs,
)
from vigilake.queries.catalog import QUERIES

CITATION_COLUMNS = "mdr_report_key", "report_number", "citation_title", "source_url"


class Corpus:
    """Labelled search documents used to validate citations and quotes in query results."""

    def __init__(self, data_dir: str):
        labels = {
            row["narrative_text"]: row
            for row in run_statement("classified_segments", data_dir)
        }
        self.documents = {
            row["mdr_text_key"]: labels[row["narrative_text"]] | row
            for row in run_statement("search_documents", data_dir)
        }
        description_rows = run_statement("description_documents", data_dir)
        self.descriptions = [
            self.documents[row["mdr_text_key"]] for row in description_rows
        ]
        rules = [
            rule
            for rule in read_input_rows(data_dir, "label_cues")
            if None not in rule.values()
        ]
        self.rules = [
            r for r in rules if r["taxonomy"] == "failure_mode" and r["weight"] > 0
        ]

    def cues(self, text: str, mode: str) -> list[str]:
        mode_cues = [rule["cue"] for rule in self.rules if rule["label_name"] == mode]
        return [cue for cue in mode_cues if cue.lower() in text.lower()]

    def check_citation(self, row: dict, candidates: list[dict]) -> None:
        cited_doc = self.documents[row["mdr_text_key"]]
        mode = row["failure_mode"]
        quote = row["quote"]
        assert cited_doc in candidates and all(
            row[name] == cited_doc[name] for name in CITATION_COLUMNS
        )
        assert (quote is not None) == any(
            self.cues(d["narrative_text"], mode) for d in candidates
        )
        if quote is not None:
            assert quote in cited_doc["narrative_text"]
            assert 20 <= len(quote) <= 300 + max(map(len, self.cues(quote, mode)))


def count_distinct_reports(documents: list[dict]) -> int:
    return len({document["mdr_report_key"] for document in documents})


@pytest.mark.parametrize("query", ["supporting_reports"])
def test_hits_are_grouped_by_segment_failure_mode(data_dir, query_rows):
    corpus = Corpus(data_dir)
    groups = defaultdict(dict)
    for hit in run_statement("filtered_search", data_dir):
        document = corpus.documents[hit["mdr_text_key"]]
        key = hit["request_id"], document["failure_mode"], document["mdr_report_key"]
        groups[key][hit["hit_rank"]] = document
    rows = query_rows()
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(groups)
    for row in rows:
        key = tuple(row.values())[:3]
        hits = groups[key]
        assert (row["segments"], row["best_rank"]) == (len(hits), min(hits))
        assert row["redacted"] == any(
            document["redaction_flag"] for document in hits.values()
        )
        assert row["pattern_reports"] == sum(
            other_key[:2] == key[:2] for other_key in groups
        )
        corpus.check_citation(row, [hits[min(hits)]])


def test_checkpoint_size_is_independent_of_unrelated_narrative_length(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    checkpoint_sizes = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        result_df = original_checkpoint(df)
        if df.sparkSession is spark:
            checkpoint_sizes.append(
                result_df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
            )
        return result_df

    def count_checkpointed_chars(text_length: int) -> int:
        devices = [device("PUMP", device_report_product_code="PUM")]
        death_report = make_report(
            "0",
            ("t0", "the patient died that night"),
            event_type="Death",
            device=devices,
        )
        other_reports = [
            make_report(str(n), (f"t{n}", "x" * text_length), device=devices)
            for n in range(1, 50)
        ]
        rows = [raw_row(report) for report in [death_report, *other_reports]]
        checkpoint_sizes.clear()
        data_dir = write_inputs(tmp_path / str(text_length), raw_device_event=rows)
        assert QUERIES["top_death_code_evidence"](spark, data_dir).count() == 1
        return sum(checkpoint_sizes)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    assert count_checkpointed_chars(1_000) == count_checkpointed_chars(9_000)
