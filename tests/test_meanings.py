"""Tests for the stored semantic search index and embeddings from a user-supplied model."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import read_input_rows, make_report, run_statement
from vigilake.frames import create_local_df
from vigilake.operators.corpus import ATTRIBUTES
from vigilake.operators.text_models import TextModel


def reference_tokenize(text: str | None) -> list[str]:
    cleaned_text = "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in text or ""
    )
    return [token.lower() for token in re.findall(r"[^ ]+", cleaned_text)]


def to_unit_vector(row: dict) -> np.ndarray | None:
    vector = np.array(row["embedding"] or [], dtype=float)
    is_valid = len(vector) == 64 and np.isfinite(vector).all() and vector.any()
    return vector / np.linalg.norm(vector) if is_valid else None


def matches_filters(document: dict, filters: list | None) -> bool:
    allowed_values = defaultdict(set)
    for entry in filters or []:
        if entry is None or entry["attribute_name"] not in ATTRIBUTES:
            return False
        allowed_values[entry["attribute_name"]].add(entry["wanted"])
    string_values = {
        k: str(v).lower() if isinstance(v, bool) else str(v)
        for k, v in document.items()
    }
    return all(
        document[name] is not None and string_values[name] in allowed_values[name]
        for name in allowed_values
    )


@pytest.mark.parametrize("query", ["semantic_index_search"])
def test_semantic_search_returns_k_similar_documents_matching_filters(
    data_dir, query_rows
):
    raw_rows = [
        r | {"payload": r["report"] or ""}
        for r in run_statement("reports_after_landing", data_dir)
    ]
    documents = run_statement("search_documents", data_dir, raw_device_event=raw_rows)
    vocabulary = {row["term"] for row in run_statement("search_index_build", data_dir)}
    vectors = {
        row["mdr_text_key"]: to_unit_vector(row)
        for row in read_input_rows(data_dir, "narrative_embeddings")
    }
    all_hits, lifts = query_rows(), []
    for request in read_input_rows(data_dir, "search_requests"):
        candidates = {
            d["mdr_text_key"]
            for d in documents
            if matches_filters(d, request["filters"])
        }
        hits = [
            h["mdr_text_key"]
            for h in all_hits
            if h["request_id"] == request["request_id"]
        ]
        assert set(hits) <= candidates and (
            reference_tokenize(request["query_text"]) or not hits
        )
        if hits or vocabulary.intersection(reference_tokenize(request["query_text"])):
            assert len(hits) == len(set(hits)) == min(15, len(candidates))
        if (query_vector := to_unit_vector(request)) is not None:
            cosines = {
                key: vectors[key] @ query_vector
                for key in candidates
                if vectors.get(key) is not None
            }
            lifts += [
                cosines[k] - np.mean(list(cosines.values()))
                for k in hits
                if k in cosines
            ]
    assert len(documents) < 2000 or np.mean(lifts) >= 0.15


@pytest.mark.parametrize("query", ["embed_with_supplied_model"])
def test_stub_model_counts_every_token(data_dir, query_rows):
    texts = {
        d["mdr_text_key"]: d["narrative_text"]
        for d in run_statement("search_documents", data_dir)
    }
    rows = query_rows()
    assert sorted(row["mdr_text_key"] for row in rows) == sorted(texts)
    for row in rows:
        counts = Counter(
            zlib.crc32(t.encode()) % 768
            for t in reference_tokenize(texts[row["mdr_text_key"]])
        )
        weighted_sum = sum(
            (bucket + 1) * n / math.hypot(*counts.values())
            for bucket, n in counts.items()
        )
        assert list(row.values())[1:] == [768, len(counts), pytest.approx(weighted_sum)]


def constant_model(vector: list[float], name: str = "made/up") -> TextModel:
    return TextModel(name, 2, lambda: lambda texts: [vector] * len(texts))


def segments(spark, **texts: str):
    rows = [
        {"mdr_text_key": key, "narrative_text": text} for key, text in texts.items()
    ]
    return create_local_df(spark, rows, "mdr_text_key string, narrative_text string")
