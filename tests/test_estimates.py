"""Validate approximations and model outputs against exact results and held-out labels."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.support import read_input_rows, run_statement
from vigilake.frames import create_local_df
from vigilake.names import DESCRIPTION_TEXT_TYPE
from vigilake.operators.classify import TAXONOMIES
from vigilake.plans import training
from vigilake.queries.catalog import QUERIES
from vigilake.sources import schemas

PARAMETRIZE_WITH_LARGE_SAMPLE = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "sample_dir", "empty_dir", "large_dir"], indirect=True
)


def group_rows_by(rows: list[dict], column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def distinct(rows: list[dict], column: str) -> int:
    return len({row[column] for row in rows} - {None})


def approx_count(count: int):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


@pytest.mark.parametrize("query", ["cardinality_approx"])
def test_cardinalities_are_within_five_percent(data_dir, query_rows):
    devices = run_statement("dim_device", data_dir)
    devices_by_code = group_rows_by(devices, "product_code")
    estimates = query_rows()
    assert len(estimates) == len(devices_by_code) + 1
    columns = ["mdr_report_key", "brand_name", "device_manufacturer_name", "lot_number"]
    for row in estimates:
        group = (
            devices if row["level"] == "all" else devices_by_code[row["product_code"]]
        )
        assert list(row.values())[2:] == [
            len(group),
            *(approx_count(distinct(group, c)) for c in columns),
        ]


@pytest.mark.parametrize("query", ["embed_narratives"])
def test_embeddings_are_deterministic_and_normalised(spark, data_dir, query_rows):
    documents = run_statement("search_documents", data_dir)
    embeddings = {row["mdr_text_key"]: row["embedding"] for row in query_rows()}
    assert len(embeddings) == len(documents)
    vectors_by_text = {}
    for document in documents:
        vector = embeddings[document["mdr_text_key"]]
        assert len(vector) == 96
        assert np.linalg.norm(vector) == pytest.approx(
            min(document["token_count"], 1), abs=1e-4
        )
        assert (
            vectors_by_text.setdefault(document["narrative_text"].lower(), vector)
            == vector
        )
    assert dict(QUERIES["embed_narratives"](spark, data_dir).collect()) == embeddings


@pytest.mark.parametrize(
    ("query", "taxonomy", "margin"),
    [
        ("failure_mode_model", "failure_mode", 0.3),
        ("severity_model", "severity_bucket", 0.15),
    ],
)
def test_models_beat_majority_baseline_on_temporal_holdout(
    data_dir, query_rows, taxonomy, margin
):
    labels = [
        row
        for row in read_input_rows(data_dir, "event_enrichment")
        if row[taxonomy] is not None
    ]
    labels.sort(key=lambda row: row[taxonomy], reverse=True)
    latest_labels = {
        row["mdr_text_key"]: row
        for row in sorted(labels, key=lambda r: r["enriched_at"])
    }
    documents = run_statement("description_documents", data_dir)
    texts = {
        document["mdr_text_key"]: document["narrative_text"] for document in documents
    }

    rows, predictions_by_text = query_rows(), {}
    assert sorted(row["mdr_text_key"] for row in rows) == sorted(texts)
    for row in rows:
        expected = ("unlabelled", None)
        predicted = row["predicted_label"]
        if label := latest_labels.get(row["mdr_text_key"]):
            is_train = label["enriched_at"] < datetime(2026, 6, 1)
            expected = ("train" if is_train else "test", label[taxonomy])
        assert (row["split"], row["given_label"]) == expected
        assert predicted in TAXONOMIES[taxonomy] and 0 <= row["confidence"] <= 1
        assert (
            predictions_by_text.setdefault(
                texts[row["mdr_text_key"]].lower(), predicted
            )
            == predicted
        )

    splits = group_rows_by(rows, "split")
    if len(splits["train"]) >= 500:
        test_rows = splits["test"]
        correct_count = sum(
            row["given_label"] == row["predicted_label"] for row in test_rows
        )
        majority_count = max(Counter(row["given_label"] for row in test_rows).values())
        assert (correct_count - majority_count) / len(test_rows) >= margin


def test_stored_models_classify_unseen_text_without_label_leakage(spark, store):
    train_time = datetime(2026, 1, 1)
    test_time = datetime(2026, 7, 1)
    examples = [
        ("it was dropped and the patient died", "Use Error", "Death", train_time),
        (
            "the screen froze with no harm",
            "Software or Connectivity",
            "Unclear",
            train_time,
        ),
        *[("the screen froze with no harm", "Patient Injury", "Death", test_time)] * 2,
    ]
    columns = "narrative_text", "failure_mode", "severity_bucket", "enriched_at"
    rows = [
        dict(
            zip(columns, example),
            mdr_text_key=str(i),
            text_type_code=DESCRIPTION_TEXT_TYPE,
        )
        for i, example in enumerate(examples * 10)
    ]
    documents_df = create_local_df(spark, rows, schemas.DOCUMENTS)
    for taxonomy in TAXONOMIES:
        labels_df = create_local_df(spark, rows, schemas.ENRICHMENT)
        training.train_model(
            store, documents_df, labels_df, taxonomy, test_from=test_time
        )

    unseen_df = create_local_df(
        spark, [{"narrative_text": "A SCREEN FROZE"}], "narrative_text string"
    )
    prediction = training.load_model_classifier(store)(unseen_df).first()
    assert prediction[1:] == ("Software or Connectivity", "Unclear")
    model_entry = store.models.read().where("taxonomy = 'severity_bucket'").first()
    assert (model_entry.accuracy, model_entry.confusion) == (
        0,
        [("Death", "Unclear", 20)],
    )
