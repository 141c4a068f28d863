"""The insults and threats in these tests are synthetic and not directed at anyone."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counter, read_input_rows
from vigilake.llm import queries
from vigilake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from vigilake.llm.toxicity_grammar import Symbol

MODEL = ToxicityModel(
    {"idiot": Symbol.INSULT, "dumm*": Symbol.INSULT, "silly": Symbol.MILD_INSULT}
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id long, toxic int"))


def test_scores_clauses_using_grammar_rules(spark):
    expected = {
        "What an idiot.": 1,
        "That is silly.": 0.4,
        "You idiot!": 2,
        "Idiot, you.": 2,
        "You are a total IDIOT": 3,
        "Du Dummkopf": 2,
        "You aren't an idiot.": 0.4,
        "It is not. Idiot!": 1,
        "not\nidiot": 1,
        "She said that he was an idiot.": 0.2,
        'The word "idiot" is rude, idiot.': 1.2,
        "I will kill you.": 3,
        "Te voy a matar.": 3,
        "I will never hurt you.": 0.6,
        "I will kill the process.": 0,
        "You can kill the process.": 0,
    }
    scored_df = score_toxicity(documents(spark, enumerate(expected)), MODEL).orderBy(
        "doc_id"
    )
    assert dict(
        zip(expected, (r.evidence for r in scored_df.collect()))
    ) == pytest.approx(expected)


def test_drop_toxic_removes_only_toxic_rows_on_edge_cases(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (None, "He said idiot."),
        (4, "calm"),
    ]
    toxic_rows = [
        (4, "you idiot"),
        (None, "idiot"),
        (5, f"{random_text(1, 100_000)} idiot"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, MODEL)
    assert filtered_df.columns == docs_df.columns
    assert row_counter(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert all(0 < row.score < 1 for row in score_toxicity(docs_df, MODEL).collect())


def test_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    rng, rows, labels = random.Random(0), [], [(None, 1), (1, None), (0, 0), (9_999, 1)]
    for doc_id in range(400):
        words = random_words(rng, 30)
        if doc_id % 10 == 0:
            words[rng.randrange(30)] = rng.choice(
                ["grumbler", f"fnord{rng.choice('aeiouxyz')}"]
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 10 == 0)))
    rows += [(500 + n, f"{rows[0][1]} innocent") for n in range(200)] + [(800, None)]
    labels += [(500 + n, 1) for n in range(200)] + [(800, 0)]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    assert set(model.insults) == {"grumbler", "fnord*"}
    unseen_df = documents(spark, [(1, "a fnordling here"), (2, "innocent")])
    assert row_counter(drop_toxic(unseen_df, model), "doc_id") == {2: 1}


def test_empty_input_returns_default_model_and_no_scores(spark):
    model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert model == ToxicityModel({})
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_predictions_meet_false_positive_and_recall_thresholds(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(sample_dir, "labels")
    }
    held_out = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
