from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import row_counter

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_IDS = range(200, 224)
THREE_LINES = f"{random_text(101, 15)}\n{random_text(102, 30)}\n{random_text(103, 4)}"


def write_input_tables(
    spark,
    data_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    """Write a corpus with a test case for each stage; 'grumbler' is a synthetic insult."""
    labels = [(n, int(n in TOXIC_IDS)) for n in [*range(60), *range(200, 340)]]
    texts = [(n, f"{random_text(n, 120)}{' grumbler' * toxic}") for n, toxic in labels]
    texts += [
        (60, f"{random_text(10, 120)}\nown line"),
        (61, random_text(11, 120)),
        (62, f"new {random_text(12, 120)} words"),
        (63, f"{random_text(63, 40)} {random_text(100, 30)}"),
        *[
            (n, f"{random_text(n, 20)} {THREE_LINES} {random_text(n + 900, 20)}")
            for n in (67, 68)
        ],
        (64, None),
        (65, ""),
        texts[20],
        (None, random_text(66, 9_000)),
    ]
    return write_input_tables(
        spark, tmp_path, texts, labels, [(0, random_text(100, 30)), (1, THREE_LINES)]
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        cleaning_stages, [TOXIC_IDS, [61], [20, 62], [63, 67, 68]]
    ):
        stage(spark, docs_df, planted_dir).write.parquet(f"{planted_dir}/{name}")
        output_df = spark.read.parquet(f"{planted_dir}/{name}")
        assert output_df.schema == docs_df.schema
        assert row_counter(output_df, "doc_id") + Counter(removed_ids) == row_counter(
            docs_df, "doc_id"
        ), name
        docs_df = output_df
    assert row_counter(docs_df.where("doc_id = 60"), "text", "n_chars", "row") == {
        ("own line", 8, "mine"): 1
    }
    assert row_counter(
        pack(spark, docs_df, planted_dir).where("piece = 0"), "doc_id"
    ) == row_counter(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
