"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import documents, random_text
from tests.support import row_counter, get_executed_plan, read_input_rows
from vigilake.llm import queries
from vigilake.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    redact,
)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        "x.y",
        ".",
        "1.2.3.4",
        "255",
        "256",
        "000",
        "0.0",
        "+1",
        "+",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "-",
        " ",
        " ",
        "(555) 555-0100",
        "😀",
        "é\n",
        "%",
        "18",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1_500)
    ]
    results = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert len(results) == len(texts)
    for doc_id, spans in results:
        base_spans = [tuple(span) for span in spans if span.kind in BASE_PATTERNS]
        assert base_spans == reference_base_spans(texts[doc_id]), texts[doc_id]


def test_handles_long_repetitive_text_and_edge_case_rows(spark):
    long_texts = ["a" * 200_000, "1 " * 100_000, "7" * 200_000, "+1" + " " * 200_000]
    rows = [*enumerate(long_texts), (4, "a@b" + ".c" * 100_000), (5, "x@y.zz " * 3_000)]
    rows += [(6, None), (7, ""), (8, "x@y.zz"), (8, "x@y.zz"), (None, "x@y.zz")]
    results = find_personal_data(documents(spark, rows)).collect()
    assert [len(row.spans) for row in results] == [0, 0, 0, 0, 1, 3_000, 0, 0, 1, 1, 1]


def test_redacts_base_spans_and_classifier_spans(spark):
    clean_texts = [
        "The General Public License, The The, and Ding Dong",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "released 2020-01-31 as order 212-555-0199",
        "invoice DE00 3704 0044 0532 0130 01",
        random_text(1, 200),
        "",
        None,
    ]
    expected = {
        "Ask Dr. Zork Blip or Mary Quux now": "Ask Dr. [NAME] or [NAME] now",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "😀 call (212) 555-0199 or +1 (212) 555-0199.": "😀 call [LOCAL_PHONE] or [PHONE].",
        "SSN: 219-09-9999, born on 31.01.1980": "SSN: [SSN], born on [BIRTH_DATE]",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
        "She lives at 12 Made Up Street.": "She lives at [ADDRESS].",
        "1.2.3.4@host.example wrote": "[EMAIL] wrote",
        **{text: text for text in clean_texts},
    }
    docs_df = documents(spark, enumerate(expected))
    redacted_df = redact(docs_df, fit_span_model(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == list(expected.values())
    assert not any(
        operator in get_executed_plan(redacted_df)
        for operator in ("Python", "Pandas", "Exchange")
    )


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    true_reliability = np.array([0.95, 0.8, 0.65])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    has_vote = rng.random((20_000, 3)) < 0.8
    votes = (
        np.where(rng.random((20_000, 3)) < true_reliability, labels, -labels) * has_vote
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliability, prevalence, _ = estimate_reliabilities(
        np.ones((len(counts), 1)), patterns, counts
    )
    assert np.allclose([*reliability, *prevalence], [*true_reliability, 0.3], atol=0.03)


def test_personal_data_query_matches_reference_hashes_counts_and_spans(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(sample_dir, "documents")
    }
    results = queries.personal_data(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_base_spans(texts[row.doc_id])
        formatted_spans, kind_counts = [":".join(map(str, s)) for s in spans], Counter(
            s[0] for s in spans
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            kind_counts[k] for k in BASE_PATTERNS
        ]
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("secret")
        ] == formatted_spans


def test_empty_input_returns_no_rows(spark):
    assert row_counter(find_personal_data(documents(spark, []))) == {}
