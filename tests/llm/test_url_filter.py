"""All hosts in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import row_counter, read_input_rows
from vigilake.llm import queries
from vigilake.llm.segmentation import segment_names
from vigilake.llm.url_filter import classify_urls

VOCABULARY = "best online news garden tips win big essex county lucky spin shop".split()


def make_word_counts_df(spark, rows):
    return table(spark, rows, "word string, count long")


def run_url_filter(spark, pages, rules=(), labelled=None):
    return classify_urls(
        with_conflicting_columns(table(spark, pages, "page_id long, url string")),
        table(spark, rules, "host string, path string, verdict string"),
        make_word_counts_df(spark, [(word, 50) for word in VOCABULARY]),
        labelled and table(spark, labelled, "url string, blocked boolean"),
    )


def reference_rule_match(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule and best_rule[2],
    )


def test_viterbi_finds_minimum_cost_segmentation(spark):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    word_counts = {word: rng.randint(1, 99) for word in vocabulary}
    names = {"".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(60)}
    total = 2 + sum(word_counts.values())

    def compute_cost(words) -> float:
        return sum(
            math.log(total / word_counts.get(word, 10.0 ** -len(word)))
            for word in words
        )

    def iter_segmentations(name: str):
        for split_mask in product([False, True], repeat=len(name) - 1):
            boundaries = [
                0,
                *(idx for idx, is_split in enumerate(split_mask, 1) if is_split),
                len(name),
            ]
            yield [name[start:end] for start, end in pairwise(boundaries)]

    names_df = table(
        spark, [(name,) for name in [*names, *names, None, ""]], "name string"
    )
    actual = dict(
        segment_names(
            names_df,
            make_word_counts_df(spark, [*word_counts.items(), (None, 3), ("d", 0)]),
        ).collect()
    )
    assert set(actual) == names
    for name, words in actual.items():
        assert "".join(words) == name
        assert compute_cost(words) == pytest.approx(
            min(map(compute_cost, iter_segmentations(name)))
        )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    urls = [
        "HTTP://A.Example.ORG/en/12?x#y",
        "http://example.org/EN/1",
        "http://org/",
        "x://org",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://a.com/de",
        "x://a.com:80/de/",
        "x://É.com/fr/",
    ]
    urls += [
        "http://a.com?/de/",
        "/?to=http://a.com/de/\n",
        "://",
        "a.org/",
        "",
        None,
        None,
    ]
    urls += [f"http://{'a.' * 3_000}com/de/{'ab' * 5_000}%zz"]
    pages = [(n if n else None, url) for n, url in enumerate(urls)] * 2
    result_df = run_url_filter(spark, pages, [*rules, *rules, ("org", None, "block")])
    rule_matches = [
        (page_id, *reference_rule_match(url, rules)) for page_id, url in pages
    ]
    expected = Counter((*match[:-1], match[-1] or "allow") for match in rule_matches)
    assert (
        row_counter(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_seed_words_are_found_inside_names_but_not_inside_known_words(spark):
    benign_urls = [
        f"http://{a}{b}.test/tips" for a, b in product(VOCABULARY[:4], repeat=2)
    ]
    urls = [
        "x://bestonlinecasino.test/",
        "x://news.test/winbig%70oker",
        "x://essexcounty.test/",
    ]
    results = (
        run_url_filter(spark, enumerate(urls + benign_urls))
        .orderBy("page_id")
        .collect()
    )
    expected_words = ["best online casino", "news win big poker", "essex county"]
    assert [row.words for row in results[:3]] == expected_words
    assert [row.page_id for row in results if row.verdict == "block"] == [0, 1]


def test_trains_multinomial_naive_bayes_on_provided_labels(spark):
    labelled = [
        ("x://luckyspin.a/", True),
        ("x://gardenshop.a/", False),
        ("x://news.a/", False),
    ]
    pages = [(1, "x://spinspinshop.b/county"), (2, "x://gardennews.b/")]
    result_df = run_url_filter(
        spark, pages, labelled=[*labelled, (None, True), ("x://tips.a/", None)]
    )
    spin_ratio = (1.1 / 2.5) / (0.1 / 3.5)
    shop_ratio = (0.1 / 2.5) / (1.1 / 3.5)
    first, second = result_df.orderBy("page_id").collect()
    assert first.log_odds == pytest.approx(
        math.log(spin_ratio * spin_ratio * shop_ratio / 2)
    )
    assert (first.verdict, second.verdict) == ("block", "allow")


def test_url_verdicts_query_applies_rules_then_blocks_only_suspicious_hosts(
    spark, sample_dir
):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    expected = Counter()
    for page in read_input_rows(sample_dir, "pages"):
        host, path, rule, verdict = reference_rule_match(page["url"], rules)
        fallback_verdict = (
            "block" if re.search("casino|pills|adult|bets|ads-|spam", host) else "allow"
        )
        expected[page["page_id"], host, path, rule, verdict or fallback_verdict] += 1
    result_df = queries.url_verdicts(spark, sample_dir)
    assert (
        row_counter(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).isEmpty()
