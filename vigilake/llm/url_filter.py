"""Rule-based URL filtering with a naive Bayes fallback over segmented host and path words.

URLs with the same alphabetic tokens share a ``wording`` key. Each distinct key is segmented,
counted and scored once, so a host with a third of all pages skews neither the tasks nor the model.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import skew_aware_join, materialize_for_join, materialize
from vigilake.llm.segmentation import segment_names

ALLOW, BLOCK = "allow", "block"

# Seed words, by topic, used to label URLs as blocked when no labelled data is provided.
SEED_WORDS = {
    "adult": ["adult", "escort", "porn", "sex", "xxx"],
    "advertising": ["ads", "adserver", "popunder"],
    "fraud": ["malware", "phishing", "scam", "spam"],
    "gambling": [
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "poker",
        "roulette",
    ],
    "pharmacy": ["cialis", "pills", "viagra"],
    "piracy": ["keygen", "torrent", "warez"],
}

_ALL_SEED_WORDS = [word for words in SEED_WORDS.values() for word in words]
_SMOOTHING = 0.1
# DNS labels have at most 63 characters; longer path tokens are segmented in chunks.
_NAME_PATTERN = r"\p{L}{1,63}"


def _parse_urls(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract ``host``, ``path`` and ``wording`` (their alphabetic tokens, excluding the TLD)."""
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed = urls.select(*passthrough_cols, host.alias("host"), path.alias("path"))
    url_text = F.concat_ws(
        " ",
        F.regexp_replace("host", r"\.[^.]*$", ""),
        F.coalesce(F.try_url_decode("path"), "path"),
    )
    tokens = F.regexp_extract_all(F.lower(url_text), F.lit(_NAME_PATTERN), 0)
    return parsed.withColumn("wording", F.array_join(tokens, " "))


def _tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``wording`` into ``words``, adding the seed words to the vocabulary."""
    seed_counts = urls.sparkSession.range(1).select(
        F.explode(F.lit(_ALL_SEED_WORDS)), F.lit(1)
    )
    distinct_texts = materialize(urls.select("wording").distinct())
    tokens = distinct_texts.select(
        "wording", F.posexplode(F.split("wording", " ")).alias("place", "name")
    )
    segmented = segment_names(
        tokens, word_counts.select("word", "count").union(seed_counts)
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    grouped = skew_aware_join(tokens, segmented, "name").groupBy("wording")
    return materialize(grouped.agg(F.flatten(ordered_words).alias("words")))


def fit_naive_bayes(examples: DataFrame) -> tuple[float, DataFrame]:
    """Fit multinomial naive Bayes to rows of ``words`` and ``blocked``.

    Returns the prior log odds of blocking and the log-likelihood ratio (``weight``) of each
    ``word``. If either class has no examples, the prior and all weights are 0.
    """
    classes = {"blocked": F.col("blocked"), "allowed": ~F.col("blocked")}
    class_count_exprs = [
        F.count_if(condition).alias(label) for label, condition in classes.items()
    ]
    occurrences = examples.select("blocked", F.explode("words").alias("word"))
    counts = materialize(occurrences.groupBy("word").agg(*class_count_exprs))
    n_blocked, n_allowed = examples.agg(*class_count_exprs).first()
    if not (n_blocked and n_allowed):
        return 0.0, counts.select("word", F.lit(0.0).alias("weight"))
    totals = counts.agg(
        *[F.sum(F.col(label) + _SMOOTHING).alias(label) for label in classes]
    ).first()
    log_p_blocked, log_p_allowed = (
        F.log((F.col(label) + _SMOOTHING) / totals[label]) for label in classes
    )
    weights = counts.select("word", (log_p_blocked - log_p_allowed).alias("weight"))
    return math.log(n_blocked / n_allowed), weights


def _score_urls(
    urls: DataFrame, word_counts: DataFrame, labelled: DataFrame | None
) -> DataFrame:
    """Return the ``words`` and the ``log_odds`` of blocking for each non-empty ``wording``."""
    if labelled is None:
        tokens = _tokenize_urls(urls, word_counts)
        examples = tokens.withColumn(
            "blocked", F.arrays_overlap("words", F.lit(_ALL_SEED_WORDS))
        )
    else:
        labels = _parse_urls(labelled.dropna(subset="blocked"), "blocked").select(
            "wording", "blocked"
        )
        tokens = _tokenize_urls(
            urls.select("wording").union(labels.select("wording")), word_counts
        )
        examples = tokens.join(labels.distinct(), "wording")
    prior, weights = fit_naive_bayes(examples)
    weighted_words = skew_aware_join(
        tokens.select("wording", F.explode("words").alias("word")), weights, "word"
    )
    evidence = weighted_words.groupBy("wording").agg(F.sum("weight").alias("evidence"))
    log_odds = F.round(prior + F.coalesce("evidence", F.lit(0.0)), 9).alias("log_odds")
    return tokens.join(evidence, "wording", "left").select("wording", "words", log_odds)


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` and its parent domains, highest priority first."""
    depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    hosts = urls.select("host").distinct()
    suffixes = hosts.withColumn("depth", F.explode(F.slice(depths, 1, max_depth)))
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    rule_text = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_text), "verdict", rule_text.alias("rule"), "path"
    ).alias("rule")
    valid_rules = rules.dropna(subset=["host", "path", "verdict"])
    domain_rules = valid_rules.select(F.col("host").alias("domain"), rule)
    matched_rules = suffixes.select("host", domain.alias("domain")).join(
        domain_rules, "domain"
    )
    sorted_rules = F.sort_array(F.collect_set("rule"), asc=False)
    return matched_rules.groupBy("host").agg(sorted_rules.alias("rules"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``log_odds``.

    ``rules`` has a lower-case ``host``, a ``path`` and a ``verdict``. A rule matches its host and
    all subdomains by path prefix. The longest match takes precedence, ties resolve to blocking,
    and rules with nulls are ignored. Unmatched URLs are blocked if their log odds are positive.
    ``word_counts`` is the unigram model for word segmentation. The classifier is trained on
    ``labelled`` rows of ``url`` and ``blocked``. If omitted, it is trained on all pages, labelling
    those with a seed word as blocked, and so learns the words that co-occur with the seeds.

    A URL that is null or lacks ``://`` has an empty host and path. Like any URL without letters,
    it has no words and is allowed. Duplicate rows and null ids are preserved, extra columns are
    ignored, and empty input produces empty output.
    """
    urls = _parse_urls(pages, "page_id")
    scores = materialize_for_join(_score_urls(urls, word_counts, labelled))
    host_rules = materialize_for_join(_rules_by_host(urls, rules))
    joined = skew_aware_join(
        skew_aware_join(urls, host_rules, "host", "left"), scores, "wording", "left"
    )
    best_rule = F.get(
        F.filter("rules", lambda rule: F.startswith("path", rule["path"])), 0
    )
    model_verdict = F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    return joined.withColumn("winner", best_rule).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", model_verdict).alias("verdict"),
        F.coalesce(F.array_join("words", " "), F.lit("")).alias("words"),
        "log_odds",
    )
