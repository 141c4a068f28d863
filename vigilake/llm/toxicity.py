"""Toxicity scoring using a weighted grammar with a learned insult lexicon and calibration."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.frames import first_per_key, take_ordered, materialize_for_join
from vigilake.llm.batches import Ragged, WordCache, Words, rebatch_by_text_size
from vigilake.llm.common import select_id_and_text, broadcast_worker_factory
from vigilake.llm.regression import fit_logistic
from vigilake.llm.toxicity_grammar import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    Symbol,
    build_abuse_grammar,
    build_lexicon,
    text_to_symbols,
)
from vigilake.sources.paths import stage_to_parquet

THRESHOLD = 0.7

# Minimum occurrences in toxic texts, and minimum z-score against the base rate, for an insult.
_MIN_SUPPORT = 3
_MIN_Z_SCORE = 4.0
_MILD_PRECISION, _FULL_PRECISION = 0.6, 0.75
# An insult must reach this fraction of the top candidate's support in at least one toxic text.
_MIN_RATIO_TO_BEST = 0.4
# A stem is redundant if a single longer entry accounts for this fraction of its support.
_REDUNDANCY_THRESHOLD = 0.9


class ToxicityModel(NamedTuple):
    """An insult-to-symbol lexicon and the linear coefficients from ln(1 + evidence) to log odds."""

    insults: Mapping[str, Symbol]
    intercept: float = -3.0
    slope: float = 6.0


class _ClauseScorer:
    """Runs the grammar on clauses that contain an insult or a violent verb; others score 0."""

    def __init__(self, insults: Mapping[str, int]):
        lexicon = build_lexicon(insults)
        self._arcs = build_abuse_grammar()
        self._symbols = WordCache(
            lambda words: pa.array(
                [text_to_symbols(w, lexicon) for w in words], pa.list_(pa.int8())
            )
        )

    def _weight(self, clause: np.ndarray) -> float:
        state, total = 0, 0.0
        for symbol in clause.tolist():
            state, weight = self._arcs[state][symbol]
            total += weight
        return total

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(pc.replace_substring(texts, "\n", " . "))
        symbols, text_starts = words.expanded(self._symbols(words.distinct))
        clause_ends = np.flatnonzero(symbols == Symbol.CLAUSE_END) + 1
        clauses = Ragged(symbols, np.sort(np.concatenate([text_starts, clause_ends])))
        is_trigger = np.isin(
            symbols, [Symbol.INSULT, Symbol.MILD_INSULT, Symbol.VIOLENCE]
        )
        candidate_indices = np.unique(
            np.searchsorted(clauses.offsets, np.flatnonzero(is_trigger), "right") - 1
        )
        weights = np.fromiter(
            map(self._weight, clauses.take(candidate_indices).rows()), float
        )
        text_indices = (
            np.searchsorted(text_starts, clauses.offsets[candidate_indices], "right")
            - 1
        )
        evidence = np.bincount(text_indices, weights, len(texts)).astype(float)
        match_counts = np.bincount(text_indices[weights > 0], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [evidence, match_counts], ["evidence", "n_clauses"]
        )


def _matches(
    spark: SparkSession, insults: Mapping[str, Symbol], text: Column
) -> Column:
    """Return a struct column with each text's total clause weight and matched clause count."""
    get_scorer = broadcast_worker_factory(
        spark, _ClauseScorer, {entry: int(symbol) for entry, symbol in insults.items()}
    )

    @F.arrow_udf("evidence double, n_clauses long")
    def match(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([get_scorer()(batch["text"]) for batch in batches])

    return match(text.cast("string"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts by id hash, then drop most near-duplicates by MinHash and label."""
    valid_labels = labels.where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = take_ordered(
        doc_labels, [F.xxhash64("doc_id"), "doc_id"], sample_size
    )
    texts = (
        select_id_and_text(docs)
        .fillna({"text": ""})
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    shingles = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5)))
    minhash = F.array_min(shingles).alias("family")
    # Word arrays are larger than their texts, so recompute them instead of shuffling them.
    hashed_texts = texts.withColumn("words", words).select(minhash, "toxic", "text")
    sample = first_per_key(hashed_texts, ["family", "toxic"], ["text"])
    return stage_to_parquet(
        sample.withColumn("words", F.array_distinct(words)), "labelled"
    )


def _extract_words_and_stems(sample: DataFrame) -> DataFrame:
    """Explode each text into its distinct words and their stems, repeating a stem for each word."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter("words", lambda word: F.length(word) >= length)
        return F.transform(
            eligible_words,
            lambda w: F.concat(w.substr(1, length), F.lit(STEM_WILDCARD)),
        )

    entries = F.concat("words", *map(extract_stems, STEM_LENGTHS))
    return sample.select("family", "toxic", F.explode(entries).alias("entry"))


def _learn_insults(sample: DataFrame) -> dict[str, Symbol]:
    """Learn the words and stems that predict toxicity.

    A candidate is dropped if every toxic text containing it also has one with much higher support.
    """
    toxic_word_count = F.sum(F.size("words") * F.col("toxic").cast("int"))
    base_rate = sample.agg(
        F.try_divide(toxic_word_count, F.sum(F.size("words")))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    entries = _extract_words_and_stems(sample)
    support = F.col("support")
    frequency = F.col("texts")
    support_counts = (
        entries.where("toxic").groupBy("entry").agg(F.count("*").alias("support"))
    )
    frequent_entries = entries.join(
        materialize_for_join(support_counts.where(support >= _MIN_SUPPORT)), "entry"
    )
    counts = frequent_entries.groupBy("entry", "support").agg(
        F.count("*").alias("texts")
    )
    z_score = (support - frequency * base_rate) / F.sqrt(
        frequency * base_rate * (1 - base_rate)
    )
    candidates = counts.withColumn("precision", support / (frequency + 1)).where(
        (z_score >= _MIN_Z_SCORE)
        & (F.col("precision") >= max(_MILD_PRECISION, (1 + base_rate) / 2))
    )
    max_support = F.max(support).over(Window.partitionBy("family"))
    occurrences = (
        entries.where("toxic")
        .join(materialize_for_join(candidates), "entry")
        .withColumn("best", max_support)
    )
    selected = occurrences.where(support >= _MIN_RATIO_TO_BEST * F.col("best"))
    entry_stats = {
        row.entry: row
        for row in selected.select(*candidates.columns).distinct().collect()
    }
    redundant_stems = {
        stem
        for entry, row in entry_stats.items()
        for stem in (entry[:length] + STEM_WILDCARD for length in STEM_LENGTHS)
        if stem != entry
        and stem in entry_stats
        and row.support >= _REDUNDANCY_THRESHOLD * entry_stats[stem].support
    }
    return {
        entry: (
            Symbol.INSULT
            if entry_stats[entry].precision >= _FULL_PRECISION
            else Symbol.MILD_INSULT
        )
        for entry in sorted(entry_stats.keys() - redundant_stems)
    }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Fit the insult lexicon and score calibration on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Rows where either is null are ignored, and an
    id with conflicting labels is treated as toxic. Without examples of both classes, no insults
    are learned and the model detects only threats.
    """
    sample = _sample_training_data(docs, labels, sample_size)
    model = ToxicityModel(_learn_insults(sample))
    evidence = _matches(docs.sparkSession, model.insults, F.col("text"))["evidence"]
    evidence_bins = sample.select(
        F.round(F.log1p(evidence), 2).alias("level"), "toxic"
    ).groupBy("level")
    bin_counts = evidence_bins.agg(F.count_if("toxic"), F.count("*")).collect()
    log_evidence, positives, totals = (
        np.array(sorted(bin_counts), float).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefficients = fit_logistic(
        features, positives, totals, np.array([model.intercept, model.slope])
    )
    return ToxicityModel(model.insults, *coefficients.tolist())


def _evidence_to_score(model: ToxicityModel, evidence: Column) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * F.log1p(evidence)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and its ``evidence`` and ``n_clauses``.

    Scans every clause of every text, without a shuffle. Null and empty texts score the same as
    texts with no matches. Duplicate rows and null ids pass through, and other columns are ignored.
    """
    matches = _matches(docs.sparkSession, model.insults, F.col("text")).alias("matches")
    score = _evidence_to_score(model, F.col("matches.evidence")).alias("score")
    return select_id_and_text(docs, matches).select("doc_id", score, "matches.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, preserving all columns."""
    matches = _matches(docs.sparkSession, model.insults, F.col("text"))
    return docs.where(_evidence_to_score(model, matches["evidence"]) < threshold)
