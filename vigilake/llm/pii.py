"""Weakly supervised PII detection, using built-in Spark functions for all row-level work.

Regexes extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts each combination of votes and shape features over the whole corpus. From this small table,
expectation-maximisation estimates each labeler's reliability (Dawid and Skene, 1979). Its soft
labels train a logistic span classifier (Ratner et al., 2016), which runs as a column expression.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import materialize
from vigilake.llm.common import select_id_and_text, prefix_scan
from vigilake.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from vigilake.llm.regression import fit_logistic, sigmoid

_CONTEXT_CHARACTERS = 40
_EM_STEPS = 100
# Prior pseudo-counts for each labeler: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RELIABILITY_RANGE = (0.55, 0.98)
# Keep prevalence below 0.5 so that a span needs at least one positive vote.
_PREVALENCE_RANGE = (0.25, 0.4)
_SHAPE_FEATURES = ("is_assigned", "is_glued", "is_monotonous")


class SpanModel(NamedTuple):
    """Each labeler's reliability, and the classifier's bias per kind and weight per feature."""

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]


def _extract_shape_features(value: Column, left_context: Column) -> list[Column]:
    return [
        left_context.rlike(r"""[=:] ?["']?\z""").cast("int"),
        left_context.rlike(r"[\w/]\z").cast("int"),
        (F.size(F.array_distinct(F.split(value, ""))) < 4).cast("int"),
    ]


def _build_candidates(
    kind_id: int, kind: PiiKind, matches: Column, gaps: Column
) -> Column:
    """Build candidate spans and their features, using cumulative match and gap lengths as offsets."""
    lengths = F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))

    def build_candidate(end: Column, i: Column) -> Column:
        value = matches[i]
        left_context = F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS))
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(kind_id).alias("kind"),
            end.alias("end"),
            F.array(
                *kind.votes(value, left_context),
                *_extract_shape_features(value, left_context),
            ).alias("features"),
        )

    return F.when(
        F.size(matches) > 0,
        F.transform(prefix_scan(lengths, lambda a, b: a + b), build_candidate),
    )


def _with_candidates(rows: DataFrame, text: Column) -> DataFrame:
    """Add a ``candidates`` column of spans sorted by start and then kind, without a shuffle."""
    match_exprs, gap_exprs, candidates = {}, {}, []
    for kind_id, kind in enumerate(PII_KINDS):
        matches_col = f"{kind.name}_matches"
        gaps_col = f"{kind.name}_gaps"
        may_match = reduce(or_, map(text.contains, kind.needs), F.lit(not kind.needs))
        match_exprs[matches_col] = F.when(
            may_match, F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        )
        gap_exprs[gaps_col] = F.when(
            F.size(matches_col) > 0, F.split(text, kind.pattern)
        )
        candidates.append(
            _build_candidates(kind_id, kind, F.col(matches_col), F.col(gaps_col))
        )
    sorted_candidates = F.sort_array(F.flatten(F.array_compact(F.array(*candidates))))
    matched = rows.withColumns(match_exprs).withColumns(gap_exprs)
    return matched.select(*rows.columns, sorted_candidates.alias("candidates"))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability, each kind's prevalence and each pattern's posterior.

    ``kinds`` is one-hot encoded, with one column per kind. Assumes that labeler errors are
    independent and that abstentions carry no information.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    prevalence = np.full(kinds.shape[1], _PREVALENCE_RANGE[1])
    for _ in range(_EM_STEPS):
        posterior = sigmoid(kinds @ _logit(prevalence) + votes @ _logit(reliability))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_votes = counts @ (votes != 0)
        reliability = ((n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES)).clip(
            *_RELIABILITY_RANGE
        )
        positive_rate = ((counts * posterior) @ kinds + 1) / (counts @ kinds + 2)
        prevalence = positive_rate.clip(*_PREVALENCE_RANGE)
    return reliability, prevalence, posterior


def _fit_from_candidates(candidates: DataFrame) -> SpanModel:
    """Fit the model to feature pattern counts. Each kind has at most 3^3 * 2^3 patterns."""
    patterns = (
        candidates.select(F.inline("candidates")).groupBy("kind", "features").count()
    )
    rows = sorted(
        [kind, count, *features] for kind, features, count in patterns.collect()
    )
    table = np.array(rows, np.int64).reshape(
        -1, 2 + len(LABELERS) + len(_SHAPE_FEATURES)
    )
    kinds = np.eye(len(PII_KINDS))[table[:, 0]]
    counts = table[:, 1]
    features = table[:, 2:]
    votes = features[:, : len(LABELERS)]
    reliability, prevalence, posterior = estimate_reliabilities(kinds, votes, counts)
    prior = np.concatenate(
        [_logit(prevalence), _logit(reliability), np.zeros(len(_SHAPE_FEATURES))]
    )
    coefficients = fit_logistic(
        np.hstack([kinds, features]), counts * posterior, counts, prior
    ).tolist()
    reliabilities = dict(zip(LABELERS, reliability.tolist()))
    return SpanModel(
        reliabilities, coefficients[: len(PII_KINDS)], coefficients[len(PII_KINDS) :]
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the running maximum of the span end offsets, with a leading 0."""
    return F.array_prepend(prefix_scan(spans["end"], lambda a, b: F.greatest(a, b)), 0)


def _with_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: base-kind candidates that pass validation, and others the classifier accepts."""

    def is_base(span: Column) -> Column:
        return F.lit([kind.base for kind in PII_KINDS])[span["kind"]]

    def is_accepted(span: Column) -> Column:
        terms = (span["features"][i] * weight for i, weight in enumerate(model.weights))
        log_odds = sum(terms, F.lit(model.biases)[span["kind"]])
        return F.when(is_base(span), span["features"][0] > 0).otherwise(log_odds > 0)

    def suppress_if_covered(span: Column, max_end: Column) -> Column:
        kind_name = F.lit([kind.name for kind in PII_KINDS])[span["kind"]].alias("kind")
        output_span = F.struct(
            kind_name, span["start"].alias("start"), span["end"].alias("end")
        )
        return F.when(is_base(span) | (span["end"] > max_end), output_span)

    accepted = F.col("accepted")
    spans = F.array_compact(
        F.zip_with(accepted, _running_max_ends(accepted), suppress_if_covered)
    )
    classified = candidates.withColumn("accepted", F.filter("candidates", is_accepted))
    return classified.withColumn("spans", spans)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Learn the labelers' reliabilities and the classifier from all texts, without labels."""
    return _fit_from_candidates(
        _with_candidates(select_id_and_text(docs), F.col("text"))
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, fitting a model if none is provided.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted
    by start, then in ``PII_KINDS`` order. Email, IP, card and phone spans that pass validation
    are always kept, even if they overlap; the classifier adds the other kinds, unless earlier
    spans cover them. Null and empty texts have no spans. Duplicate rows and null ids pass through,
    and other columns are ignored. Runtime is nearly linear in the text length.
    """
    candidates = _with_candidates(select_id_and_text(docs), F.col("text")).drop("text")
    if model is None:
        candidates = materialize(candidates)
        model = _fit_from_candidates(candidates)
    return _with_spans(candidates, model).select("doc_id", "spans")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, keeping other columns.

    Overlapping spans are merged and take the first span's kind. A null text stays null.
    """
    text = F.col("row.text")
    spans = F.col("spans")
    max_ends = F.col("reached")
    rows = _with_spans(
        _with_candidates(docs.select(F.struct("*").alias("row")), text), model
    )
    has_spans = F.size(spans) > 0
    rows = rows.withColumns(
        {
            "reached": _running_max_ends(spans),
            "letters": F.when(has_spans, F.split(text, "")),
        }
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("letters", start + 1, end - start), "")

    def mask_span(span: Column, i: Column) -> Column:
        mask = F.format_string("[%s]", F.upper(span["kind"]))
        is_disjoint = span["start"] >= max_ends[i]
        return F.when(
            is_disjoint, F.concat(slice_text(max_ends[i], span["start"]), mask)
        )

    suffix = slice_text(F.element_at(max_ends, -1), F.size("letters"))
    redacted = F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)
    row = F.col("row").withField("text", F.when(has_spans, redacted).otherwise(text))
    return rows.select(row.alias("row")).select("row.*")
