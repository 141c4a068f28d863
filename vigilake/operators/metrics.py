"""The metric model: six metrics that can be sliced by thirteen dimensions without fan-out."""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import skew_aware_join, nulls_last, union_by_name
from vigilake.functions.text import contains_ignore_case
from vigilake.names import REPORT_KEY
from vigilake.operators.star import (
    REPORT_DIMENSIONS,
    Star,
    deduplicate_problems,
    event_star,
)

# Lags outside this range are data entry errors, excluded from the mean but not from the counts.
PLAUSIBLE_LAG_DAYS = (0, 3650)

EVENT_METRICS: dict[str, Callable[[], Column]] = {
    "report_count": lambda: F.count(REPORT_KEY),
    "death_count": lambda: F.count_if(F.col("event_type") == "Death"),
    "injury_count": lambda: F.count_if(F.col("event_type") == "Injury"),
    "malfunction_count": lambda: F.count_if(F.col("event_type") == "Malfunction"),
    "avg_reporting_lag": lambda: F.avg(_plausible_lag()),
}
EVENT_COUNTS = ("report_count", "death_count", "injury_count", "malfunction_count")
PROBLEM_METRIC = "affected_report_count"
PROBLEM_DIMENSION = "device_problem"

METRICS = (*EVENT_METRICS, PROBLEM_METRIC)
DIMENSIONS = (*REPORT_DIMENSIONS, PROBLEM_DIMENSION)


def _plausible_lag() -> Column:
    lag = F.col("reporting_lag_days")
    return F.when(lag.between(*PLAUSIBLE_LAG_DAYS), lag)


def build_event_aggregates(names: Iterable[str] = EVENT_METRICS) -> list[Column]:
    """Return aggregate expressions for the named event metrics."""
    return [EVENT_METRICS[name]().alias(name) for name in names]


@dataclass(frozen=True)
class Filter:
    """A predicate and the dimensions it references, which determine the tables to join."""

    dimensions: tuple[str, ...]
    condition: Column


def dimension_filter(dimension: str, *values: Any) -> Filter:
    """Match rows where the dimension equals one of the values."""
    return Filter((dimension,), F.col(dimension).isin(*values))


def between(dimension: str, low: Any, high: Any) -> Filter:
    """Match rows where the dimension is between ``low`` and ``high``, inclusive."""
    return Filter((dimension,), F.col(dimension).between(low, high))


def device_name_filter(substring: str) -> Filter:
    """Match reports whose primary device's brand or generic name contains the substring."""
    condition = contains_ignore_case("brand_name", substring) | contains_ignore_case(
        "generic_name", substring
    )
    return Filter(("brand_name", "generic_name"), condition)


def product_code_filter(product_code: str) -> Filter:
    """Match reports whose primary device has the given product code."""
    return dimension_filter("product_code", product_code)


def _combine_filters(filters: Iterable[Filter]) -> Column:
    return reduce(operator.and_, (f.condition for f in filters), F.lit(True))


def select_events(
    star: Star, where: Sequence[Filter], dimensions: Iterable[str] = ()
) -> DataFrame:
    """Return the events that match all filters, with the requested and filtered dimensions."""
    required_dimensions = {*dimensions, *(name for f in where for name in f.dimensions)}
    return event_star(star, required_dimensions).where(_combine_filters(where))


def query_metrics(
    star: Star,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Sequence[Filter] = (),
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Compute metrics by dimensions, each metric at its own grain.

    A filter on ``device_problem`` selects reports with a matching problem, without fan-out.
    ``order_by`` lists result columns; prefix a name with '-' to sort descending. The dimensions
    break ties, so ``limit`` is deterministic.
    """
    _validate_request(metrics, dimensions, where, order_by, limit)
    problem_filters = [f for f in where if PROBLEM_DIMENSION in f.dimensions]
    event_filters = [f for f in where if PROBLEM_DIMENSION not in f.dimensions]
    df = select_events(star, event_filters, dimensions)
    affected_count = F.count_distinct("_citing_key")

    if PROBLEM_DIMENSION in dimensions:
        dimensions_df = df.select(
            REPORT_KEY, *(d for d in dimensions if d != PROBLEM_DIMENSION)
        )
        df = deduplicate_problems(star).where(_combine_filters(problem_filters))
        if event_filters or len(dimensions) > 1:
            join_type = "inner" if event_filters else "left"
            df = skew_aware_join(df, dimensions_df.distinct(), REPORT_KEY, join_type)
        # Both sides are deduplicated, so a report appears at most once per group.
        affected_count = F.count(REPORT_KEY)
    elif problem_filters or PROBLEM_METRIC in metrics:
        matching_keys = (
            star.problems.where(_combine_filters(problem_filters))
            .select(REPORT_KEY)
            .distinct()
        )
        matching_keys = matching_keys.withColumn("_citing_key", F.col(REPORT_KEY))
        df = skew_aware_join(
            df, matching_keys, REPORT_KEY, "inner" if problem_filters else "left"
        )

    aggregates = {**EVENT_METRICS, PROBLEM_METRIC: lambda: affected_count}
    result = df.groupBy(*dimensions).agg(
        *[aggregates[name]().alias(name) for name in metrics]
    )
    if dimensions and (order_by or limit is not None):
        result = result.orderBy(*map(_sort_key, order_by), *nulls_last(*dimensions))
    return result if limit is None else result.limit(limit)


def _sort_key(name: str) -> Column:
    return (
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
    )


def _validate_request(
    metrics: Sequence[str],
    dimensions: Sequence[str],
    where: Sequence[Filter],
    order_by: Sequence[str],
    limit: int | None,
) -> None:
    columns = [*dimensions, *metrics]
    filter_dimensions = [name for f in where for name in f.dimensions]
    for kind, requested, known in (
        ("metric", metrics, METRICS),
        ("dimension", [*dimensions, *filter_dimensions], DIMENSIONS),
        ("sort column", [name.removeprefix("-") for name in order_by], columns),
    ):
        if unknown := [name for name in requested if name not in known]:
            raise ValueError(
                f"unknown {kind} {unknown[0]!r}; choose from {', '.join(known)}"
            )
    if not metrics or len(set(columns)) < len(columns):
        raise ValueError("ask for at least one metric, and for each column once")
    if limit is not None and limit < 0:
        raise ValueError("the limit must not be negative")
    if PROBLEM_DIMENSION in dimensions and any(
        name in EVENT_METRICS for name in metrics
    ):
        raise ValueError(
            f"an event metric by {PROBLEM_DIMENSION} would count a report once per problem; "
            f"use {PROBLEM_METRIC}, or filter on the problem instead"
        )
    if any(PROBLEM_DIMENSION in f.dimensions and len(f.dimensions) > 1 for f in where):
        raise ValueError(f"a filter on {PROBLEM_DIMENSION} can read no other dimension")


def compute_metrics_by_dimension(star: Star) -> DataFrame:
    """Compute the event metrics for every report dimension, plus a grand total, in one pass."""
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            value.cast("string").alias("dimension_value"),
        )
        for name, value in {
            "all": F.lit(None),
            **{d: F.col(d) for d in REPORT_DIMENSIONS},
        }.items()
    ]
    df = event_star(star).select("*", F.inline(F.array(*dimension_structs)))
    # A placeholder row of nulls affects no metric, but ensures a grand total row for empty input.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("dimension")
    )
    return (
        union_by_name([df, placeholder_df])
        .groupBy("dimension", "dimension_value")
        .agg(*build_event_aggregates())
    )
