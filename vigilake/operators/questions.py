"""Aggregate queries for common analyst questions about a device type.

Build a ``device_filter`` with ``metrics.device_name_filter`` or ``metrics.product_code_filter``.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import first_per_key, with_row_number_per_key, top
from vigilake.functions.text import has_value
from vigilake.names import REPORT_KEY
from vigilake.operators.metrics import (
    EVENT_COUNTS,
    PROBLEM_METRIC,
    Filter,
    between,
    dimension_filter,
    query_metrics,
    select_events,
)
from vigilake.operators.star import Star


def _known(dimension: str) -> Filter:
    return Filter((dimension,), has_value(dimension))


def get_lookback_start_date(years: int, as_of: date) -> date:
    """Return the inclusive start date of a lookback window of ``years`` ending on ``as_of``."""
    if years < 1:
        raise ValueError("the period must be at least one year")
    year = as_of.year - years
    day = min(as_of.day, calendar.monthrange(year, as_of.month)[1])
    return date(year, as_of.month, day) + timedelta(days=1)


def count_recent_events(
    star: Star, device_filter: Filter, event_type: str, years: int, as_of: date
) -> DataFrame:
    """Count a device's reports of one event type received within the lookback window."""
    start_date = get_lookback_start_date(years, as_of)
    filters = [
        device_filter,
        dimension_filter("event_type", event_type),
        between("date_received", start_date, as_of),
    ]
    return select_events(star, filters).agg(
        F.lit(start_date).alias("from_date"),
        F.lit(as_of).alias("to_date"),
        F.count("*").alias("report_count"),
        F.count_distinct(REPORT_KEY).alias("distinct_reports"),
    )


def count_events_by_year(star: Star, device_filter: Filter) -> DataFrame:
    """Count a device's death, injury and malfunction reports per year received."""
    return query_metrics(star, EVENT_COUNTS, ["report_year"], [device_filter])


def rank_manufacturers(star: Star, device_filter: Filter, k: int = 10) -> DataFrame:
    """Return a device's top ``k`` manufacturers by report count."""
    filters = [device_filter, _known("manufacturer_name")]
    counts = query_metrics(star, EVENT_COUNTS, ["manufacturer_name"], filters)
    return top(counts, [F.desc("report_count"), "manufacturer_name"], k)


def rank_problems(star: Star, device_filter: Filter, k: int = 10) -> DataFrame:
    """Return a device's top ``k`` coded problems by distinct report count."""
    filters = [device_filter, _known("device_problem")]
    counts = query_metrics(star, [PROBLEM_METRIC], ["device_problem"], filters)
    return top(counts, [F.desc(PROBLEM_METRIC), "device_problem"], k)


def compare_devices(star: Star, device_filter: Filter | None = None) -> DataFrame:
    """Compare event counts and the top problem across brands that share a product code."""
    brand_keys = ["product_code", "brand_name"]
    filters = [*map(_known, brand_keys), *([device_filter] if device_filter else [])]

    counts = query_metrics(star, EVENT_COUNTS, brand_keys, filters)
    rank_order = [F.desc("report_count"), "brand_name"]
    ranked_brands = with_row_number_per_key(
        counts, "product_code", rank_order, "brand_rank", "brands"
    )
    ranked_brands = ranked_brands.where(F.col("brands") > 1)

    problem_counts = query_metrics(
        star,
        [PROBLEM_METRIC],
        [*brand_keys, "device_problem"],
        [*filters, _known("device_problem")],
    )
    top_problems = first_per_key(
        problem_counts, brand_keys, [F.desc(PROBLEM_METRIC), "device_problem"]
    )
    return ranked_brands.join(top_problems, brand_keys, "left").select(
        *brand_keys,
        F.col("brand_rank").cast("int"),
        *EVENT_COUNTS,
        F.col("device_problem").alias("top_problem"),
        F.coalesce(PROBLEM_METRIC, F.lit(0)).alias("top_problem_reports"),
    )
