"""Report count time series and spike detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vigilake.frames import (
    skew_aware_join,
    materialize_for_join,
    with_row_number_per_key,
    materialize,
    union_by_name,
)
from vigilake.functions.text import has_value
from vigilake.names import REPORT_KEY
from vigilake.operators.metrics import Filter, select_events
from vigilake.operators.notice import with_disclaimer
from vigilake.operators.star import Star, select_primary_device, deduplicate_problems

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def _period_start(period: str) -> Column:
    if period not in MONTHS_PER_PERIOD:
        raise ValueError(
            f"unknown period {period!r}; choose from {', '.join(MONTHS_PER_PERIOD)}"
        )
    return F.trunc("date_received", period).alias(f"{period}_start")


def _trailing_window(series_keys: list[str], period: str, baseline: int) -> WindowSpec:
    """Return a range window over the preceding ``baseline`` calendar periods.

    Empty periods contribute nothing to a sum, so no gap filling is needed.
    """
    period_col = f"{period}_start"
    window = Window.partitionBy(*series_keys).orderBy(
        F.year(period_col) * 12 + F.month(period_col)
    )
    return window.rangeBetween(-baseline * MONTHS_PER_PERIOD[period], -1)


def compute_product_code_trend(
    star: Star, period: str = "quarter", device_filter: Filter | None = None
) -> DataFrame:
    """Count distinct reports per product code and period: overall, by event type and by problem."""
    group_keys = ["product_code", f"{period}_start"]
    events = (
        select_events(star, [device_filter] if device_filter else [], ["product_code"])
        .where(has_value("product_code") & F.isnotnull("date_received"))
        .select(REPORT_KEY, "product_code", _period_start(period), "event_type")
        .distinct()
    )
    joined = skew_aware_join(events, deduplicate_problems(star), REPORT_KEY, "left")
    categories = [
        F.lit(None).cast("string").alias("all"),
        "event_type",
        F.col("device_problem").alias("problem"),
    ]
    return (
        joined.unpivot([REPORT_KEY, *group_keys], categories, "breakdown", "category")
        .where((F.col("breakdown") != "problem") | F.isnotnull("category"))
        .groupBy(*group_keys, "breakdown", "category")
        .agg(F.count_distinct(REPORT_KEY).alias("distinct_reports"))
    )


def detect_spikes(
    star: Star, period: str = "month", baseline: int = 12, threshold: float = 3.0
) -> DataFrame:
    """Detect spikes in report counts per product code and per problem using a rolling z-score.

    Each period's distinct report count is compared with the preceding ``baseline`` periods,
    counting empty periods as 0. The standard deviation is floored at 1 so that a single
    report in a sparse series is not flagged.
    """
    if baseline < 2:
        raise ValueError("the baseline needs at least two periods")
    period_col = f"{period}_start"
    report_periods = (
        star.events.select(REPORT_KEY, _period_start(period)).dropna().distinct()
    )
    series = union_by_name(
        df.select(
            REPORT_KEY,
            F.lit(kind).alias("series_kind"),
            F.col(value_col).alias("series_value"),
        )
        for kind, value_col, df in (
            ("product_code", "product_code", select_primary_device(star.devices)),
            ("problem", "device_problem", deduplicate_problems(star)),
        )
    )
    # Both sides of the join are deduplicated, so a report counts once per series and period.
    counts = (
        series.where(has_value("series_value"))
        .join(report_periods, REPORT_KEY)
        .groupBy("series_kind", "series_value", period_col)
        .agg(F.count("*").alias("reports"))
    )

    baseline_window = _trailing_window(
        ["series_kind", "series_value"], period, baseline
    )
    report_count = F.col("reports").cast("double")
    total = F.coalesce(F.sum(report_count).over(baseline_window), F.lit(0.0))
    sum_of_squares = F.coalesce(
        F.sum(report_count * report_count).over(baseline_window), F.lit(0.0)
    )
    variance = (baseline * sum_of_squares - total * total) / (baseline * (baseline - 1))
    z_score = (report_count - F.col("baseline_mean")) / F.greatest(
        "baseline_sd", F.lit(1.0)
    )
    return (
        counts.withColumns(
            {
                "baseline_mean": total / baseline,
                "baseline_sd": F.sqrt(F.greatest(variance, F.lit(0.0))),
            }
        )
        .withColumn("z_score", z_score)
        .where(F.round("z_score", 6) >= threshold)
    )


def _get_driver_values(star: Star, product_codes: DataFrame) -> DataFrame:
    """Return the distinct brands, lots and problems per report for the given product codes."""
    primary_devices = materialize(
        select_primary_device(star.devices).join(
            product_codes, "product_code", "left_semi"
        )
    )
    reports = primary_devices.select(REPORT_KEY, "product_code")
    lots = star.devices.select(REPORT_KEY, "product_code", "lot_number").distinct()
    driver_sources = {
        "brand": (primary_devices, "brand_name"),
        "lot": (lots.join(reports, reports.columns, "left_semi"), "lot_number"),
        "problem": (
            deduplicate_problems(star).join(reports, REPORT_KEY),
            "device_problem",
        ),
    }
    return union_by_name(
        df.where(has_value(value_col)).select(
            *reports.columns,
            F.lit(kind).alias("driver_kind"),
            F.col(value_col).alias("driver_value"),
        )
        for kind, (df, value_col) in driver_sources.items()
    )


def rank_spike_drivers(
    star: Star, period: str = "month", baseline: int = 12, threshold: float = 3.0
) -> DataFrame:
    """Rank the brands, lots and problems reported in each product code spike.

    Within each spike and driver kind, values are ranked by how far their report count exceeds
    their own mean over the preceding ``baseline`` periods. ``star`` must include device lot numbers.
    """
    period_col = f"{period}_start"
    spike_keys = ["product_code", period_col]
    series_keys = ["product_code", "driver_kind", "driver_value"]
    product_spikes = detect_spikes(star, period, baseline, threshold).where(
        "series_kind = 'product_code'"
    )
    spikes = materialize(
        product_spikes.select("series_value", period_col, "reports").toDF(
            *spike_keys, "spike_reports"
        )
    )
    driver_values = _get_driver_values(
        star, materialize_for_join(spikes.select("product_code").distinct())
    )
    report_periods = (
        star.events.select(REPORT_KEY, _period_start(period)).dropna().distinct()
    )
    baseline_total = F.sum("reports").over(
        _trailing_window(series_keys, period, baseline)
    )
    drivers = materialize(
        driver_values.join(report_periods, REPORT_KEY)
        .groupBy(*series_keys, period_col)
        .agg(F.count("*").alias("reports"), F.min(REPORT_KEY).alias(REPORT_KEY))
        .withColumn("baseline_reports", F.coalesce(baseline_total, F.lit(0)))
        .join(spikes, spike_keys)
        .withColumn("list", F.to_json(F.struct(*spike_keys, "driver_kind")))
    )
    excess = baseline * F.col("reports") - F.col("baseline_reports")
    ranked = with_row_number_per_key(
        drivers, "list", [excess.desc(), "driver_value"], "place", "list_size"
    )
    return with_disclaimer(
        ranked.select(
            *spike_keys,
            "spike_reports",
            "driver_kind",
            "driver_value",
            F.col("place").cast("int"),
            "reports",
            "baseline_reports",
            REPORT_KEY,
        )
    )


def compute_quarterly_growth(events: DataFrame) -> DataFrame:
    """Return quarterly report counts and quarter-over-quarter change, including empty quarters.

    The unpartitioned windows are safe because their input is bounded at one row per quarter.
    """
    window = Window.orderBy("quarter_start")
    quarter = F.col("quarter_start")
    gap_end = F.coalesce(F.add_months(F.lead(quarter).over(window), -3), quarter)
    gap_length = (F.months_between(gap_end, quarter) / 3).cast("int")
    quarterly_counts = (
        events.where(F.isnotnull("date_received"))
        .groupBy(_period_start("quarter"))
        .count()
        .withColumn("gap", gap_length)
        .select("*", F.explode(F.sequence(F.lit(0), "gap")).alias("step"))
        .select(
            F.add_months(quarter, 3 * F.col("step")).alias("quarter_start"),
            F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("mdr_count"),
        )
    )
    previous_count = F.lag("mdr_count").over(window)
    change = F.col("mdr_count") - previous_count
    return quarterly_counts.select(
        "*",
        change.alias("change"),
        F.try_divide(100 * change, previous_count).alias("pct_change"),
        F.sum("mdr_count").over(window).alias("running_total"),
    )
