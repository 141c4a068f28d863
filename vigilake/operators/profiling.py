"""Data profiling: volumes, distributions, completeness and report structure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import combine_single_rows, union_by_name, top
from vigilake.functions.numbers import percent, rounded_quotient, sum_or_zero
from vigilake.functions.payloads import parse_code_list
from vigilake.functions.text import has_value, fill_blank_label
from vigilake.names import NARRATIVES, REPORT_KEY
from vigilake.operators.curate import CHILD_LISTS
from vigilake.operators.star import Star

# Profiling accepts any lag up to 100 years.
POSSIBLE_LAG_DAYS = (0, 36_500)

# Lower bound of each length bucket. Search starts at 20; the enrichment sample uses 40 to 4,000.
LENGTH_BUCKETS = (0, 20, 40, 100, 250, 500, 1000, 4001)


def count_reports_by_year(
    events: DataFrame, year_range: tuple[int, int] | None = None
) -> DataFrame:
    """Count reports per year received. Passing ``year_range`` also excludes undated reports."""
    if year_range:
        events = events.where(F.col("report_year").between(*year_range))
    return events.groupBy("report_year").agg(F.count("*").alias("mdr_count"))


def count_reports_by_year_and_type(
    events: DataFrame, year_range: tuple[int, int] = (2010, 2026)
) -> DataFrame:
    """Count reports per year and event type."""
    return (
        events.where(F.col("report_year").between(*year_range))
        .groupBy("report_year", fill_blank_label("event_type").alias("event_type"))
        .agg(F.count("*").alias("n"))
    )


def compute_value_distribution(df: DataFrame, *columns: str) -> DataFrame:
    """Return the count and percentage of each value in the given string columns."""
    filled_df = df.select(*[fill_blank_label(name).alias(name) for name in columns])
    counts = (
        filled_df.unpivot([], list(columns), "field_name", "category")
        .groupBy("field_name", "category")
        .agg(F.count("*").alias("n"))
    )
    # Every column has one value per row, so all columns share the same denominator.
    total_count = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", percent(len(columns) * F.col("n"), total_count))


def compute_category_distribution(star: Star) -> DataFrame:
    """Return the distributions of event types, report sources and device classes."""
    event_distribution = compute_value_distribution(
        star.events, "event_type", "report_source_code"
    )
    return union_by_name(
        [event_distribution, compute_value_distribution(star.devices, "device_class")]
    )


def compute_missing_rates(
    df: DataFrame, missing_checks: Mapping[str, Column]
) -> DataFrame:
    """Compute the count and percentage of missing values for each field in one pass."""
    field_counts = [
        F.struct(
            F.lit(name).alias("field_name"), F.count_if(is_missing).alias("missing")
        )
        for name, is_missing in missing_checks.items()
    ]
    counts = df.agg(F.count("*").alias("total"), F.array(*field_counts).alias("cells"))
    pct_missing = percent(F.col("missing"), F.col("total")).alias("pct_missing")
    return counts.select("total", F.inline("cells")).select(
        "field_name", "total", "missing", pct_missing
    )


def compute_field_completeness(star: Star) -> DataFrame:
    """Compute missing-value rates for the main event, device and patient fields."""
    event_checks = {
        "event_type": ~has_value("event_type"),
        "date_received": F.isnull("date_received"),
        "manufacturer_name": F.isnull("manufacturer_name"),
    }
    device_checks = {name: ~has_value(name) for name in ("product_code", "brand_name")}
    patient_checks = {
        "outcome_codes": F.array_size(parse_code_list(F.col("outcome_codes"))) == 0
    }
    return union_by_name(
        [
            compute_missing_rates(star.events, event_checks),
            compute_missing_rates(star.devices, device_checks),
            compute_missing_rates(star.patients, patient_checks),
        ]
    )


def compute_device_cardinality(devices: DataFrame) -> DataFrame:
    """Return exact distinct counts of product codes, brands, manufacturers and specialties."""
    return devices.agg(
        F.count_distinct("product_code").alias("distinct_product_codes"),
        F.count_distinct("brand_name").alias("distinct_brands"),
        F.count_distinct("device_manufacturer_name").alias("distinct_device_mfrs"),
        F.count_distinct("medical_specialty").alias("distinct_specialties"),
    )


def rank_specialties(
    devices: DataFrame, k_all: int = 20, k_known: int = 15
) -> DataFrame:
    """Rank specialties by device row count, both with and without placeholder values."""
    specialty = F.col("medical_specialty")
    placeholders = ("", "Unknown")
    counts = (
        devices.where(specialty.isNotNull())
        .groupBy(specialty)
        .agg(F.count("*").alias("device_rows"))
    )
    order_by = [F.desc("device_rows"), specialty]
    top_specialties = top(counts, order_by, max(k_all, k_known + len(placeholders)))
    list_names = F.when(specialty.isin(*placeholders), F.lit(["all"])).otherwise(
        F.lit(["all", "known"])
    )
    rank = F.row_number().over(Window.partitionBy("list_name").orderBy(*order_by))
    return (
        top_specialties.withColumn("list_name", F.explode(list_names))
        .select("list_name", specialty, rank.alias("place"), "device_rows")
        .where(
            F.col("place")
            <= F.when(F.col("list_name") == "all", k_all).otherwise(k_known)
        )
    )


def _histogram_mean(value_column: str) -> Column:
    """Return the rounded mean of a histogram, weighted by the counts in ``n``."""
    return rounded_quotient(F.sum(F.col(value_column) * F.col("n")), F.sum("n"))


def _histogram_median(value_column: str) -> Column:
    """Return the exact median from a histogram, whose size is bounded by the value range."""
    return F.percentile(value_column, 0.5, F.col("n"))


def profile_narratives(narratives: DataFrame) -> DataFrame:
    """Return the segment count, mean and median length, and redaction rate per text type."""
    histogram = narratives.groupBy("text_type_code", "narrative_length").agg(
        F.count("*").alias("n"), F.count_if("redaction_flag").alias("redacted")
    )
    return histogram.groupBy("text_type_code").agg(
        F.sum("n").alias("segments"),
        _histogram_mean("narrative_length").alias("avg_len"),
        _histogram_median("narrative_length").alias("median_len"),
        percent(F.sum("redacted"), F.sum("n")).alias("pct_redacted"),
    )


def compute_narrative_length_distribution(narratives: DataFrame) -> DataFrame:
    """Return a histogram of segment lengths, with the percentage at or above each lower bound."""
    cumulative_counts = [
        F.count_if(F.col("narrative_length") >= length) for length in LENGTH_BUCKETS
    ]
    buckets = [
        F.struct(
            F.lit(length).alias("min_length"),
            (count - next_count).alias("segments"),
            count.alias("at_least"),
        )
        for length, count, next_count in zip(
            LENGTH_BUCKETS, cumulative_counts, [*cumulative_counts[1:], F.lit(0)]
        )
    ]
    counts = narratives.agg(
        F.count("*").alias("total"), F.array(*buckets).alias("buckets")
    )
    return counts.select("total", F.inline("buckets")).select(
        "min_length",
        "segments",
        percent(F.col("segments"), F.col("total")).alias("pct"),
        percent(F.col("at_least"), F.col("total")).alias("pct_at_least"),
    )


def profile_reporting_lag(events: DataFrame) -> DataFrame:
    """Return the date range and mean and median lag of reports within ``POSSIBLE_LAG_DAYS``."""
    histogram = (
        events.where(F.col("reporting_lag_days").between(*POSSIBLE_LAG_DAYS))
        .groupBy("reporting_lag_days")
        .agg(
            F.count("*").alias("n"),
            F.min("date_received").alias("earliest"),
            F.max("date_received").alias("latest"),
        )
    )
    return histogram.agg(
        F.min("earliest").alias("earliest_report"),
        F.max("latest").alias("latest_report"),
        _histogram_mean("reporting_lag_days").alias("avg_lag_days"),
        _histogram_median("reporting_lag_days").alias("median_lag_days"),
    )


def compute_child_fanout(star: Star) -> DataFrame:
    """Compute fan-out statistics (rows per report) for each child table."""
    rows_per_key = F.when(F.isnotnull(REPORT_KEY), F.col("count"))
    table_stats = union_by_name(
        (star.segments if name == NARRATIVES else star.table(name))
        .groupBy(REPORT_KEY)
        .count()
        .agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("count").alias("row_count"),
            F.count(REPORT_KEY).alias("reports"),
            F.coalesce(F.max(rows_per_key), F.lit(0)).alias("max_rows"),
            sum_or_zero(rows_per_key - 1).alias("surplus"),
        )
        for name in CHILD_LISTS
    )
    event_count = star.events.agg(F.count("*")).scalar()
    return table_stats.withColumns(
        {
            "rows_per_event": F.try_divide("row_count", event_count),
            "pct_surplus": F.try_divide(100 * F.col("surplus"), "row_count"),
        }
    ).drop("surplus")


def compute_primary_device_loss(star: Star) -> DataFrame:
    """Count the reports that lose information when only the primary device is kept."""

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    multi_value_counts = (
        star.devices.where(F.isnotnull(REPORT_KEY))
        .groupBy(REPORT_KEY)
        .agg(
            (F.count("*") > 1).alias("devices"),
            has_multiple_values("brand_name").alias("brands"),
            has_multiple_values("device_manufacturer_name").alias("manufacturers"),
        )
        .agg(
            F.count_if("devices").alias("multi_device_reports"),
            F.count_if("brands").alias("multi_brand_reports"),
            F.count_if("manufacturers").alias("multi_manufacturer_reports"),
        )
    )
    total_reports = star.events.agg(F.count_distinct(REPORT_KEY).alias("total_reports"))
    pct_multi_brand = F.try_divide(100 * F.col("multi_brand_reports"), "total_reports")
    return combine_single_rows(total_reports, multi_value_counts).withColumn(
        "pct_multi_brand", pct_multi_brand
    )
