"""Reconciliation checks between store layers, and daily data quality metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import combine_single_rows, union_by_name
from vigilake.functions.casts import utc_timestamp
from vigilake.functions.numbers import sum_or_zero
from vigilake.names import (
    EVENTS,
    FAILED,
    LOADED,
    PARTITION_COLUMN,
    PARTITION_ID,
    REPORT_KEY,
    TEXT_KEY,
)
from vigilake.operators.corpus import is_searchable

_SERIES_KEY_COLUMNS = ["metric_name", "column_name"]


class IntegrityError(RuntimeError):
    """Raised when stored tables fail an integrity check and the job must not continue."""


def audit_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Count duplicate report keys and surplus rows, both including and excluding null keys."""
    null_key_count = F.when(F.isnull("report_key"), F.col("count"))
    surplus_count = sum_or_zero("count") - F.count("report_key")
    return (
        raw.groupBy("report_key")
        .count()
        .agg(
            sum_or_zero("count").alias("total_rows"),
            sum_or_zero(null_key_count).alias("null_keys"),
            F.count_if(F.col("count") > 1).alias("duplicate_keys"),
            surplus_count.alias("surplus_rows"),
            (surplus_count - sum_or_zero(null_key_count)).alias("surplus_keyed_rows"),
        )
    )


def load_status(ledger: DataFrame) -> DataFrame:
    """Count partitions and loaded rows per ledger status."""
    return ledger.groupBy("status").agg(
        F.count("*").alias("partitions"), F.sum("loaded_records").alias("rows_loaded")
    )


def compute_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Return one row with the loaded record total and the loaded and failed partition counts."""
    is_loaded = F.col("status") == LOADED
    return ledger.agg(
        F.sum(F.when(is_loaded, F.col("loaded_records"))).alias("control_loaded"),
        F.count_if(is_loaded).alias("partitions_loaded"),
        F.count_if(F.col("status") == FAILED).alias("partitions_failed"),
    )


def reconcile_load_totals(
    raw: DataFrame, events: DataFrame, ledger: DataFrame, manifest_history: DataFrame
) -> DataFrame:
    """Return one row with raw and event row counts, ledger totals and the max manifest total."""
    return combine_single_rows(
        raw.agg(F.count("*").alias("raw_rows")),
        events.agg(F.count("*").alias("fact_rows")),
        compute_ledger_totals(ledger),
        manifest_history.agg(F.max("total_records").alias("manifest_total")),
    )


def count_landed_rows(raw: DataFrame) -> DataFrame:
    """Count rows and distinct report keys per non-empty partition."""
    return raw.groupBy(F.col(PARTITION_COLUMN).alias(PARTITION_ID)).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("report_key").alias("distinct_keys"),
    )


def with_landed_counts(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Add each partition's raw row count and distinct key count to the ledger."""
    joined = ledger.join(count_landed_rows(raw), PARTITION_ID, "left")
    return joined.fillna(0, ["raw_rows", "distinct_keys"])


def has_ledger_mismatch() -> Column:
    """Return a predicate for LOADED ledger rows whose record count differs from ``raw_rows``."""
    return F.col("status").eqNullSafe(LOADED) & (
        F.col("loaded_records") != F.col("raw_rows")
    )


def reconcile_partitions(
    files: DataFrame, ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return partitions where the manifest, ledger and raw table differ, with mismatch flags."""
    partitions = (
        files.select(PARTITION_ID, "manifest_records")
        .join(
            ledger.select(PARTITION_ID, "status", "loaded_records"),
            PARTITION_ID,
            "full",
        )
        .join(count_landed_rows(raw).drop("distinct_keys"), PARTITION_ID, "full")
        .fillna(0, ["raw_rows"])
    )
    in_manifest = F.isnotnull("manifest_records")
    is_loaded = F.col("status").eqNullSafe(LOADED)
    flags = {
        "ledger_mismatch": has_ledger_mismatch(),
        "manifest_mismatch": in_manifest
        & is_loaded
        & (F.col("manifest_records") != F.col("raw_rows")),
        "not_loaded": in_manifest & ~is_loaded,
        "orphan": ~in_manifest,
    }
    return partitions.withColumns(flags).where(F.greatest(*flags))


def enrichment_check(enrichment: DataFrame, narratives: DataFrame) -> DataFrame:
    """Count enrichment rows, distinct segments and reports, and orphaned segments."""
    counts = enrichment.agg(
        F.count("*").alias("enriched_rows"),
        F.count_distinct(TEXT_KEY).alias("distinct_segments"),
        F.count_distinct(REPORT_KEY).alias("distinct_mdrs"),
    )
    enriched_keys = enrichment.select(TEXT_KEY).dropna().distinct()
    orphans = enriched_keys.join(
        narratives.select(TEXT_KEY).distinct(), TEXT_KEY, "left_anti"
    )
    return combine_single_rows(
        counts, orphans.agg(F.count("*").alias("orphan_segments"))
    )


def check_citation_ids(narratives: DataFrame) -> DataFrame:
    """Check that every segment long enough to search has a unique, non-null text key."""
    has_key = F.isnotnull(TEXT_KEY)
    return (
        narratives.where(is_searchable())
        .groupBy(TEXT_KEY)
        .count()
        .agg(
            sum_or_zero("count").alias("searchable_rows"),
            F.count_if(has_key).alias("distinct_ids"),
            sum_or_zero(F.when(~has_key, F.col("count"))).alias("null_ids"),
            F.count_if(has_key & (F.col("count") > 1)).alias("repeated_ids"),
        )
        .withColumn("passed", F.col("searchable_rows") == F.col("distinct_ids"))
    )


def require_unique_text_keys(df: DataFrame, table_name: str) -> None:
    """Raise ``IntegrityError`` if any text key is null or duplicated."""
    row_count, key_count = df.agg(F.count("*"), F.count_distinct(TEXT_KEY)).first()
    if row_count != key_count:
        raise IntegrityError(
            f"{table_name} has {row_count} rows for {key_count} distinct segments"
        )


def compute_event_quality_metrics(
    events: DataFrame, measured_at: datetime | None = None
) -> DataFrame:
    """Compute the five daily quality metrics for the event table in a single pass."""
    measurement_time = utc_timestamp(measured_at)
    metrics = [
        ("row_count", None, F.count("*")),
        (
            "duplicate_count",
            REPORT_KEY,
            F.count(REPORT_KEY) - F.count_distinct(REPORT_KEY),
        ),
        ("null_count", "event_type", F.count_if(F.isnull("event_type"))),
        ("null_count", "date_received", F.count_if(F.isnull("date_received"))),
        (
            "freshness_days",
            "_export_date",
            F.datediff(measurement_time.cast("date"), F.max("_export_date")),
        ),
    ]
    metric_structs = [
        F.struct(
            measurement_time.alias("measurement_time"),
            F.lit(EVENTS).alias("table_name"),
            F.lit(metric).alias("metric_name"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("bigint").alias("metric_value"),
        )
        for metric, column, value in metrics
    ]
    return events.agg(F.array(*metric_structs).alias("cells")).select(F.inline("cells"))


def with_previous_values(measurements: DataFrame, history: DataFrame) -> DataFrame:
    """Add each metric's latest non-null value from ``history`` as ``previous_value``."""
    series_keys = ["table_name", *_SERIES_KEY_COLUMNS]
    previous_values = history.where(F.isnotnull("metric_value")).select(
        *series_keys, F.struct("measurement_time", "metric_value").alias("known")
    )
    return (
        union_by_name([measurements, previous_values])
        .groupBy(*series_keys)
        .agg(
            F.max("measurement_time").alias("measurement_time"),
            F.max("metric_value").alias("metric_value"),
            F.max("known")["metric_value"].alias("previous_value"),
        )
        .where(F.isnotnull("measurement_time"))
        .drop("table_name")
    )


def build_monitor_history(results: DataFrame, table_name: str = EVENTS) -> DataFrame:
    """Rank a table's measurements by recency per series and add the change from the prior value."""
    recency_window = Window.partitionBy(*_SERIES_KEY_COLUMNS).orderBy(
        F.desc("measurement_time")
    )
    return (
        results.where(F.col("table_name") == table_name)
        .groupBy(*_SERIES_KEY_COLUMNS, "measurement_time")
        .agg(F.max("metric_value").alias("metric_value"))
        .withColumns(
            {
                "recency": F.row_number().over(recency_window),
                "change": F.col("metric_value")
                - F.lead("metric_value").over(recency_window),
            }
        )
    )
