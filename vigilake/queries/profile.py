"""Queries that profile, reconcile and monitor the data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilake.names import DEVICES, EVENTS, NARRATIVES, PATIENTS, STAR_TABLES
from vigilake.operators import co_reporting, profiling, quality, sketches, trends
from vigilake.operators.curate import curate_table
from vigilake.plans import monitoring
from vigilake.queries.common import (
    read_current_files,
    open_lazy_star,
    manifest_pages,
    open_parsed_star,
    raw_rows,
    create_scratch_store,
)
from vigilake.sources.inputs import read_input
from vigilake.sources.manifest import compute_capture_totals
from vigilake.sources.store import Store

MEASUREMENT_TIME = datetime(2026, 7, 27, 14)


def volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per year received.

    Undated reports are grouped under a null year, so the counts sum to the raw table's row count.
    """
    return profiling.count_reports_by_year(open_lazy_star(spark, data_dir).events)


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per quarter and compute the quarter-over-quarter change.

    Quarters without reports are included, since they often indicate a missing file.
    """
    return trends.compute_quarterly_growth(open_lazy_star(spark, data_dir).events)


def event_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per year and event type from 2010 to 2026.

    Null and empty types are grouped as '(blank)'.
    """
    return profiling.count_reports_by_year_and_type(
        open_lazy_star(spark, data_dir).events
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and shares of event types, report sources and device classes.

    Null and empty values are grouped as '(blank)'.
    """
    return profiling.compute_category_distribution(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often key fields are missing.

    Shows how much of the data is left unattributed when grouping by each field.
    """
    return profiling.compute_field_completeness(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS)
    )


def device_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product codes, brands, manufacturers and specialties.

    The counts are exact; ``cardinality_approx`` is a cheaper alternative for routine use.
    """
    return profiling.compute_device_cardinality(open_lazy_star(spark, data_dir).devices)


def top_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank medical specialties by device row count, with and without unknown specialties."""
    return profiling.rank_specialties(open_lazy_star(spark, data_dir).devices)


def narrative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, typical length and redaction rate for each narrative type."""
    return profiling.profile_narratives(open_lazy_star(spark, data_dir).narratives)


def narrative_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of narrative lengths and the share long enough to be searchable."""
    return profiling.compute_narrative_length_distribution(
        open_lazy_star(spark, data_dir).narratives
    )


def lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date coverage and the typical reporting lag from event to receipt.

    Negative lags and lags over 100 years are treated as data entry errors and excluded.
    """
    return profiling.profile_reporting_lag(open_lazy_star(spark, data_dir).events)


def child_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of device, narrative, patient and problem rows per report.

    Shows how much a naive join to each table would inflate report counts.
    """
    return profiling.compute_child_fanout(
        open_parsed_star(spark, data_dir, *STAR_TABLES)
    )


def primary_device_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the information lost by keeping only each report's primary device.

    Returns one row summarising the reports with multiple devices, brands or manufacturers.
    """
    return profiling.compute_primary_device_loss(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    )


def hidden_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the secondary manufacturers omitted from the primary-device view.

    The report counts show how much metrics by manufacturer undercount each of them.
    """
    return co_reporting.rank_secondary_manufacturers(
        open_parsed_star(spark, data_dir, DEVICES).devices
    )


def co_reported_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in which two different manufacturers co-occur.

    Returns one row per pair, with the names in alphabetical order.
    """
    return co_reporting.co_reported_manufacturers(
        open_lazy_star(spark, data_dir).devices
    )


def device_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands into systems of devices that are reported together.

    Each system is a connected component of brands linked by shared reports, and is named after its
    first brand.
    """
    return co_reporting.device_systems(open_lazy_star(spark, data_dir).devices)


def cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reports, brands, manufacturers and lots per product code and overall.

    Fixed-size sketches replace four exact distinct counts, with an error of about 1%.
    """
    return sketches.approximate_cardinality(
        curate_table(raw_rows(spark, data_dir), DEVICES)
    )


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of reporting lag per product code.

    A long tail indicates that the product code's most recent months are still incomplete.
    """
    return sketches.approximate_lag_quantiles(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    )


def affected_reports_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per partition and problem, and estimate affected reports from sketches alone.

    Sketches merge without double-counting reports, so reloading a partition only requires
    rebuilding that partition's sketches.
    """
    summary_table = Store.scratch(spark).problem_summaries
    summary_table.overwrite(
        sketches.problem_summaries(open_lazy_star(spark, data_dir).problems)
    )
    return sketches.approximate_affected_reports(summary_table.read())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that there is one raw row per report.

    Ingestion never deduplicates, so duplicates are detected here.
    """
    return quality.audit_duplicate_keys(raw_rows(spark, data_dir))


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_control")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total record counts across the manifest, ledger, raw table and event table.

    Totals match in a complete, consistent store; ``partition_reconciliation`` locates mismatches.
    """
    return quality.reconcile_load_totals(
        raw_rows(spark, data_dir),
        open_lazy_star(spark, data_dir).events,
        _read_ledger(spark, data_dir),
        compute_capture_totals(manifest_pages(spark, data_dir)),
    )


def partition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every partition with a mismatch between the manifest, ledger and raw table.

    Four flags identify the mismatch types. ``repair_partitions`` fixes ``ledger_mismatch``.
    """
    return quality.reconcile_partitions(
        read_current_files(spark, data_dir),
        _read_ledger(spark, data_dir),
        raw_rows(spark, data_dir),
    )


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load progress as partition and row counts per ledger status."""
    return quality.load_status(_read_ledger(spark, data_dir))


def enrichment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the enrichment table has one row per segment and no orphaned rows."""
    enrichment_df = read_input(spark, data_dir, "event_enrichment")
    return quality.enrichment_check(
        enrichment_df, open_lazy_star(spark, data_dir).narratives
    )


def citation_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every searchable segment has a unique citation id.

    A failure means some segments have duplicate or missing ids, so search can't cite them.
    """
    return quality.check_citation_ids(open_lazy_star(spark, data_dir).narratives)


def monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table's stored measurements and their deltas, numbered newest first."""
    return quality.build_monitor_history(read_input(spark, data_dir, "monitor_results"))


def quality_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily quality monitors on the event table and add the results to the history.

    Each measurement includes its previous value, so sudden drops are easy to spot.
    """
    store = create_scratch_store(spark, data_dir, "monitor_results")
    return monitoring.run_monitors(
        store, open_lazy_star(spark, data_dir).events, MEASUREMENT_TIME
    )


def profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data profile from a single pass over the reports and return its metrics.

    Each of the nine results is written as a table; the returned rows are their numeric cells.
    """
    return monitoring.write_profile(
        Store.scratch(spark),
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES, PATIENTS),
        raw_rows(spark, data_dir),
        _read_ledger(spark, data_dir),
        compute_capture_totals(manifest_pages(spark, data_dir)),
    )
