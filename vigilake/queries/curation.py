"""Queries for the star schema and its report-level views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.names import (
    DEVICES,
    EVENTS,
    NARRATIVES,
    PARTITION_COLUMN,
    PATIENTS,
    PROBLEMS,
)
from vigilake.operators import curate, star
from vigilake.operators.metrics import build_event_aggregates
from vigilake.plans import refresh, versions
from vigilake.plans.landing import land_lines
from vigilake.plans.publishing import write_event_star
from vigilake.queries.common import (
    open_lazy_star,
    open_parsed_star,
    raw_rows,
    create_scratch_store,
)
from vigilake.sources.inputs import read_input
from vigilake.sources.store import Store


def fact_adverse_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw report into one typed event row, including its reporting lag.

    Unparseable dates and numbers become null; no reports are rejected or deduplicated.
    """
    return curate.curate_table(raw_rows(spark, data_dir), EVENTS)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device listed on a report, with its classification.

    Joining this to events causes fan-out. To count reports by device, use ``event_star``.
    """
    return curate.curate_table(raw_rows(spark, data_dir), DEVICES)


def event_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per narrative segment, with its length and a redaction flag.

    Segments with null text are dropped; empty strings are kept.
    """
    return curate.curate_table(raw_rows(spark, data_dir), NARRATIVES)


def patient_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient on a report, with problems and outcomes as JSON strings.

    The source arrays are preserved, including any nesting; ``patient_codes`` flattens them.
    """
    return curate.curate_table(raw_rows(spark, data_dir), PATIENTS)


def bridge_device_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product problem coded on a report.

    Duplicates are kept, so count distinct report keys rather than rows.
    """
    return curate.curate_table(raw_rows(spark, data_dir), PROBLEMS)


def patient_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per coded patient problem or outcome."""
    return curate.explode_patient_codes(open_lazy_star(spark, data_dir).patients)


def device_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each report's primary device.

    Keeping one device per report avoids fan-out when counting reports by device. The primary device
    has the lowest sequence number, compared as a string.
    """
    return star.select_primary_device(open_lazy_star(spark, data_dir).devices)


def patient_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one patient sex value per report.

    Uses the alphabetically first populated value, or 'Unknown' if none of its patients has one.
    """
    return star.select_primary_patient_sex(open_lazy_star(spark, data_dir).patients)


def narrative_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each narrative segment to its event and primary device.

    A report loaded twice fans out its segments. For one row per segment, use
    ``search_documents``.
    """
    return star.enrich_narratives(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES)
    )


def event_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base rows for event metrics: events joined to their primary device and patient.

    There is exactly one row per event row, so totals are consistent across all groupings.
    """
    return star.event_star(open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS))


def problem_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base rows for problem metrics: coded problems joined to their events.

    A report has one row per problem, so always count distinct report keys.
    """
    return star.join_problems_to_events(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS, PROBLEMS)
    )


def curate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five curated tables, read them back and return their sizes per partition.

    Payloads are parsed once here so downstream queries don't have to parse them again.
    """
    store = Store.scratch(spark)
    refresh.write_star(store, None, raw_rows(spark, data_dir))
    return refresh.table_sizes(star.Star.stored(store))


def resolve_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from each report's latest version and return every raw row's status.

    Duplicates, superseded versions and rows without a key are quarantined rather than dropped.
    """
    resolved_df = versions.resolve_versions(
        Store.scratch(spark), raw_rows(spark, data_dir)
    )
    report_columns = (
        "report_key",
        PARTITION_COLUMN,
        "_export_date",
        "event_type",
        "text_count",
    )
    return curate.with_overview_columns(resolved_df).select(
        *report_columns, "status", "current_partition"
    )


def publish_event_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the event star to avoid joins; return yearly metrics from the stored table."""
    store = Store.scratch(spark)
    write_event_star(
        store, open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS)
    )
    return store.event_star.read().groupBy("report_year").agg(*build_event_aggregates())


def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated tables, load staged deliveries, refresh and summarise each partition.

    Only partitions overwritten by the deliveries are rebuilt; ``refreshed`` flags them.
    """
    store = create_scratch_store(spark, data_dir, "raw_device_event")
    refresh.refresh_curated(store)
    land_lines(store, read_input(spark, data_dir, "staged_lines"))
    refreshed_df = refresh.refresh_curated(store).withColumn("refreshed", F.lit(True))
    partitions_df = (
        store.raw.versions()
        .select(PARTITION_COLUMN)
        .join(refreshed_df, PARTITION_COLUMN, "left")
    )
    return refresh.partition_contents(
        star.Star.stored(store), partitions_df.fillna(False)
    )
