"""Queries for the manifest, the archives and raw table ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.frames import with_global_row_number
from vigilake.names import PARTITION_COLUMN, PARTITION_ID
from vigilake.operators import archive_audit, quality, worklist
from vigilake.operators.curate import with_report_key
from vigilake.operators.curate import with_overview_columns
from vigilake.plans import ingest
from vigilake.plans.landing import land_lines
from vigilake.queries.common import (
    open_archive_source,
    read_current_files,
    manifest_pages,
    raw_rows,
    create_scratch_store,
)
from vigilake.session import new_scratch_path
from vigilake.sources import archives, manifest
from vigilake.sources.inputs import read_input
from vigilake.sources.staging import Stage
from vigilake.sources.store import Store


def manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current manifest's archives with partition id, ordinal and declared record count.

    Every load starts from this list. Duplicate entries for a partition are deduplicated, keeping
    the last one.
    """
    files_df = with_global_row_number(
        read_current_files(spark, data_dir), ["listed_at"], "ordinal"
    )
    return files_df.select(
        PARTITION_ID, "ordinal", "file_url", "manifest_records", "export_date"
    )


def manifest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every manifest snapshot and diff each against the previous one.

    This is the audit trail for added, removed and resized files. Returns one row per snapshot.
    """
    store = Store.scratch(spark)
    ingest.record_manifests(store, manifest_pages(spark, data_dir))
    return manifest.diff_captures(store.manifest_pages.read())


def load_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which load modes would select each listed archive, and why.

    This is a dry run: nothing is fetched or written.
    """
    ledger_df = read_input(spark, data_dir, "load_control")
    mode_flags = [
        worklist.taken_by(mode).alias(f"in_{mode.lower()}") for mode in worklist.MODES
    ]
    plan_df = worklist.plan_load(manifest_files(spark, data_dir), ledger_df)
    return plan_df.select(PARTITION_ID, "ordinal", "reason", *mode_flags)


def fetch_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all listed archives to a download directory and return each file's size and checksum.

    A failed download writes no file and appears as a row with ``fetched`` set to false.
    """
    files_df = read_current_files(spark, data_dir)
    responses_df = archives.fetch_listed(files_df, open_archive_source(spark, data_dir))
    saved_df = archives.save_archives(
        responses_df, new_scratch_path(spark, "downloads")
    )
    is_fetched = F.isnotnull("path").alias("fetched")
    return files_df.join(saved_df, PARTITION_ID, "left").select(
        PARTITION_ID, "file_url", "http_status", is_fetched, "size_bytes", "sha256"
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listed archive is loadable and its record count matches the manifest.

    Use this to distinguish publisher errors from loader errors. ``outcome`` identifies the first
    failure: a failed download, a bad zip, a missing document or invalid JSON.
    """
    files_df = read_current_files(spark, data_dir)
    return archive_audit.validate_archives(
        files_df, open_archive_source(spark, data_dir)
    )


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all listed archives to staging files and read the reports back.

    A corrupt archive yields no reports, which prevents partially loaded partitions.
    """
    responses_df = archives.fetch_listed(
        read_current_files(spark, data_dir), open_archive_source(spark, data_dir)
    )
    stage = Stage(spark, new_scratch_path(spark, "stage"))
    stage.write(archives.unpack(responses_df))
    fields = ["report_number", "date_received"]
    reports_df = with_report_key(stage.numbered_reports(), *fields)
    return reports_df.select(PARTITION_ID, "line_no", "report_key", *fields, "payload")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results from parallel loaders into the ledger, keeping the latest per partition.

    Duplicate or out-of-order results do not change the outcome.
    """
    store = create_scratch_store(spark, data_dir, "load_control")
    store.ledger.append(read_input(spark, data_dir, "load_outcomes"))
    return store.ledger.current().drop("outcome_id")


def late_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that the source has added, amended or withdrawn since the last load.

    Previews what a sync would change, with one row per partition and report key. Differences in
    JSON whitespace or field order are ignored.
    """
    return archive_audit.detect_late_report_changes(
        read_current_files(spark, data_dir),
        open_archive_source(spark, data_dir),
        raw_rows(spark, data_dir),
    )


def _create_loaded_store(spark: SparkSession, data_dir: str) -> Store:
    return create_scratch_store(spark, data_dir, "raw_device_event", "load_control")


def _run_ingest(
    store: Store, data_dir: str, mode: str, **limits: int | str
) -> DataFrame:
    pages_df = manifest_pages(store.spark, data_dir)
    source = open_archive_source(store.spark, data_dir)
    return ingest.ingest(store, pages_df, source, mode, **limits)


def _read_raw_overview(store: Store) -> DataFrame:
    lineage_columns = "report_key", PARTITION_COLUMN, "_export_date", "_src_file"
    return with_overview_columns(store.raw.read()).select(
        *lineage_columns, "event_type", "text_count"
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive that is not yet LOADED and return the ledger with actual row counts.

    If a file fails to load, its existing rows are kept and the next run retries it.
    """
    store = _create_loaded_store(spark, data_dir)
    _run_ingest(store, data_dir, "BACKFILL")
    ledger_df = quality.with_landed_counts(store.ledger.current(), store.raw.read())
    return ledger_df.drop("outcome_id", "load_ts", "distinct_keys")


def ingest_weekly_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new and republished archives and return an overview of the raw table.

    Whole partitions are overwritten to pick up late-arriving reports, amendments and withdrawals.
    """
    store = _create_loaded_store(spark, data_dir)
    _run_ingest(store, data_dir, "SYNC")
    return _read_raw_overview(store)


def ingest_scoped_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store with the last ten years and return reconciled counts per file.

    Limiting the scope makes a new store usable sooner. The scope filters on partition ids, not
    report dates.
    """
    store = Store.scratch(spark)
    _run_ingest(store, data_dir, "BACKFILL", scope="last_10_years")
    ledger_df = ingest.reconciled_ledger(store)
    return ledger_df.select(PARTITION_ID, "status", "loaded_records", "distinct_keys")


def ingest_capped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the first six files from 2021 to 2025 that need loading, and return the run summary.

    Use a partition filter and limit for a trial run, or to spread a long load over several nights.
    """
    store = _create_loaded_store(spark, data_dir)
    year_pattern = "(2021|2022|2023|2024|2025)q%"
    return _run_ingest(
        store, data_dir, "SYNC", partition_filter=year_pattern, max_partitions=6
    )


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload partitions whose rows don't match the ledger; return their state before and after.

    Returns one row per mismatched partition. Those that are no longer published stay PENDING.
    """
    store = _create_loaded_store(spark, data_dir)
    return ingest.repair(
        store, manifest_pages(spark, data_dir), open_archive_source(spark, data_dir)
    )


def land_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each partition's latest valid delivery and return an overview of the raw table.

    A delivery with any invalid line is rejected; one with only blank lines truncates its partition.
    """
    store = create_scratch_store(spark, data_dir, "raw_device_event")
    land_lines(store, read_input(spark, data_dir, "staged_lines"))
    return _read_raw_overview(store)
