"""Deduplicate reports by publishing only the latest ingested version of each report key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    materialize_for_join,
    materialize,
    combine_single_rows,
    union_by_name,
)
from vigilake.names import EVENTS, PARTITION_COLUMN, REPORT_KEY
from vigilake.operators.quality import IntegrityError
from vigilake.plans.refresh import write_star
from vigilake.session import run_concurrently
from vigilake.sources.store import Store

# A report key's current version is its first row when sorted by these columns, descending.
VERSION_ORDER_COLUMNS = (
    "_export_date",
    "_loaded_at",
    PARTITION_COLUMN,
    "payload",
    "_src_file",
)


def _split_current_and_quarantined(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current rows, and the rows to quarantine with their status.

    Only rows with duplicate keys are shuffled.
    """
    keyed_rows = raw.dropna(subset="report_key")
    duplicate_keys = materialize_for_join(
        keyed_rows.groupBy("report_key").count().where(F.col("count") > 1)
    )
    duplicate_rows = keyed_rows.join(duplicate_keys, "report_key", "left_semi")
    latest = materialize(
        first_per_key(
            duplicate_rows, ["report_key"], list(map(F.desc, VERSION_ORDER_COLUMNS))
        )
    )
    digest = F.sha2("payload", 256)
    latest_digests = latest.select("report_key", digest, PARTITION_COLUMN)
    latest_digests = latest_digests.toDF(
        "report_key", "current_digest", "current_partition"
    )
    status = F.when(digest == F.col("current_digest"), "copy").otherwise("superseded")
    non_current = skew_aware_join(
        materialize(duplicate_rows.exceptAll(latest)), latest_digests, "report_key"
    )
    null_key_rows = raw.where(F.isnull("report_key")).withColumn(
        "status", F.lit("no_key")
    )
    current = union_by_name(
        [keyed_rows.join(duplicate_keys, "report_key", "left_anti"), latest]
    )
    return current, union_by_name(
        [non_current.withColumn("status", status), null_key_rows]
    )


def resolve_versions(store: Store, raw: DataFrame) -> DataFrame:
    """Write the current rows and their star schema to ``store.resolved`` and quarantine the rest.

    Versions are never merged, and the raw input is not modified. Returns every stored row with
    its ``status`` and the ``current_partition`` of its key.
    """
    (current, quarantined), target = _split_current_and_quarantined(raw), store.resolved
    target.raw.overwrite(current.hint("rebalance", PARTITION_COLUMN))
    published = target.raw.read()
    run_concurrently(
        store.spark,
        [
            lambda: write_star(target, None, published),
            lambda: store.quarantine.overwrite(quarantined),
        ],
    )
    status_cols = {
        "status": F.lit("current"),
        "current_partition": F.col(PARTITION_COLUMN),
    }
    stored = union_by_name(
        [published.withColumns(status_cols), store.quarantine.read()]
    )
    counts = combine_single_rows(
        raw.agg(
            F.count("*").alias("raw_rows"), F.count_distinct("report_key").alias("keys")
        ),
        stored.agg(F.count("*").alias("stored_rows")),
        target.curated[EVENTS]
        .read()
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(REPORT_KEY).alias("event_keys"),
        ),
    ).first()
    has_one_row_per_key = counts.keys == counts.events == counts.event_keys
    if counts.raw_rows != counts.stored_rows or not has_one_row_per_key:
        raise IntegrityError(f"resolving versions lost or doubled rows: {counts}")
    return stored
