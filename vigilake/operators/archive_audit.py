"""Audit source archives without ingesting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import skew_aware_join, materialize, union_by_name
from vigilake.functions.payloads import json_digest
from vigilake.names import PARTITION_COLUMN, PARTITION_ID
from vigilake.operators.curate import with_report_key
from vigilake.sources.archives import ArchiveSource, fetch_listed, unpack, with_verdicts


def validate_archives(files: DataFrame, source: ArchiveSource) -> DataFrame:
    """Check whether each listed archive is loadable and matches its manifest record count."""
    results = with_verdicts(
        files, unpack(fetch_listed(files, source), with_lines=False)
    )
    count_matches = F.when(
        F.col("outcome") == "ok", F.col("record_count") == F.col("manifest_records")
    )
    return results.select(
        PARTITION_ID,
        "outcome",
        "record_count",
        "manifest_records",
        count_matches.alias("count_matches"),
    )


def detect_late_report_changes(
    files: DataFrame, source: ArchiveSource, raw: DataFrame
) -> DataFrame:
    """Return the reports added, amended or withdrawn in previously ingested partitions.

    Payloads are compared by a digest of their JSON value, so no report text is shuffled.
    """
    raw = raw.withColumnRenamed(PARTITION_COLUMN, PARTITION_ID)
    ingested_files = files.join(
        raw.select(PARTITION_ID).distinct(), PARTITION_ID, "left_semi"
    )
    key_cols = [PARTITION_ID, "report_key"]
    digest = json_digest(F.col("payload")).alias("digest")

    unpacked = with_report_key(unpack(fetch_listed(ingested_files, source)))
    published = materialize(unpacked.select(*key_cols, digest, "outcome"))
    readable_partitions = published.where(F.col("outcome") == "ok").select(PARTITION_ID)
    ingested = skew_aware_join(
        raw.select(*key_cols, digest), readable_partitions, PARTITION_ID
    )

    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    change_type = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "withdrawn")
        .otherwise("amended")
    )
    return (
        union_by_name(
            [ingested.withColumn("landed", F.lit(True)), published.drop("outcome")]
        )
        .where(F.isnotnull("report_key"))
        .groupBy(*key_cols, "digest")
        .agg(
            F.count("landed").alias("rows_before"),
            F.count_if(F.isnull("landed")).alias("rows_after"),
        )
        .groupBy(*key_cols)
        .agg(
            F.bool_or((rows_before == 0) | (rows_after == 0)).alias("changed"),
            F.sum(rows_before).alias("rows_before"),
            F.sum(rows_after).alias("rows_after"),
        )
        .where("changed")
        .select(*key_cols, change_type.alias("change"), rows_before, rows_after)
    )
