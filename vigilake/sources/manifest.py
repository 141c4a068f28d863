"""The source's paginated archive manifest. A capture is a point-in-time snapshot of all pages."""

from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.frames import first_per_key, create_local_df
from vigilake.functions.casts import parse_iso_date, utc_timestamp, whole_number
from vigilake.functions.numbers import sum_or_zero
from vigilake.functions.payloads import parse_json_fields
from vigilake.names import PARTITION_ID

MANIFEST_TIMEOUT_SECONDS = 120

# An archive URL contains the quarter and the archive's sequence number within that quarter.
ARCHIVE_URL_PATTERN = r"/device/event/([^/]+)/device-event-(\d+)-of-\d+"
ARCHIVE_SUFFIX = ".json.zip"

_PAGE_SCHEMA = """
    results struct<device: struct<event: struct<
        export_date: string,
        total_records: string,
        partitions: array<struct<file: string, records: string>>>>>"""


def capture_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Capture a single-page manifest from an HTTP(S) URL or a path that Spark can read."""
    if location.startswith(("http://", "https://")):
        with urlopen(location, timeout=MANIFEST_TIMEOUT_SECONDS) as response:
            page = create_local_df(
                spark, [{"value": response.read().decode()}], "value string"
            )
    else:
        page = spark.read.text(location, wholetext=True)
    return page.select(
        F.monotonically_increasing_id().alias("page_id"),
        utc_timestamp().alias("captured_at"),
        F.col("value").alias("raw_manifest"),
    )


def latest_capture(pages: DataFrame) -> DataFrame:
    """Return the pages of the most recent capture."""
    latest_row = pages.select("captured_at").orderBy(F.desc("captured_at")).first()
    return (
        pages.where(F.col("captured_at") == utc_timestamp(latest_row[0]))
        if latest_row
        else pages
    )


def extract_file_name(url: Column) -> Column:
    """Return the part of a URL after its last slash."""
    return F.substring_index(url, "/", -1)


def partition_id(url: Column) -> Column:
    """Derive an id like '2019q3-0002' from an archive URL, falling back to the file stem."""
    quarter, archive_number = (
        F.regexp_extract(url, ARCHIVE_URL_PATTERN, group) for group in (1, 2)
    )
    file_stem = F.replace(extract_file_name(url), F.lit(ARCHIVE_SUFFIX))
    return F.when(
        archive_number != "", F.concat_ws("-", quarter, archive_number)
    ).otherwise(file_stem)


def _parse_pages(pages: DataFrame) -> DataFrame:
    page = parse_json_fields("raw_manifest", StructType.fromDDL(_PAGE_SCHEMA)).alias(
        "page"
    )
    endpoint = F.col("page.results.device.event")
    return pages.select("page_id", "captured_at", page).select(
        "page_id",
        "captured_at",
        parse_iso_date(endpoint["export_date"]).alias("export_date"),
        whole_number(endpoint["total_records"]).alias("total_records"),
        endpoint["partitions"].alias("entries"),
    )


def list_captured_files(pages: DataFrame) -> DataFrame:
    """Return the last entry per capture and partition. ``listed_at`` sorts in manifest order."""
    url = F.col("entry.file")
    listed_at = F.col("page_id").cast("decimal(19,0)") * 2**31 + F.col("position")
    entries = (
        _parse_pages(pages)
        .select("*", F.posexplode("entries").alias("position", "entry"))
        .where(url.isNotNull())
        .select(
            "captured_at",
            partition_id(url).alias(PARTITION_ID),
            listed_at.alias("listed_at"),
            url.alias("file_url"),
            F.coalesce(whole_number(F.col("entry.records")), F.lit(0)).alias(
                "manifest_records"
            ),
            "export_date",
        )
    )
    return first_per_key(entries, ["captured_at", PARTITION_ID], [F.desc("listed_at")])


def list_current_files(pages: DataFrame) -> DataFrame:
    """List the archives of the current manifest, one per partition."""
    return list_captured_files(latest_capture(pages)).drop("captured_at")


def compute_capture_totals(pages: DataFrame) -> DataFrame:
    """Return each capture's export date, declared report count and entry count."""
    return (
        _parse_pages(pages)
        .groupBy("captured_at")
        .agg(
            F.max("export_date").alias("export_date"),
            F.sum("total_records").alias("total_records"),
            sum_or_zero(F.array_size("entries")).alias("partition_count"),
        )
    )


def diff_captures(pages: DataFrame) -> DataFrame:
    """Return each capture's totals and counts of files added, dropped and resized since the prior one."""
    files = list_captured_files(pages)
    file_window = Window.partitionBy(PARTITION_ID).orderBy("captured_at")
    is_resized = F.col("manifest_records") != F.lag("manifest_records").over(
        file_window
    )
    file_counts = (
        files.select(
            "captured_at",
            F.lag("captured_at").over(file_window).alias("last_seen"),
            is_resized.alias("resized"),
        )
        .groupBy("captured_at", "last_seen")
        .agg(F.count("*").alias("files"), F.count_if("resized").alias("resized"))
    )

    # An unpartitioned window is safe here because there is only one row per capture.
    capture_window = Window.orderBy("captured_at")
    captures = compute_capture_totals(pages)
    in_previous_capture = F.col("last_seen") == F.col("previous")
    capture_counts = (
        captures.withColumn("previous", F.lag("captured_at").over(capture_window))
        .join(file_counts, "captured_at", "left")
        .groupBy(*captures.columns, "previous")
        .agg(
            sum_or_zero("files").alias("files"),
            sum_or_zero(F.when(in_previous_capture, F.col("files"))).alias("kept"),
            sum_or_zero(F.when(in_previous_capture, F.col("resized"))).alias("resized"),
        )
    )
    has_previous = F.isnotnull("previous")
    return capture_counts.select(
        *captures.columns,
        F.when(has_previous, F.col("files") - F.col("kept")).alias("files_added"),
        (F.lag("files").over(capture_window) - F.col("kept")).alias("files_dropped"),
        F.when(has_previous, F.col("resized")).alias("files_resized"),
    )
