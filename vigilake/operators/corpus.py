"""Build the search corpus of narrative segments, with attributes for filtering and citation.

Citations reference segments rather than reports, because one report has many segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    materialize_for_join,
    nulls_last,
    materialize,
    union_by_name,
)
from vigilake.functions.text import token_count
from vigilake.names import PARTITION_COLUMN, REPORT_KEY, TEXT_KEY
from vigilake.operators.star import Cohort, Star, select_primary_device
from vigilake.sources.paths import stage_to_parquet

MIN_SEARCHABLE_LENGTH = 20

# Base URL and report path template for citation links.
DEFAULT_BASE_URL = "https://api.reports.example"
REPORT_PATH = "/device/event.json?search=mdr_report_key:%s&limit=1"

CORPUS_COLUMNS = (
    TEXT_KEY,
    REPORT_KEY,
    "narrative_text",
    "text_type_code",
    "redaction_flag",
    "event_type",
    "report_year",
    "report_number",
    "product_code",
    "brand_name",
    "medical_specialty",
    "device_class",
    "citation_title",
    "source_url",
)
ATTRIBUTES = tuple(name for name in CORPUS_COLUMNS if name != "narrative_text")

_EVENT_ATTRIBUTES = ("event_type", "report_year", "report_number")


def is_searchable() -> Column:
    """Return a predicate for segments that meet the minimum searchable length."""
    return F.col("narrative_length") >= MIN_SEARCHABLE_LENGTH


def _with_citation_columns(df: DataFrame, base_url: str) -> DataFrame:
    title = F.concat(
        F.coalesce("brand_name", F.lit("(unknown device)")),
        F.lit(" - "),
        F.coalesce("event_type", F.lit("?")),
        F.lit(", "),
        F.coalesce(F.col("report_year").cast("string"), F.lit("?")),
    )
    path_prefix, path_suffix = REPORT_PATH.split("%s")
    url = F.concat(F.lit(base_url + path_prefix), REPORT_KEY, F.lit(path_suffix))
    return df.withColumns({"citation_title": title, "source_url": url})


def build_search_corpus(star: Star, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Join each searchable segment to every event row of its report."""
    events = star.events.select(REPORT_KEY, *_EVENT_ATTRIBUTES)
    corpus = skew_aware_join(star.narratives.where(is_searchable()), events, REPORT_KEY)
    corpus = skew_aware_join(
        corpus, select_primary_device(star.devices), REPORT_KEY, "left"
    )
    return _with_citation_columns(corpus, base_url).select(*CORPUS_COLUMNS)


def _filter_citable(narratives: DataFrame) -> DataFrame:
    return narratives.where(is_searchable()).dropna(subset=[TEXT_KEY, REPORT_KEY])


def select_citation_ids(narratives: DataFrame) -> DataFrame:
    """Return the distinct text keys of the search documents."""
    return _filter_citable(narratives).select(TEXT_KEY).distinct()


def select_citable_segments(narratives: DataFrame) -> DataFrame:
    """Return the searchable segments, deduplicated by text key.

    These are the search documents without their event and device attributes.
    """
    order_by = nulls_last(
        "narrative_text", REPORT_KEY, "text_type_code", PARTITION_COLUMN
    )
    return first_per_key(_filter_citable(narratives), [TEXT_KEY], order_by)


def with_document_attributes(
    segments: DataFrame, star: Star, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add the event, device and citation columns, dropping segments with no matching report.

    Events are deduplicated by report key first, so duplicate reports don't fan out the join.
    """
    events = star.events.select(REPORT_KEY, *_EVENT_ATTRIBUTES)
    events = first_per_key(events, [REPORT_KEY], nulls_last(*_EVENT_ATTRIBUTES))
    reports = events.join(select_primary_device(star.devices), REPORT_KEY, "left")
    reports = reports.drop("generic_name", "device_manufacturer_name")
    return _with_citation_columns(
        skew_aware_join(segments, reports, REPORT_KEY), base_url
    )


def search_documents(
    star: Star, base_url: str = DEFAULT_BASE_URL, segments: DataFrame | None = None
) -> DataFrame:
    """Build one search document per text key, with its token count.

    Pass ``segments`` to reuse citable segments already computed for ``star``.
    """
    segments = (
        select_citable_segments(star.narratives) if segments is None else segments
    )
    n_tokens = token_count(F.col("narrative_text"))
    documents = with_document_attributes(
        segments.withColumn("token_count", n_tokens), star, base_url
    )
    return documents.select(*CORPUS_COLUMNS, "token_count", PARTITION_COLUMN)


def lookup_segments_by_key(star: Star, keys: DataFrame) -> DataFrame:
    """Look up citable segments by text key, reading text only for reports with a matching key."""
    text_keys = materialize_for_join(keys.select(TEXT_KEY).dropna().distinct())
    matched_reports = star.of_reports(
        star.segments.join(text_keys, TEXT_KEY, "left_semi")
    )
    return select_citable_segments(
        matched_reports.narratives.join(text_keys, TEXT_KEY, "left_semi")
    )


def select_citable_low_shuffle(star: Star) -> DataFrame:
    """Return the citable segments, comparing text only for duplicate keys.

    As long as there are few duplicate keys, no other text is shuffled. Best used when
    ``star.segments`` is cheap to read.
    """
    segment_keys = materialize(
        _filter_citable(star.segments).select(TEXT_KEY, REPORT_KEY)
    )
    duplicate_keys = materialize_for_join(
        segment_keys.groupBy(TEXT_KEY).count().where("count > 1").select(TEXT_KEY)
    )
    unique_segments = _filter_citable(star.narratives).join(
        duplicate_keys, TEXT_KEY, "left_anti"
    )
    candidates = star.of_reports(
        segment_keys.join(duplicate_keys, TEXT_KEY, "left_semi")
    ).narratives
    return union_by_name(
        [
            unique_segments,
            select_citable_segments(
                candidates.join(duplicate_keys, TEXT_KEY, "left_semi")
            ),
        ]
    )


def select_citable_staged(narratives: DataFrame) -> DataFrame:
    """Return the citable segments of narratives that are costly to read, such as parsed payloads.

    They are staged to Parquet once and then deduplicated, sorting only texts with duplicate keys.
    """
    staged = stage_to_parquet(_filter_citable(narratives), "narratives")
    return select_citable_low_shuffle(Star(lambda _: staged))


def join_hit_documents(
    hits: DataFrame, star: Star, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Join each hit to its search document, building only the matching documents."""
    hits = materialize(hits)
    hit_segments = materialize(lookup_segments_by_key(star, hits).join(hits, TEXT_KEY))
    return with_document_attributes(
        hit_segments, star.of_reports(hit_segments), base_url
    )


def build_cohort_documents(
    cohort: Cohort, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build the search documents for a cohort without building the full corpus.

    Segments outside the cohort that share a text key are also read, because they may take
    precedence during deduplication.
    """
    segments = cohort.whole.segments.join(cohort.keys, REPORT_KEY, "left_semi")
    return with_document_attributes(
        lookup_segments_by_key(cohort.whole, segments), cohort, base_url
    )
