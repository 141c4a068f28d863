"""Queries that classify narratives and maintain the enrichment table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.names import DEVICES, EVENTS, NARRATIVES, REPORT_KEY, TEXT_KEY
from vigilake.operators import classify, corpus, evidence
from vigilake.plans import enrichment, training
from vigilake.queries.common import (
    MIN_CORPUS_ROWS,
    load_cue_classifier,
    open_lazy_star,
    open_parsed_star,
    create_scratch_store,
)
from vigilake.sources.inputs import read_input
from vigilake.sources.store import Store

# Labels assigned at or after this timestamp are held out from training.
TEST_SPLIT_START = datetime(2026, 6, 1)


def classify_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a failure mode and a severity to every narrative segment using cue phrases.

    Selects the label with the highest cue weight. If no label has a positive score, falls back to
    the taxonomy's last label.
    """
    labelled_df = load_cue_classifier(spark, data_dir)(
        open_lazy_star(spark, data_dir).narratives
    )
    return labelled_df.select(TEXT_KEY, REPORT_KEY, *classify.TAXONOMIES)


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lot numbers, error codes and time in use from the narratives.

    Returns one row per segment and field, with the first matching value.
    """
    return classify.extract_fields(open_lazy_star(spark, data_dir).narratives)


def severity_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports whose description is classified as more severe than their coded event type.

    These reports may be miscoded and need manual review. Each cites the segment that flagged it.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    return evidence.severity_triage(star, load_cue_classifier(spark, data_dir))


def labelled_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored labels by product code, failure mode and severity.

    This is the enrichment table's main use. Superseded labels and withdrawn segments are excluded.
    """
    star = open_parsed_star(spark, data_dir, DEVICES, NARRATIVES)
    return evidence.labelled_failures(
        star, read_input(spark, data_dir, "event_enrichment")
    )


def enrich_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the enrichment table with a classified sample of 200 descriptions.

    Use this small, deterministic sample to evaluate a classifier before paying for a full run.
    """
    return enrichment.enrich_sample(
        create_scratch_store(spark, data_dir, "event_enrichment"),
        open_lazy_star(spark, data_dir).narratives,
        load_cue_classifier(spark, data_dir),
        min_corpus_rows=MIN_CORPUS_ROWS,
    ).drop("enriched_at")


def enrich_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and append the next batch of unlabelled descriptions, and return the new rows.

    The batch size caps the cost of a run; the next run resumes where this one stopped.
    """
    return enrichment.enrich_incremental(
        create_scratch_store(spark, data_dir, "event_enrichment"),
        open_lazy_star(spark, data_dir).narratives,
        load_cue_classifier(spark, data_dir),
    ).drop("enriched_at")


def enrich_until_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all pending descriptions in batches, and count existing and new rows per label.

    Each batch derives its pending work from the stored table, so stopping between batches neither
    loses nor duplicates rows. A batch is capped at 50,000 segments, or half of a small backlog.
    """
    store = create_scratch_store(spark, data_dir, "event_enrichment")
    narratives_df = open_lazy_star(spark, data_dir).narratives
    pending_df = classify.find_pending_descriptions(
        narratives_df, store.enrichment.read()
    )
    half_backlog = max((pending_df.select(TEXT_KEY).distinct().count() + 1) // 2, 1)
    batch_size = min(half_backlog, enrichment.BATCH_SIZE)
    enrichment_df = enrichment.enrich_until_done(
        store, narratives_df, load_cue_classifier(spark, data_dir), batch_size
    )
    is_added = F.col("added")
    return enrichment_df.groupBy(*classify.TAXONOMIES).agg(
        F.count_if(~is_added).alias("earlier_rows"),
        F.count_if(is_added).alias("added_rows"),
        F.count_distinct(F.when(is_added, F.col(REPORT_KEY))).alias("added_reports"),
    )


def _train_and_predict(spark: SparkSession, data_dir: str, taxonomy: str) -> DataFrame:
    segments_df = corpus.select_citable_segments(
        open_lazy_star(spark, data_dir).narratives
    )
    labels_df = read_input(spark, data_dir, "event_enrichment")
    return training.train_model(
        Store.scratch(spark), segments_df, labels_df, taxonomy, TEST_SPLIT_START
    )


def failure_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labelled descriptions and predict each description's failure mode.

    The latest labels are held out as a test set, and the test accuracy is stored with the model.
    """
    return _train_and_predict(spark, data_dir, "failure_mode")


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labelled descriptions and predict each description's severity.

    Only text features are used, so predictions can be compared with the coded event type.
    """
    return _train_and_predict(spark, data_dir, "severity_bucket")
