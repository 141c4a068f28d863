"""Shared helpers for reading the inputs of the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators.classify import CueClassifier
from vigilake.operators.star import Star
from vigilake.plans.adopt import adopt
from vigilake.sources import manifest
from vigilake.sources.archives import RecordedArchives
from vigilake.sources.inputs import read_input
from vigilake.sources.store import Store

# Minimum corpus size for the predefined jobs, kept low so they also run on a small extract.
MIN_CORPUS_ROWS = 100


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_device_event")


def open_lazy_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema lazily, for queries that read a single table once."""
    return Star.over_raw(raw_rows(spark, data_dir))


def open_parsed_star(spark: SparkSession, data_dir: str, *tables: str) -> Star:
    """Open a snapshot of the star schema to avoid parsing each payload several times."""
    return Star.snapshot(raw_rows(spark, data_dir), *tables)


def manifest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "manifest_pages")


def read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.list_current_files(manifest_pages(spark, data_dir))


def open_archive_source(spark: SparkSession, data_dir: str) -> RecordedArchives:
    return RecordedArchives(read_input(spark, data_dir, "report_archives"))


def load_cue_classifier(spark: SparkSession, data_dir: str) -> CueClassifier:
    return CueClassifier(read_input(spark, data_dir, "label_cues"))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a scratch store seeded with copies of the given input tables."""
    return adopt(Store.scratch(spark), data_dir, *table_names)
