"""Subcommands that ingest, transform and validate a store's tables."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.cli.options import (
    SOURCE_OPTIONS,
    STREAM_SCHEMAS,
    Arguments,
    CommandRegistry,
)
from vigilake.operators import profiling, quality
from vigilake.operators.classify import TAXONOMIES, Classifier
from vigilake.operators.encoders import LATENT_WIDTH
from vigilake.operators.star import Star
from vigilake.plans import (
    adopt,
    deployment,
    enrichment,
    indexing,
    ingest,
    landing,
    meanings,
    monitoring,
    refresh,
    training,
    vectors,
    versions,
)
from vigilake.plans.publishing import publish_event_star
from vigilake.sources import manifest, schemas
from vigilake.sources.archives import ArchiveSource, RecordedArchives, WebArchives
from vigilake.sources.store import Store
from vigilake.streaming.archives import start_archive_stream
from vigilake.streaming.curated import start_curation_stream
from vigilake.streaming.deliveries import start_delivery_stream
from vigilake.streaming.enrichment import start_enrichment_stream
from vigilake.streaming.event_counts import start_event_count_stream
from vigilake.streaming.runner import read_parquet_stream

JOB_COMMANDS = CommandRegistry()


def _read_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.manifest:
        raise ValueError("this job needs --manifest")
    if args.manifest.startswith(("http://", "https://")) or args.manifest.endswith(
        ".json"
    ):
        return manifest.capture_manifest(spark, args.manifest)
    return spark.read.schema(schemas.MANIFEST_PAGES).parquet(args.manifest)


def _resolve_source(store: Store, args: Arguments) -> tuple[DataFrame, ArchiveSource]:
    manifest_df = _read_manifest(store.spark, args)
    if args.archives:
        archives_df = store.spark.read.schema(schemas.ARCHIVES).parquet(args.archives)
        return manifest_df, RecordedArchives(archives_df)
    schemes = ("https", "http", "file") if args.allow_file_urls else ("https", "http")
    return manifest_df, WebArchives(store.path("downloads"), schemes)


def _resolve_classifier(store: Store, args: Arguments) -> Classifier:
    return training.choose_classifier(store, args.cues)


@JOB_COMMANDS.add(
    "deploy",
    "--store",
    *SOURCE_OPTIONS,
    "--cues",
    "--scope",
    "--sample-size",
    "--min-corpus-rows",
    "--base-url",
)
def run_deploy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill, reconcile, curate, index, enrich and verify a new store."""
    settings = deployment.Settings(
        args.scope, args.sample_size, args.min_corpus_rows, args.base_url
    )
    store = Store(spark, args.store)
    return deployment.deploy(
        store, *_resolve_source(store, args), _resolve_classifier(store, args), settings
    )


@JOB_COMMANDS.add(
    "update", "--store", *SOURCE_OPTIONS, "--cues", "--mode", "--scope", "--base-url"
)
def run_update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Sync the raw table and propagate the changes to all downstream layers."""
    settings = deployment.Settings(args.scope, base_url=args.base_url)
    store = Store(spark, args.store)
    mode = args.mode or "SYNC"
    return deployment.update(
        store,
        *_resolve_source(store, args),
        _resolve_classifier(store, args),
        settings,
        mode,
    )


@JOB_COMMANDS.add("adopt", "tables", "--store", "--data")
def run_adopt(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap a store from existing external tables."""
    adopt.adopt(Store(spark, args.store), args.data, *args.tables)


@JOB_COMMANDS.add(
    "ingest",
    "--store",
    *SOURCE_OPTIONS,
    "--mode",
    "--max-partitions",
    "--filter",
    "--scope",
)
def run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load archives into the raw table, by default those not yet loaded."""
    store = Store(spark, args.store)
    mode = args.mode or "BACKFILL"
    limits = args.max_partitions, args.filter, args.scope
    return ingest.ingest(store, *_resolve_source(store, args), mode, *limits)


@JOB_COMMANDS.add("status", "--store")
def run_status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show load progress as partition and row counts per ledger status."""
    return quality.load_status(Store(spark, args.store).ledger.current())


@JOB_COMMANDS.add("reconcile", "--store", "--manifest")
def run_reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """List partitions that are inconsistent across the manifest, ledger and raw table."""
    store = Store(spark, args.store)
    files_df = manifest.list_current_files(_read_manifest(spark, args))
    return quality.reconcile_partitions(
        files_df, store.ledger.current(), store.raw.read()
    )


@JOB_COMMANDS.add("repair", "--store", *SOURCE_OPTIONS)
def run_repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload partitions whose loaded rows do not match the ledger."""
    store = Store(spark, args.store)
    return ingest.repair(store, *_resolve_source(store, args))


@JOB_COMMANDS.add("land", "--store", "--inbox")
def run_land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load delivered JSON Lines files into the raw table."""
    return landing.land_deliveries(Store(spark, args.store), args.inbox)


@JOB_COMMANDS.add("curate", "--store", "--full")
def run_curate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the curated tables and the problem sketches."""
    store = Store(spark, args.store)
    rebuilt_df = refresh.refresh_curated(store, args.full)
    refresh.refresh_problem_summaries(store)
    return rebuilt_df


@JOB_COMMANDS.add("publish", "--store", "--full")
def run_publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the denormalized event table for join-free metrics and return row counts by year."""
    return profiling.count_reports_by_year(
        publish_event_star(Store(spark, args.store), args.full)
    )


@JOB_COMMANDS.add("index", "--store", "--full", "--base-url")
def run_index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the keyword index."""
    return indexing.refresh_index(Store(spark, args.store), args.full, args.base_url)


@JOB_COMMANDS.add("embed", "--store", "--full")
def run_embed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the embeddings of the indexed documents; --full refits the encoder."""
    return vectors.refresh_vectors(Store(spark, args.store), refit=args.full)


@JOB_COMMANDS.add("index-meanings", "--store", "--full")
def run_index_meanings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the semantic search index; --full refits the encoders and index cells."""
    return meanings.refresh_meanings(Store(spark, args.store), refit=args.full)


@JOB_COMMANDS.add("resolve", "--store")
def run_resolve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish each report's latest version under resolved/ and return row counts by status."""
    store = Store(spark, args.store)
    return versions.resolve_versions(store, store.raw.read()).groupBy("status").count()


@JOB_COMMANDS.add("themes", "--store", "--themes")
def run_themes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster the stored embeddings into failure themes and return each segment's theme."""
    store = Store(spark, args.store)
    if not store.encoder.exists():
        raise ValueError("the store has no vectors; run embed first")
    return vectors.discover_themes(
        store, store.vectors.read(), args.themes, LATENT_WIDTH
    )


@JOB_COMMANDS.add(
    "enrich",
    "extent",
    "--store",
    "--cues",
    "--sample-size",
    "--min-corpus-rows",
    "--batch-size",
)
def run_enrich(spark: SparkSession, args: Arguments) -> DataFrame:
    """Label a sample (overwriting the table), the next batch, or all pending descriptions."""
    store = Store(spark, args.store)
    inputs = store, Star.stored(store).narratives, _resolve_classifier(store, args)
    if args.extent == "sample":
        return enrichment.enrich_sample(*inputs, args.sample_size, args.min_corpus_rows)
    if args.extent == "batch":
        return enrichment.enrich_incremental(*inputs, args.batch_size)
    return (
        enrichment.enrich_until_done(*inputs, args.batch_size)
        .where("added")
        .drop("added")
    )


@JOB_COMMANDS.add("train", "--store", "--test-from")
def run_train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model for each taxonomy on the stored labels and list the store's models."""
    store = Store(spark, args.store)
    documents_df = store.documents.read()
    labels_df = store.all_enrichment()
    for taxonomy in TAXONOMIES:
        training.train_model(store, documents_df, labels_df, taxonomy, args.test_from)
    return store.models.read()


@JOB_COMMANDS.add("monitor", "--store", "--at")
def run_monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the daily data quality metrics for the event table."""
    store = Store(spark, args.store)
    return monitoring.run_monitors(store, Star.stored(store).events, args.at)


@JOB_COMMANDS.add("profile", "--store")
def run_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the data profile."""
    store = Store(spark, args.store)
    ingest_dfs = store.raw.read(), store.ledger.current(), store.manifest_history.read()
    return monitoring.write_profile(store, Star.stored(store), *ingest_dfs)


@JOB_COMMANDS.add(
    "follow", "stream", "--store", "--inbox", "--every", "--manifest", "--cues"
)
def run_follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    store = Store(spark, args.store)
    stream_df = read_parquet_stream(spark, args.inbox, STREAM_SCHEMAS[args.stream])
    stream_starters = {
        "archives": lambda: start_archive_stream(
            store, stream_df, _read_manifest(spark, args), args.every
        ),
        "loads": lambda: start_curation_stream(store, stream_df, every=args.every),
        "deliveries": lambda: start_delivery_stream(store, stream_df, args.every),
        "event-counts": lambda: start_event_count_stream(store, stream_df, args.every),
        "descriptions": lambda: start_enrichment_stream(
            store, stream_df, _resolve_classifier(store, args), args.every
        ),
    }
    stream_starters[args.stream]().awaitTermination()
