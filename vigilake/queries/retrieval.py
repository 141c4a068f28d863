"""Queries that index and search the narratives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.frames import materialize
from vigilake.functions.text import token_count
from vigilake.functions.vectors import dot
from vigilake.names import DEVICES, EVENTS, PARTITION_COLUMN, PROBLEMS, TEXT_KEY
from vigilake.operators import clustering, corpus, encoders, search, summaries
from vigilake.operators.keyword_index import KeywordIndex, vocabulary
from vigilake.operators.notice import with_disclaimer
from vigilake.operators.text_models import create_token_count_model
from vigilake.plans import indexing, meanings, vectors
from vigilake.plans.indexing import INDEXED_TABLES
from vigilake.plans.landing import land_lines
from vigilake.queries.common import (
    load_cue_classifier,
    open_lazy_star,
    open_parsed_star,
    create_scratch_store,
)
from vigilake.sources.inputs import read_input
from vigilake.sources.paths import stage_to_parquet
from vigilake.sources.store import Store

TOP_K = 10
FILTERED_TOP_K = 15


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_requests")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "narrative_embeddings")


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.select_citable_segments(open_lazy_star(spark, data_dir).narratives)


def _load_citation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.select_citation_ids(open_lazy_star(spark, data_dir).narratives)


def _build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    return corpus.search_documents(
        star, segments=corpus.select_citable_staged(star.narratives)
    )


def _run_hybrid_search(
    index: KeywordIndex, requests: DataFrame, data_dir: str, k: int
) -> DataFrame:
    return search.hybrid_search(
        index, _read_embeddings(requests.sparkSession, data_dir), requests, k
    )


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable segments with their attributes, citation title and source URL.

    The result is not deduplicated; the index is built from ``search_documents``.
    """
    return corpus.build_search_corpus(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one citable document per segment id.

    Deduplication is deterministic, so citations are stable across runs.
    """
    return _build_documents(spark, data_dir).drop(PARTITION_COLUMN)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the keyword index, and return its vocabulary.

    No stop-word removal or stemming is applied, so lot numbers and error codes stay searchable.
    """
    store = Store.scratch(spark)
    indexing.build_index(store, open_parsed_star(spark, data_dir, *INDEXED_TABLES))
    return vocabulary(store.postings.read())


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index vocabulary before and after landing the staged deliveries.

    The refresh is incremental: only affected documents are reindexed, but the result matches a
    full rebuild.
    """
    store = create_scratch_store(spark, data_dir, "raw_device_event")

    def refresh_vocabulary(suffix: str) -> DataFrame:
        indexing.refresh_index(store)
        counts = vocabulary(store.postings.read()).drop("max_count")
        return counts.toDF("term", f"documents_{suffix}", f"occurrences_{suffix}")

    before = materialize(refresh_vocabulary("before"))
    land_lines(store, read_input(spark, data_dir, "staged_lines"))
    comparison = before.join(refresh_vocabulary("after"), "term", "full").fillna(0)
    return comparison.select(
        "term",
        "documents_before",
        "documents_after",
        "occurrences_before",
        "occurrences_after",
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keyword matches for each request.

    Hits are ranked by BM25, with the text key as tiebreaker. Filters are ignored.
    """
    num_tokens = token_count(F.col("narrative_text"))
    segments = corpus.select_citable_staged(open_lazy_star(spark, data_dir).narratives)
    index = KeywordIndex.built(segments.withColumn("token_count", num_tokens))
    return search.keyword_search(index, _read_requests(spark, data_dir))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest segments for each request, using the precomputed embeddings.

    This is an exact search over all valid vectors, and the baseline for ``vector_search_approx``.
    """
    return search.vector_search(
        _load_citation_ids(spark, data_dir),
        _read_embeddings(spark, data_dir),
        _read_requests(spark, data_dir),
    )


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a vector index, and return ten approximate nearest neighbours per request.

    Scores are exact cosine similarities, but segments in unprobed cells can be missed.
    """
    store = Store.scratch(spark)
    vectors.build_vector_index(
        store, _load_citation_ids(spark, data_dir), _read_embeddings(spark, data_dir)
    )
    requests = _read_requests(spark, data_dir)
    return clustering.probe_cells(
        store.cells.read(), store.cell_vectors.read(), requests
    )


def narrative_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten segments for each request, with citations, ignoring filters.

    Hybrid search fuses the keyword and vector rankings, so a hit may match lexically, semantically
    or both.
    """
    index = KeywordIndex.built(_build_documents(spark, data_dir))
    hits = _run_hybrid_search(
        index, _read_requests(spark, data_dir).drop("filters"), data_dir, TOP_K
    )
    return hits.drop("product_code", "brand_name")


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen segments that match each request's filters, with citations.

    Filters are applied before ranking, so excluded segments do not count towards the limit.
    """
    store = Store.scratch(spark)
    requests = _read_requests(spark, data_dir)
    indexing.build_index(store, open_parsed_star(spark, data_dir, *INDEXED_TABLES))
    return _run_hybrid_search(
        KeywordIndex.stored(store), requests, data_dir, FILTERED_TOP_K
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request's filtered hits by product code, brand and event type.

    The facets show whether a failure affects one product or many.
    """
    return search.search_facets(filtered_search(spark, data_dir))


def failure_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the failure patterns in each request's filtered hits, with citations.

    Returns one row per request. Every statement is a count or a quotation with its source.
    """
    index = KeywordIndex.built(_build_documents(spark, data_dir))
    requests = _read_requests(spark, data_dir)
    hits = _run_hybrid_search(index, requests, data_dir, FILTERED_TOP_K)
    problems = open_lazy_star(spark, data_dir).problems
    return summaries.summarise_hits(hits, requests, index.documents, problems)


def supporting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source reports of each request's filtered hits by failure mode.

    Each row has the report key, number and event type, and a quote containing the mode's cue.
    """
    index = KeywordIndex.built(_build_documents(spark, data_dir))
    hits = _run_hybrid_search(
        index, _read_requests(spark, data_dir), data_dir, FILTERED_TOP_K
    )
    return summaries.supporting_reports(
        hits, index.documents, load_cue_classifier(spark, data_dir)
    )


def semantic_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten semantic matches for each request's query text, with citations.

    No external model is needed: similarity between phrasings is learned from the device problems
    coded on their reports.
    """
    star = open_parsed_star(spark, data_dir, *INDEXED_TABLES, PROBLEMS)
    segments = corpus.select_citable_segments(star.narratives)
    hits = encoders.semantic_search(
        segments, star.problems, _read_requests(spark, data_dir), TOP_K
    )
    cited_hits = corpus.join_hit_documents(hits, star)
    return with_disclaimer(
        cited_hits.select(*hits.columns, *search.CITATION_COLUMNS, "narrative_text")
    )


def semantic_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the semantic index, land the staged deliveries, then refresh and search the index.

    The refresh encodes only changed partitions. Each request gets fifteen cited segments from its
    nearest cells that match its filters. Precomputed embeddings are used only to evaluate the hits.
    """
    store = create_scratch_store(spark, data_dir, "raw_device_event")
    requests = _read_requests(spark, data_dir)

    def refresh_indexes() -> None:
        indexing.refresh_index(store)
        meanings.refresh_meanings(store)

    refresh_indexes()
    land_lines(store, read_input(spark, data_dir, "staged_lines"))
    refresh_indexes()
    index = meanings.MeaningIndex.load(store)
    hits = materialize(index.search(requests, FILTERED_TOP_K))
    index.mean_lift(hits, requests, _read_embeddings(spark, data_dir))
    return hits.drop("product_code", "brand_name")


def embed_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every searchable segment with a supplied model, and return stats per stored vector.

    Uses a placeholder model of 768 hashed token counts; any ``TextModel`` can replace it.
    """
    segments = stage_to_parquet(_load_segments(spark, data_dir), "segments")
    stored_embeddings = vectors.embed_with_model(
        Store.scratch(spark), segments, create_token_count_model()
    )
    embedding = F.col("embedding")
    dimension = F.size("embedding")
    return stored_embeddings.select(
        TEXT_KEY,
        dimension.alias("width"),
        F.size(F.array_remove(embedding, F.lit(0).cast("float"))).alias(
            "nonzero_values"
        ),
        dot(embedding.cast("array<double>"), F.sequence(F.lit(1), dimension)).alias(
            "weighted_sum"
        ),
    )


def embed_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every searchable segment with an encoder fitted to the corpus.

    The encoder is stored with the vectors. Existing labels are used only to validate that segments
    with the same failure mode have similar embeddings.
    """
    store = Store.scratch(spark)
    embeddings = vectors.embed_documents(store, _load_segments(spark, data_dir))
    vectors.check_embeddings(
        store, embeddings, read_input(spark, data_dir, "event_enrichment")
    )
    return embeddings


def failure_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring failure themes by clustering the precomputed narrative embeddings.

    The segments with the smallest ``distance`` are the most representative of their theme.
    """
    return vectors.discover_themes(
        Store.scratch(spark), _read_embeddings(spark, data_dir)
    )
