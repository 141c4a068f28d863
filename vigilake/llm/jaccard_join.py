"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join. Unrelated texts all lie at a distance of
nearly 1 from any pivot, so Voronoi partitioning of the whole corpus would replicate every text to
most regions. Initial regions are therefore seeded from signatures that similar sets are guaranteed
to share, then refined by the pivots in ``voronoi_join``. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    materialize_for_join,
    materialize,
)
from vigilake.llm.batches import Batches, rebatch_by_text_size
from vigilake.llm.common import (
    document_key,
    select_id_and_text,
    join_documents,
    broadcast_worker_factory,
)
from vigilake.llm.shingle_sets import build_shingle_sets, compute_signatures
from vigilake.llm.voronoi_join import (
    SETS_PER_BLOCK,
    assign_regions,
    find_links_in_regions,
)
from vigilake.operators.components import connected_components

# A shingle is common if it makes up at least 1 in N recurrences, so at most N shingles qualify.
_COMMON_SHINGLE_ONE_IN = 1 << 18
_MIN_OCCURRENCES_PER_SLICE = 3


def _find_common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Find boilerplate shingles across the corpus. They affect performance only, not results."""

    def count_recurring_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, counts = np.unique_counts(
                build_shingle_sets(batch["text"], width).values
            )
            count_batch = pa.record_batch({"shingle": shingles, "count": counts})
            yield count_batch.filter(counts >= _MIN_OCCURRENCES_PER_SLICE)

    partial_counts = docs.select("text").mapInArrow(
        count_recurring_shingles, "shingle long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (
        counts.where(F.col("count") >= total / _COMMON_SHINGLE_ONE_IN)
        .toArrow()["shingle"]
        .to_numpy()
    )


def _compute_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``document`` key and its shingle set's ``digest``, size and ``signatures``."""
    get_common_shingles = broadcast_worker_factory(
        docs.sparkSession, pa.array, _find_common_shingles(docs, width)
    )

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()
                    ),
                    "n_shingles": sets.sizes,
                    "signatures": compute_signatures(
                        sets, get_common_shingles(), percent
                    ).to_arrow(),
                }
            )

    keyed_docs = docs.select(document_key().alias("document"), "text")
    schema = f"{keyed_docs.drop('text').schema.toDDL()}, digest binary, n_shingles long"
    return materialize(
        keyed_docs.mapInArrow(
            compute_batch_signatures, f"{schema}, signatures array<long>"
        )
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    return sets.select("tag", F.explode("signatures").alias("signature"))


def _aggregate_signature_seeds(sets: DataFrame) -> DataFrame:
    """Return each signature's minimum ``tag`` as its ``seed``, and whether multiple tags share it."""
    is_shared = (F.min("tag") < F.max("tag")).alias("is_shared")
    return (
        _explode_signatures(sets)
        .groupBy("signature")
        .agg(F.min("tag").alias("seed"), is_shared)
    )


def _filter_candidate_sets(doc_signatures: DataFrame) -> DataFrame:
    """Keep only sets that share a signature, comparing counts to avoid a join on the postings."""
    sets = doc_signatures.select(F.xxhash64("digest").alias("tag"), "signatures")
    unshared_counts = (
        _aggregate_signature_seeds(sets)
        .where(~F.col("is_shared"))
        .groupBy("seed")
        .count()
    )
    candidates = (
        sets.select("tag", F.size("signatures")).distinct().subtract(unshared_counts)
    )
    return materialize(
        sets.join(materialize_for_join(candidates.select("tag")), "tag", "left_semi")
    )


def _assign_seed_regions(doc_signatures: DataFrame) -> DataFrame:
    """Return the ``regions`` of each set that shares a signature with another, keyed by ``tag``.

    All sets with a given signature go to one region. Its id is the minimum tag that any of them
    shares a signature with, so a cluster of near-duplicates usually lands in a single region.
    """
    sets = _filter_candidate_sets(doc_signatures)
    shared_postings = skew_aware_join(
        _explode_signatures(sets),
        _aggregate_signature_seeds(sets).where("is_shared"),
        "signature",
    )
    seeds = materialize(
        shared_postings.groupBy("tag").agg(F.collect_set("seed").alias("all"))
    )
    tag_seeds = seeds.select(
        "tag", F.array_min("all").alias("least"), F.explode("all").alias("seed")
    )
    seed_regions = tag_seeds.groupBy("seed").agg(F.min("least").alias("region"))
    regions = F.sort_array(F.collect_set("region")).alias("regions")
    return skew_aware_join(tag_seeds, seed_regions, "seed").groupBy("tag").agg(regions)


def _build_region_members(
    docs: DataFrame, seeded_sets: DataFrame, width: int
) -> DataFrame:
    """Recompute shingles for one document per seeded set and assign the set to its regions."""

    def add_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = build_shingle_sets(batch["text"], width).to_arrow()
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = join_documents(docs, seeded_sets, "inner").select(
        "digest", "copies", "regions", "row.text"
    )
    schema = "digest binary, copies long, regions array<long>, shingles array<long>"
    sets = materialize(texts.mapInArrow(add_shingles, schema))
    return assign_regions(sets, F.col("regions"), F.array().cast("array<long>"))


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, sets_per_block: int, count_links: bool
) -> DataFrame:
    """Return each row's ``document`` and ``n_shingles``, plus ``leader`` and ``n_links`` if linked."""
    if width < 1 or not 50 <= percent <= 100:
        raise ValueError("the width must be positive and the percentage from 50 to 100")
    docs = select_id_and_text(docs)
    doc_signatures = _compute_signatures(docs, width, percent)
    sets = doc_signatures.where(F.col("n_shingles") > 0).groupBy("digest")
    sets = materialize(
        sets.agg(F.min("document").alias("document"), F.count("*").alias("copies"))
    )
    seeded_sets = sets.join(
        _assign_seed_regions(doc_signatures), F.xxhash64("digest") == F.col("tag")
    ).drop("tag")
    links = find_links_in_regions(
        _build_region_members(docs, seeded_sets, width),
        percent,
        count_links,
        sets_per_block,
    )

    components = connected_components(links.select("digest", "root")).toDF(
        "digest", "component"
    )
    duplicate_sets = sets.where(F.col("copies") > 1).withColumn(
        "n_links", F.col("copies") - 1
    )
    link_counts = links.select("digest", "n_links").union(
        duplicate_sets.select("digest", "n_links")
    )
    linked_sets = (
        link_counts.unionByName(components, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.coalesce(F.min("component"), "digest").alias("component"),
            F.sum("n_links").alias("n_links"),
        )
    )
    linked_sets = materialize(linked_sets.join(sets.drop("copies"), "digest"))
    leaders = linked_sets.groupBy("component").agg(F.min("document").alias("leader"))
    clusters = skew_aware_join(linked_sets, leaders, "component").select(
        "digest", "leader", "n_links"
    )
    return doc_signatures.join(materialize_for_join(clusters), "digest", "left")


def find_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two rows are linked if their
    ``width``-word shingle sets have a Jaccard similarity of at least ``percent``. ``component_id``
    is the minimum id in the connected component, and ``n_links`` counts directly linked rows.
    Counting is quadratic in a cluster's distinct near-duplicates, with the work spread over tasks
    that each hold about twice ``sets_per_block`` sets; ``drop_near_duplicates`` avoids this cost.

    A text shorter than ``width`` words is a single shingle. A null text, or one without words, has
    no shingles or links. Duplicate rows link to each other, but sharing only an id does not link
    rows. ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    return _cluster_documents(
        docs, width, percent, sets_per_block, count_links=True
    ).select(
        "document.doc_id",
        "n_shingles",
        F.coalesce("leader", "document")["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Clusters are the same as in ``find_similar_documents``, so rows without words are always kept.
    Ties on id are broken by text hash, then by the remaining columns.
    """
    clustered_docs = _cluster_documents(
        docs, width, percent, sets_per_block, count_links=False
    )
    linked_docs = clustered_docs.where(F.col("leader").isNotNull())
    by_document = linked_docs.groupBy(
        "document", (F.col("leader") == F.col("document")).alias("leads")
    )
    duplicate_keys = materialize(
        by_document.count().where(~F.col("leads") | (F.col("count") > 1))
    )
    deduplicated = join_documents(docs, duplicate_keys, "left_anti")
    duplicate_leaders = duplicate_keys.where("leads")
    if not duplicate_leaders.isEmpty():
        leader_rows = join_documents(docs, duplicate_leaders, "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(leader_rows, ["document"], [F.to_json("row")])
        )
    return deduplicated.select("row.*")
