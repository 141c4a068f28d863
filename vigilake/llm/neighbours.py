"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and
Lazebnik, 2011). Each shard is indexed by code substrings. All codes within a Hamming radius of a
query are retrieved and reranked using the original vectors. The radius is calibrated as the
smallest that achieves the target recall on a sample of queries.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    take_ordered,
    create_local_df,
    materialize,
    top_per_key,
)
from vigilake.llm import hamming
from vigilake.llm.batches import Batches, Ragged

_ROTATION_STEPS = 30
_SCORES_PER_STEP = 1 << 20
_HIT_SCHEMA = "query_id long, vec_id long, score double, bits_apart int"

logger = logging.getLogger(__name__)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.of(embeddings).values.astype(np.float64).reshape(len(embeddings), -1)


def _augment_to_equal_norm(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale and pad vectors to unit norm, reducing inner product search to angular search."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=1).view(np.uint64)


class BinaryCoder(NamedTuple):
    """Binary encoder defined by a learned rotation and the maximum norm of the indexed vectors."""

    rotation: np.ndarray
    longest: float

    @staticmethod
    def fit(sample: np.ndarray, max_norm: float, bits: int) -> "BinaryCoder":
        """Fit the rotation by alternating sign quantisation and orthogonal Procrustes updates."""
        points = _augment_to_equal_norm(sample, max_norm)
        cross_covariance = np.random.default_rng(0).normal(size=(points.shape[1], bits))
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = points.T @ np.sign(points @ rotation)
        return BinaryCoder(rotation, max_norm)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _augment_to_equal_norm(vectors, self.longest) @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(vectors @ self.rotation[:-1])


def _rerank_candidates(
    queries: pa.Table,
    rows: pa.Table,
    coder: BinaryCoder,
    k: int,
    candidates: Iterator[np.ndarray],
) -> pa.Table:
    """Return each query's top k candidate rows by exact inner product."""
    row_vectors = _to_matrix(rows["embedding"])
    query_vectors = _to_matrix(queries["embedding"])
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_idx, scores = [], []
    for query_id, query_vector, candidate_idx in zip(
        query_ids, query_vectors, candidates
    ):
        candidate_idx = candidate_idx[row_ids[candidate_idx] != query_id]
        # Sum row by row so identical vectors get identical scores regardless of position.
        products = (row_vectors.take(candidate_idx, axis=0) * query_vector).sum(axis=1)
        top_k = np.lexsort((row_ids[candidate_idx], -products))[:k]
        row_idx.append(candidate_idx[top_k])
        scores.append(products[top_k])
    query_idx = np.repeat(np.arange(len(query_vectors)), list(map(len, row_idx)))
    row_idx = np.concatenate(row_idx)
    distances = hamming.hamming_distances(
        coder.query_codes(query_vectors)[query_idx],
        coder.row_codes(row_vectors)[row_idx],
    )
    columns = [
        query_ids[query_idx],
        row_ids[row_idx],
        np.concatenate(scores),
        distances,
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "bits_apart"])


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    coder: BinaryCoder,
    k: int,
    radius: int,
    n_rows: int,
) -> pa.Table:
    """Index one shard of the ``n_rows`` rows, then retrieve and rerank each query's candidates."""
    index = hamming.MultiProbeIndex(coder.row_codes(_to_matrix(shard["embedding"])))
    # Expand the radius for queries with too few candidates, so the shards together yield k hits.
    min_candidates = min(len(shard), math.ceil((k + 1) * len(shard) / n_rows))

    def retrieve_candidates(code: np.ndarray) -> np.ndarray:
        extra_radius = 0
        while (
            len(candidates := index.within(code, radius + extra_radius))
            < min_candidates
        ):
            extra_radius = 2 * extra_radius + 2
        return candidates

    codes = coder.query_codes(_to_matrix(queries["embedding"]))
    return _rerank_candidates(queries, shard, coder, k, map(retrieve_candidates, codes))


def _assign_tiles(
    rows: DataFrame, queries: DataFrame, n_shards: int, n_blocks: int
) -> DataFrame:
    """Hash rows into shards and queries into blocks, replicated for every (shard, block) pair."""
    bucket_counts = {"shard": n_shards, "block": n_blocks}

    def bucket_and_replicate(
        vectors: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return vectors.select(
            "vec_id",
            "embedding",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), bucket_counts[bucket_col])
            .cast("int")
            .alias(bucket_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
            ).alias(replica_col),
        )

    return bucket_and_replicate(rows, "shard", "block").unionByName(
        bucket_and_replicate(queries, "block", "shard")
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _l2_norm(embedding_col: str) -> Column:
    return F.aggregate(embedding_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep vectors with an id and a positive, finite norm (``length``), deduplicated by id."""
    with_norms = vectors.select(F.col("vec_id").cast("long"), "embedding").withColumn(
        "length", _l2_norm("embedding")
    )
    has_valid_norm = (F.col("length") > 0) & (F.col("length") < math.inf)
    valid_vectors = with_norms.where(F.col("vec_id").isNotNull() & has_valid_norm)
    return materialize(first_per_key(valid_vectors, ["vec_id"], ["embedding"]))


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return (
        take_ordered(vectors, [F.xxhash64("vec_id")], sample_size)
        .toArrow()
        .sort_by("vec_id")
    )


class NeighbourSearch(NamedTuple):
    """Settings for a nearest neighbour search over rows of ``vec_id`` and ``embedding``.

    The rotation is fitted to at most ``sample_rows`` vectors, but every row is indexed. At most
    ``sample_queries`` queries are also run by brute force over all rows to calibrate the radius
    for ``recall``. Each task holds about ``shard_rows`` rows and ``block_rows`` queries.

    Vectors are excluded if they are null or zero, contain a null or non-finite value, have no id
    or differ from the most common dimension. For duplicate ids, the vector that sorts first is
    kept. Other columns are ignored. The result is empty if there are no rows or no queries.
    """

    k: int = 20
    recall: float = 0.97
    bits: int = 128
    sample_rows: int = 5_000
    sample_queries: int = 256
    shard_rows: int = 8_192
    block_rows: int = 8_192

    def _radius(self, rows: DataFrame, queries: DataFrame, coder: BinaryCoder) -> int:
        sample = _sample_vectors(queries, self.sample_queries)
        k = self.k
        chunk_size = max(1, _SCORES_PER_STEP // len(sample))

        def brute_force_search(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = pa.table(batch.slice(start, chunk_size))
                    scores = (
                        _to_matrix(sample["embedding"])
                        @ _to_matrix(chunk["embedding"]).T
                    )
                    top_idx = np.argpartition(-scores, min(k, len(chunk) - 1))[
                        :, : k + 1
                    ]
                    yield from _rerank_candidates(
                        sample, chunk, coder, k, iter(top_idx)
                    ).to_batches()

        true_hits = _top_k_hits(rows.mapInArrow(brute_force_search, _HIT_SCHEMA), k)
        distances = np.array([hit.bits_apart for hit in true_hits.collect()] or [0])
        radius = int(np.quantile(distances, self.recall, method="higher"))
        logger.info(
            "Radius %d recalls %.3f of the sample", radius, (distances <= radius).mean()
        )
        return radius

    def _hits(
        self, rows: DataFrame, queries: DataFrame, n_rows: int, max_norm: float
    ) -> DataFrame:
        sample = _to_matrix(_sample_vectors(rows, self.sample_rows)["embedding"])
        coder = BinaryCoder.fit(sample, max_norm, self.bits)
        search_args = coder, self.k, self._radius(rows, queries, coder), n_rows

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            is_query = tile["is_query"].to_numpy()
            if is_query.any() and not is_query.all():
                hits = _search_shard(
                    tile.filter(is_query), tile.filter(~is_query), *search_args
                )
                yield from hits.to_batches()

        n_shards = math.ceil(n_rows / self.shard_rows)
        tiles = _assign_tiles(
            rows, queries, n_shards, math.ceil(queries.count() / self.block_rows)
        )
        return tiles.groupBy("shard", "block").applyInArrow(search_tile, _HIT_SCHEMA)

    def nearest(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k hits.

        A query never matches its own id, and ties go to the smaller id. The score is the inner
        product of the original vectors in double precision.
        """
        if self.bits < 64 or self.bits % 64:
            raise ValueError("the number of bits must be a positive multiple of 64")
        rows = _filter_valid_vectors(vectors)
        dim = F.size("embedding")
        stats_by_dim = rows.groupBy(dim.alias("size")).agg(
            F.count("*").alias("rows"), F.max("length").alias("longest")
        )
        index_stats = stats_by_dim.orderBy(F.desc("rows"), "size").first()
        has_index_dim = dim == (index_stats.size if index_stats else 0)
        rows = rows.where(has_index_dim)
        queries = _filter_valid_vectors(queries).where(has_index_dim)
        if queries.isEmpty():
            hits = create_local_df(queries.sparkSession, [], _HIT_SCHEMA)
        else:
            hits = self._hits(rows, queries, index_stats.rows, index_stats.longest)
        return _top_k_hits(hits, self.k).select("query_id", "rank", "vec_id", "score")
