import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    random_text,
    table,
)
from tests.support import row_counter
from vigilake.llm import queries, statements
from vigilake.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from vigilake.llm.shingle_sets import (
    region_link_matrix,
    build_shingle_sets,
    compute_signatures,
    assign_voronoi_regions,
)
from vigilake.llm.voronoi_join import assign_regions, find_links_in_regions


def reference_shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_links(texts: list, width: int, percent: int) -> list[tuple[int, int]]:
    pairs = combinations(
        enumerate(reference_shingle_set(text, width) for text in texts), 2
    )
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_groups(texts: list, width: int, percent: int) -> list[tuple]:
    links, groups = reference_links(texts, width, percent), list(range(len(texts)))
    for i, j in links:
        target_group, source_group = sorted((groups[i], groups[j]))
        groups = [target_group if group == source_group else group for group in groups]
    degree = Counter(node for link in links for node in link)
    return [
        (n, len(reference_shingle_set(text, width)), groups[n], degree[n])
        for n, text in enumerate(texts)
    ]


def make_near_duplicate_texts(
    seed: int, num_clusters: int, cluster_size: int
) -> list[str]:
    """Generate text clusters by small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(num_clusters):
        cluster = [random_words(rng, rng.choice([12, 35, 70, 140, 290]))]
        while len(cluster) < cluster_size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 2))
            )
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_similar_pairs_share_a_signature_and_a_region(width, percent):
    texts = make_near_duplicate_texts(percent, 25, 10)
    sets = build_shingle_sets(pa.array(texts), width)
    links = reference_links(texts, width, percent)
    signatures = compute_signatures(sets, pa.array(sets.values[::3]), percent)
    region_mask = assign_voronoi_regions(sets, sets.take(np.arange(40)), percent)
    assert links
    for i, j in links:
        assert set(signatures.row(i)) & set(signatures.row(j))
        assert (region_mask[i] & region_mask[j]).any()


def test_region_join_with_subregions_matches_brute_force():
    texts = make_near_duplicate_texts(1, 6, 40)
    all_rows_mask = np.ones(len(texts), bool)
    link_matrix = region_link_matrix(
        build_shingle_sets(pa.array(texts), 3), all_rows_mask, all_rows_mask, 90
    )
    assert list(map(tuple, np.argwhere(np.triu(link_matrix)))) == reference_links(
        texts, 3, 90
    )


def test_large_region_split_by_pivots_counts_each_link_once(spark):
    texts = make_near_duplicate_texts(2, 6, 25)
    sets = build_shingle_sets(pa.array(texts), 3)
    rows = [(bytes([n]), 1, row.tolist()) for n, row in enumerate(sets.rows())]
    shingles_df = table(spark, rows, "digest binary, copies long, shingles array<long>")
    members_df = assign_regions(
        shingles_df, F.array(F.lit(7).cast("long")), F.array().cast("array<long>")
    )
    links_df = find_links_in_regions(
        members_df, 90, count_links=True, sets_per_block=25
    )
    link_counts = {
        digest[0]: n
        for digest, n in links_df.groupBy("digest").sum("n_links").collect()
    }
    assert link_counts == Counter(
        node for link in reference_links(texts, 3, 90) for node in link
    )


def test_groups_and_link_counts_match_brute_force(spark):
    boilerplate = random_text(0, 60)
    long_text = random_text(1, 40_000)
    texts = [
        *make_near_duplicate_texts(3, 12, 6),
        *make_near_duplicate_texts(4, 2, 45),
        long_text,
        f"{long_text} more",
    ]
    texts += [f"{boilerplate} {random_text(seed, seed % 9)}" for seed in range(10, 40)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    result_df = find_similar_documents(
        documents(spark, enumerate(texts)), 3, 90, sets_per_block=15
    )
    assert row_counter(result_df) == Counter(reference_groups(texts, 3, 90))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        *make_near_duplicate_texts(5, 8, 5),
        *make_near_duplicate_texts(6, 2, 40),
        None,
        None,
        "",
    ]
    rows = list(enumerate(texts))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, random_text(1, 30)),
        (5, random_text(2, 30)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, sets_per_block=12)
    representatives = [
        rows[n] for n, _, group, _ in reference_groups(texts, 5, 80) if n == group
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert row_counter(deduplicated_df, "doc_id", "text") == Counter(
        [*representatives, *rows[-2:]]
    )


def test_near_duplicate_groups_query_matches_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statements.NEAR_DUPLICATE_GROUPS).fetchall()
    assert row_counter(queries.near_duplicate_groups(spark, sample_dir)) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).isEmpty()
