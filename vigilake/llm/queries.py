"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.frames import create_local_df
from vigilake.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    neighbours,
    packing,
    pii,
    segmentation,
    token_counts,
    tokenizing,
    toxicity,
    url_filter,
)
from vigilake.llm.pii_labelers import PII_KINDS

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 2048

URL_RULES = [
    {"host": "org", "path": "/", "verdict": url_filter.ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": url_filter.BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": url_filter.BLOCK},
    {"host": "com", "path": "/fr/", "verdict": url_filter.ALLOW},
    {"host": "com", "path": "/de/", "verdict": url_filter.BLOCK},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory.

    Single-file tables are rebalanced, since a file with one row group is read by a single task.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.hint("rebalance") if len(df.inputFiles()) == 1 else df


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece."""
    pieces = tokenizing.tokenize_into_pieces(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, keep_ids=False
    )
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences after best-fit packing."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line or differ from one by a single word."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context limit."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    references = language_id.fit_references(docs.where(~held_out))
    return language_id.identify_languages(docs, references).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out one of three folds."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(3, 1))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "evidence",
        "n_clauses",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_similar_documents(docs, width=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair documents with the benchmark items they contain, matching full items or long lines.

    A pair's similarity is the maximum over the full item and each of its long lines.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.Decontaminator().find(
        docs, decontamination.with_long_line_items(benchmark)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, segmenting hostnames with the pages' vocabulary."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(pages, rules, segmentation.count_words(page_texts))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    return neighbours.NeighbourSearch(k=20).nearest(vectors, queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the four base kinds."""
    base_kinds = [kind.name for kind in PII_KINDS if kind.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ],
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
