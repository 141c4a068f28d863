"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. The four cleaning stages preserve their input
columns, including any extra ones. They pass through rows with null or blank text, or with a null
in any other column, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import jaccard_join, line_dedup, toxicity
from vigilake.llm.decontamination import Decontaminator, with_long_line_items
from vigilake.llm.queries import pack_documents, read_table, toxicity_model
from vigilake.session import new_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring 0.7 or higher under a model trained on ``sf_dir``'s labelled data."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified text. Duplicate rows are left for the next stage.
    """
    deduped_df = line_dedup.drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    is_unchanged = F.col("lines_removed") == 0
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(is_unchanged, F.col("original")).otherwise(updated_row).alias("row")
    return (
        deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row)
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or one of its long lines.

    Lines are matched individually because line deduplication has already removed the inner lines
    of any item that leaked more than once.
    """
    benchmark_df = with_long_line_items(read_table(spark, sf_dir, "benchmark"))
    return Decontaminator().drop_contaminated(docs, benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences; a null text contributes only its end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
