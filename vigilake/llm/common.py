"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.frames import materialize_for_join

Built = TypeVar("Built")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the columns an operator reads, avoiding name collisions with those it adds."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def document_key() -> Column:
    """Build a key that identifies documents even when ids are duplicated or null.

    Keys sort by id, nulls last. Rows with the same id and text share a key and count as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Pack each document into a ``row`` struct and join to ``results`` on the ``document`` key.

    If ``results`` is small enough it is broadcast, which avoids shuffling the text.
    """
    packed = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    return packed.join(materialize_for_join(results), "document", how)


def broadcast_worker_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast size-bounded plain data and return a getter that builds one object per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan. ``combine`` must be associative with identity 0.

    The stride doubles at each step, so the cost is O(n log n) rather than quadratic.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)
