"""DataFrame utilities that scale to large tables and skewed keys."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegralType, StructType

from vigilake.session import get_shared_folder

SortOrder = Sequence[Column | str]

MAX_BROADCAST_BYTES = 64 << 20
ROWS_FOR_ONE_TASK = 2_000_000

_BYTES_PER_ROW = 48


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its estimated size is within ``max_bytes``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW
    estimated_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if estimated_bytes <= max_bytes else rows


def materialize_for_join(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and broadcast it if small, to avoid shuffling the other."""
    return broadcast_if_small(materialize(rows), max_bytes)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark can read it without Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in the column ``rank``.

    Spark also applies the limit in each task before the shuffle, which limits skew from hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def top(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based row number in a leading ``place`` column."""
    rank_col = F.row_number().over(Window.orderBy(*order)).alias("place")
    return rows.orderBy(*order).limit(k).select(rank_col, "*")


def with_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based row number over a total order without moving all rows to one partition.

    The sort range-partitions the rows; only the per-partition counts go to a single task.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(position_cols))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets_df = partition_stats_df.select(
        "_range", (cumulative_count - F.col("last")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )


def with_row_number_per_key(
    rows: DataFrame, key: str, order: SortOrder, name: str, size: str
) -> DataFrame:
    """Add a 1-based row number and a row count per key, without sending a whole key to one task."""
    numbered_df = with_global_row_number(rows, [key, *order], name)
    key_stats_df = numbered_df.groupBy(key).agg(
        F.min(name).alias("_first"), F.count("*").alias(size)
    )
    key_row_number = F.col(name) - F.col("_first") + 1
    return (
        skew_aware_join(numbered_df, key_stats_df, key)
        .withColumn(name, key_row_number)
        .drop("_first")
    )


def take_ordered(rows: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows of an aggregated DataFrame in a total order.

    A plain limit sends up to ``count`` rows from every shuffle partition to one task, so it is
    used only when that total is small. Larger requests filter on a global row number.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if count * num_partitions <= ROWS_FOR_ONE_TASK:
        return rows.orderBy(*order).limit(count)
    return (
        with_global_row_number(rows, order, "_number")
        .where(F.col("_number") <= count)
        .drop("_number")
    )


def iter_batches(rows: DataFrame, key: str, size: int) -> Iterator[DataFrame]:
    """Yield batches of at most ``size`` rows, split in the order of a unique key.

    The input is evaluated more than once, so materialize it unless it is cheap to recompute.
    """
    if size < 1:
        raise ValueError("the size of a wave must be positive")
    row_count = rows.count()
    if row_count > size:
        numbered_df = with_global_row_number(rows, [key], "_number")
        for offset in range(0, row_count, size):
            batch_df = numbered_df.where(
                F.col("_number").between(offset + 1, offset + size)
            )
            yield materialize(batch_df.drop("_number"))
    elif row_count:
        yield rows


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a string, binary or integer key so that Spark can split hot or null key partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and a side that was just grouped by the join key would not be shuffled again. Joining on a
    re-encoded key forces a separate shuffle on each side.
    """
    match left.schema[key].dataType:
        case IntegralType():
            encoded_key = F.bitwise_not(key)
        case BinaryType():
            encoded_key = F.hex(key)
        case _:
            encoded_key = F.col(key).cast("binary")
    right = right.withColumn("_other_form", encoded_key).drop(key)
    return left.join(right, encoded_key == F.col("_other_form"), how).drop(
        "_other_form"
    )
