"""Helpers for reading streams and starting or resuming streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigilake.sources.store import Store


def read_parquet_stream(
    spark: SparkSession, path: str, schema_ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema_ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    store: Store,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the store under ``name``.

    With a trigger interval such as '10 minutes', the query runs until stopped. Without one, it
    processes all available data and terminates. A micro-batch may be replayed after a failure,
    so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"progress/streams/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
