"""Incrementally update the curated tables from the log of load outcomes.

The log is streamed instead of the raw table because a file stream would treat an overwritten
partition as new rows and never detect a cleared one. A store's ledger can serve as this log.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilake.frames import materialize
from vigilake.names import LOADED, PARTITION_COLUMN, PARTITION_ID
from vigilake.plans.refresh import in_waves, write_star
from vigilake.sources.store import Store
from vigilake.streaming import runner


def curate_loaded_partitions(
    store: Store, raw_df: DataFrame, outcomes: DataFrame
) -> None:
    """Rewrite the curated partitions that have a LOADED outcome, then record their load timestamps."""
    latest_loads = materialize(
        outcomes.where(F.col("status") == LOADED)
        .groupBy(F.col(PARTITION_ID).alias(PARTITION_COLUMN))
        .agg(F.max("load_ts").alias("load_ts"))
    )
    in_waves(latest_loads.select(PARTITION_COLUMN), raw_df, partial(write_star, store))
    store.followed_loads.append(latest_loads)


def start_curation_stream(
    store: Store,
    outcomes: DataFrame,
    read_raw: Callable[[], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Curate loaded partitions, rereading the raw table (by default the store's) each micro-batch."""
    read_raw = read_raw or store.raw.read
    return runner.start(
        store,
        "curated",
        outcomes,
        lambda batch, _: curate_loaded_partitions(store, read_raw(), batch),
        every,
    )
