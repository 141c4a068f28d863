"""Spark session configuration, the shared scratch directory and concurrent job execution."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session configured for the library's jobs, or return the active one."""
    builder = SparkSession.builder.appName("vigilake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark SQL tuning defaults without overriding explicitly set values."""
    defaults = {
        # Size estimates for parsed JSON are unreliable, so only auto-broadcast on AQE runtime stats.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": spark.conf.get(
            _BROADCAST_THRESHOLD_KEY
        ),
        _BROADCAST_THRESHOLD_KEY: "-1",
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Use a shuffled hash join to avoid sorting when every build-side partition is small.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
        # Reports expand about tenfold when decompressed, so keep input and shuffle partitions small.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # Small data can still produce many partition files, so limit coalescing to keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # List multiple partition directories per task instead of one.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(16, spark.sparkContext.defaultParallelism)
        ),
        # Duplicate keys are valid JSON; the last value is kept.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_partitions_at_most(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap the session's number of shuffle partitions at ``most``."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, min(int(original_value), most))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a new temporary folder, which
    is removed when Python ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if context.master != "local" and not context.master.startswith("local["):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="vigilake-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    inherit_context = inheritable_thread_target
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [pool.submit(inherit_context(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
