"""Path utilities backed by the same Hadoop file system that Spark uses."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vigilake.session import new_scratch_path

# On a local or mounted disk, Hadoop by default writes a checksum file per data file, doubling the
# file count of a table with thousands of partitions. Other file systems ignore the fs.file options.
WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    # zstd compresses payloads and narratives to just over half their size with Snappy.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_partition_folders(spark: SparkSession, path: str) -> bool:
    """Return whether a path has a ``name=value`` partition directory, which Spark needs to read it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if "=" in entries.next().getPath().getName():
                return True
    return False


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path accessible to all executors, and delete only that path on exit."""
    temp_path = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    try:
        yield temp_path
    finally:
        file_system.delete(hadoop_path, True)


def stage_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the scratch directory, so later reads can be pruned."""
    spark = df.sparkSession
    staging_path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**WRITE_OPTIONS).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
