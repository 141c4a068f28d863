"""Parquet tables with explicit schemas: full overwrite, partition overwrite or append-only log."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.frames import (
    SortOrder,
    first_per_key,
    skew_aware_join,
    create_local_df,
    union_by_name,
)
from vigilake.names import PARTITION_COLUMN
from vigilake.sources import paths

# Filter with an IN predicate for up to this many partitions; use a semi join above that.
MAX_NAMED_PARTITIONS = 20_000

_TOMBSTONE = "_tombstone"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Table:
    """A Parquet table that reads as an empty DataFrame until its first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        folders_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark, self.path, self.ddl = spark, path, ddl
        self.folders_by = folders_by
        self.sort_by = sort_by

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def exists(self) -> bool:
        check_exists = paths.has_partition_folders if self.folders_by else paths.exists
        return check_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return (
            self._scan()
            if self.exists()
            else create_local_df(self.spark, [], self.schema)
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df.to(self.schema)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df.to(self.schema)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path)

    def _scan(self) -> DataFrame:
        return (
            self.spark.read.schema(self.ddl)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.folders_by:
            return df.write.options(**paths.WRITE_OPTIONS)
        df = df.sortWithinPartitions(*self.folders_by, *self.sort_by)
        return df.write.options(**paths.WRITE_OPTIONS).partitionBy(*self.folders_by)


class Journal(Table):
    """An append-only table with merge-on-read upserts; each key's first row by ``order`` is current.

    Existing data is never rewritten, so interrupted or repeated upserts are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        order: SortOrder,
    ):
        super().__init__(spark, path, ddl)
        self.keys, self.order = keys, order

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return first_per_key(self.read(), self.keys, self.order)


class PartitionedTable(Table):
    """A table with one partition per source file, updated by dynamic partition overwrite.

    Spark's dynamic overwrite skips partitions that receive no rows, so a partition is cleared by
    overwriting it with a single row whose ``_tombstone`` is true. Reads filter these rows out.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, sort_by: Sequence[str] = ()
    ):
        super().__init__(spark, path, ddl, [PARTITION_COLUMN], sort_by)

    def read_partitions(self, wanted: DataFrame) -> DataFrame:
        """Read only the partitions listed in the ``_partition`` column of ``wanted``."""
        return filter_partitions(self.read(), wanted)

    def replace_partitions(
        self, df: DataFrame, empty_partitions: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear those in ``empty_partitions``."""
        df = df.to(self.schema).withColumn(_TOMBSTONE, F.lit(None).cast("boolean"))
        if empty_partitions is not None:
            df = union_by_name(
                [
                    df,
                    empty_partitions.select(
                        PARTITION_COLUMN, F.lit(True).alias(_TOMBSTONE)
                    ),
                ]
            )
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def rewrite(
        self, partitions: DataFrame, df: DataFrame, non_empty: DataFrame | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing any that receive no rows.

        ``df`` may be evaluated twice unless ``non_empty`` lists exactly the partitions it contains.
        """
        non_empty = (
            (df if non_empty is None else non_empty).select(PARTITION_COLUMN).distinct()
        )
        empty_partitions = partitions.join(non_empty, PARTITION_COLUMN, "left_anti")
        self.replace_partitions(df, empty_partitions if self.exists() else None)

    def versions(self) -> DataFrame:
        """Return a ``version`` for each partition that changes whenever the partition is written.

        Every write generates new file names, so hashing the listing is enough and no file is opened.
        """
        if not self.exists():
            return create_local_df(
                self.spark, [], f"{PARTITION_COLUMN} string, version string"
            )
        reader = self.spark.read.format("binaryFile")
        files = reader.schema(
            f"{_FILE_LISTING_SCHEMA}, {PARTITION_COLUMN} string"
        ).load(self.path)
        file_hash = F.xxhash64(F.substring_index("path", "/", -1), "length")
        return (
            _restore_empty_partition_id(files)
            .groupBy(PARTITION_COLUMN)
            .agg(F.hex(F.bit_xor(file_hash)).alias("version"))
        )

    def _scan(self) -> DataFrame:
        df = self.spark.read.schema(f"{self.ddl}, {_TOMBSTONE} boolean").parquet(
            self.path
        )
        return (
            _restore_empty_partition_id(df)
            .where(F.isnull(_TOMBSTONE))
            .select(self.schema.names)
        )


def filter_partitions(
    df: DataFrame, wanted: DataFrame, column: str = PARTITION_COLUMN
) -> DataFrame:
    """Filter to the given partitions, using partition pruning for up to ``MAX_NAMED_PARTITIONS``.

    ``wanted`` should not contain duplicate partitions.
    """
    partition_ids = [
        row[0]
        for row in wanted.select(column).orderBy(column).take(MAX_NAMED_PARTITIONS + 1)
    ]
    if len(partition_ids) > MAX_NAMED_PARTITIONS:
        return skew_aware_join(
            df, wanted.select(column).distinct(), column, "left_semi"
        )
    # Build one SQL expression, since ``isin`` makes a JVM call per value. Hex encoding avoids escaping.
    in_list = ", ".join(
        f"'{value.encode().hex().upper()}'"
        for value in partition_ids
        if value is not None
    )
    return df.where(f"hex(`{column}`) IN ({in_list})" if in_list else "false")


def _restore_empty_partition_id(df: DataFrame) -> DataFrame:
    """Restore empty-string partition ids, which Spark reads back as null."""
    return df.withColumn(PARTITION_COLUMN, F.coalesce(PARTITION_COLUMN, F.lit("")))
