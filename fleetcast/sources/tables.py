"""Partitioned Parquet tables with partition-level overwrite and merge.

Writes use Spark's dynamic partition overwrite: tasks write to a staging directory, and partitions are
swapped in only after the whole job succeeds. Executor loss or job failure leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.schemas import HOST_KEY, PROVIDER_METRIC_KEY
from fleetcast.session import cached
from fleetcast.sources.files import (
    exists,
    list_folder,
    read_marker_file,
    write_marker_file,
)

SHARDS_SETTING = "spark.fleetcast.shards"
HOST_SHARDS = 16

# Spark ignores paths that start with an underscore when reading a table.
_SAVED_ROWS = "_merge/rows"
_IS_SWAPPING = "_merge/is_swapping"

# With dictionary encoding off, Parquet v2 delta-encodes timestamps, which is very compact at regular intervals.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts": "false",
    "parquet.enable.dictionary#timestamp": "false",
    # High-cardinality columns do not benefit from dictionary encoding.
    "parquet.enable.dictionary#trend": "false",
    "parquet.enable.dictionary#resid": "false",
}


def with_day_partition(df: DataFrame) -> DataFrame:
    """Add the ``day`` partition column. New and corrected readings affect only the most recent partitions."""
    return df.withColumn("day", F.col("ts").cast("date"))


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    """Create a single-row DataFrame from ``values``. Unspecified columns are null."""
    columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*columns)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table defined by its location, schema (including partition columns) and partitioning."""

    location: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, spark: SparkSession, *partition_values: str) -> DataFrame:
        """Read the table, which may be empty. Pass leading partition values to avoid listing other partitions."""
        path = self.folder(partition_values)
        if not list_folder(spark, path):
            return self._no_rows(spark)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.location)
            .parquet(path)
            .to(self.schema)
        )

    def partition(self, value: str) -> ParquetTable:
        """Return the sub-table for one value of the first partition column, without that column."""
        first_column, *remaining_columns = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != first_column]
        )
        return ParquetTable(self.folder([value]), schema, remaining_columns)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.finish_merge(df.sparkSession)
        self._writer(df).parquet(self.location, "append", list(self.partition_by))

    def replace(self, df: DataFrame, covering: Iterable[Sequence[str]] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``covering`` lists the values of the partitions this run is responsible for. They are cleared if
        ``df`` has no rows for them, so they do not keep stale results from an earlier run.
        """
        spark = df.sparkSession
        files_before_write = {
            path: list_folder(spark, path) for path in map(self.folder, covering)
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, "overwrite", list(self.partition_by))
        for path, files in files_before_write.items():
            if files and files == list_folder(spark, path):
                self._no_rows(spark).drop(*self.partition_by).write.parquet(
                    path, "overwrite"
                )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions.

        Skipped for tables partitioned by provider and metric, which have few enough partitions for each task
        to write to all of them.
        """
        return (
            df
            if tuple(self.partition_by) == PROVIDER_METRIC_KEY
            else df.hint("rebalance", *self.partition_by)
        )

    def shards(self, spark: SparkSession) -> int:
        """Return the table's shard count, which is read from ``SHARDS_SETTING`` and persisted on first use."""
        marker_path = f"{self.location}/_shards"
        if not (num_shards := read_marker_file(spark, marker_path)):
            write_marker_file(
                spark,
                marker_path,
                num_shards := spark.conf.get(SHARDS_SETTING, str(HOST_SHARDS)),
            )
        return int(num_shards)

    def sharded(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` partition column by hashing the host key."""
        return df.withColumn(
            "shard",
            F.pmod(F.xxhash64(*HOST_KEY), self.shards(df.sparkSession)).cast("int"),
        )

    def partition_values(self) -> Column:
        """Return an array column of each row's partition values, as they appear in directory names."""
        return F.array(*(F.col(name).cast("string") for name in self.partition_by))

    def read_partitions(
        self, spark: SparkSession, partitions: Iterable[Sequence[str]]
    ) -> DataFrame:
        """Read the given partitions without listing any other partition directories."""
        self.finish_merge(spark)
        paths = [path for path in map(self.folder, partitions) if exists(spark, path)]
        if not paths:
            return self._no_rows(spark)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.location)
            .parquet(*paths)
            .to(self.schema)
        )

    def touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by ``changes_df``.

        Only distinct partition values are collected to the driver: one small row per partition.
        """
        affected_partitions = [
            values
            for (values,) in changes_df.select(self.partition_values())
            .distinct()
            .collect()
        ]
        return self.read_partitions(changes_df.sparkSession, affected_partitions)

    def merge(
        self,
        changes_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions as ``merge_func(existing_df, changes_df)``. Use only for large changes."""
        with cached(changes_df):
            self.rewrite(merge_func(self.touched_by(changes_df), changes_df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        The partition swap is not atomic and there is no other copy of the data, so the rows are staged first.
        An interrupted swap is completed before the table is next modified.
        """
        self._writer(df).parquet(f"{self.location}/{_SAVED_ROWS}", "overwrite")
        write_marker_file(df.sparkSession, f"{self.location}/{_IS_SWAPPING}", "yes")
        self.finish_merge(df.sparkSession)

    def finish_merge(self, spark: SparkSession) -> None:
        """Commit the staged rows of a pending rewrite, if any, and clear the staging directory."""
        staging_path = f"{self.location}/{_SAVED_ROWS}"
        marker_path = f"{self.location}/{_IS_SWAPPING}"
        if read_marker_file(spark, marker_path):
            self.replace(
                self.clustered(spark.read.schema(self.schema).parquet(staging_path))
            )
            write_marker_file(spark, marker_path, "")
            self._no_rows(spark).write.parquet(staging_path, "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).write.options(**_WRITE_OPTIONS)

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return create_single_row_df(spark, self.schema).limit(0)

    def folder(self, partition_values: Sequence[str]) -> str:
        """Return the directory path for the given values of the leading partition columns."""
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition_values)
        )
        return "/".join([self.location, *segments])
