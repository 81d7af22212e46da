"""Readers for the usage trace, instance specs, raw metric files and the algorithm registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.sources.files import read_file, read_parquet, require_columns

# Name of the algorithm registry table in the operations database.
REGISTRY_TABLE = "T_ALGORITHM"


def read_usage_trace(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a usage trace: per-host utilization as a percentage of capacity, with ``seq`` as the unique ordering key."""
    return read_file(spark, path, schemas.USAGE_TRACE, file_format)


def stream_usage_trace(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the usage trace from Parquet files arriving in a directory."""
    return spark.readStream.schema(schemas.USAGE_TRACE).parquet(directory)


def read_instance_specs(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read instance specs, with one row per provider and host."""
    return read_file(spark, path, schemas.INSTANCE_SPECS, file_format)


def read_metric_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw metric CSVs from a Parquet table or a directory, as one row per file with its full text.

    Directories are read recursively. ``file_name`` is the last path segment ending in ``.csv``. ``arrived_at``
    defaults to the modification time and ``file_id`` to a hash of the path; directories named ``arrived_at=...``
    and ``file_id=...`` override them. The values can also be encoded in the file name, as
    ``arrived_at=...&file_id=...``, which avoids one directory per file in a large landing zone.
    """
    if file_format == "csv":
        return _to_metric_files(
            spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        )
    return read_parquet(spark, path, schemas.METRIC_FILES)


def stream_metric_files(
    spark: SparkSession, directory: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream raw metric files from a directory, in either format supported by ``read_metric_files``."""
    if file_format == "csv":
        return _to_metric_files(
            spark.readStream.text(directory, wholetext=True, recursiveFileLookup=True)
        )
    return spark.readStream.schema(schemas.METRIC_FILES).parquet(directory)


def _to_metric_files(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")

    def extract_path_value(key: str) -> Column:
        # Decode twice: the path is a URL, and the directory name within it is itself escaped.
        return F.try_url_decode(
            F.try_url_decode(F.regexp_extract(path, f"[/&]{key}=([^/&]+)", 1))
        )

    file_name = F.regexp_extract(path, r".*/(?:file_name=)?([^/]+\.csv)(/|$)", 1)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text_df.select(
        F.coalesce(extract_path_value("file_id").try_cast("long"), F.xxhash64(path)),
        F.coalesce(F.nullif(file_name, F.lit("")), "_metadata.file_name"),
        F.coalesce(
            extract_path_value("arrived_at").try_cast("timestamp_ntz"), modified_at
        ),
        "value",
    ).toDF(*schemas.METRIC_FILES.names)


def read_algorithm_registry(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Read the operator-configured model selections from a ``jdbc:`` URL or a CSV or Parquet export.

    ``options`` are passed to Spark's reader; for JDBC these are typically ``user``, ``password`` and ``dbtable``.
    """
    schema = schemas.ALGORITHM_REGISTRY
    if not location.startswith("jdbc:"):
        file_format = "csv" if location.endswith(".csv") else "parquet"
        return read_file(spark, location, schema, file_format, **options)
    registry_df = (
        spark.read.format("jdbc")
        .options(url=location, dbtable=REGISTRY_TABLE)
        .options(**options)
        .load()
    )
    require_columns(registry_df.columns, schema, "the registry table")
    return registry_df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
