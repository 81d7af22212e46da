"""Read CSV and Parquet files with an explicit schema, validating that required columns are present."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from contextlib import closing
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    # Validate every file's header, so a file with missing columns fails instead of being misread.
    "enforceSchema": "false",
    # Set malformed fields to null and keep the rest of the record.
    "mode": "PERMISSIVE",
    "escape": '"',
}

_FILE_PATH = "_metadata.file_path"
_FILE_SIZE_SAMPLE_COUNT = 32
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def require_columns(columns: Iterable[str], schema: StructType, source: str) -> None:
    """Raise if any schema column is missing, since Spark would otherwise silently read it as null."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the schema's columns from a Parquet file or directory."""
    require_columns(spark.read.options(**options).parquet(path).columns, schema, path)
    return spark.read.schema(schema).options(**options).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the schema's columns from a CSV file or directory, resolving them by each file's header.

    Types are applied at scan time. Files with the same header share a scan, so large files are still split
    across tasks.
    """
    options, fields_by_name = CSV_OPTIONS | options, {
        field.name: field for field in schema
    }

    def scan_group(sample_path: str, file_filter: Column) -> DataFrame:
        header = spark.read.options(**options).csv(sample_path).columns
        require_columns(header, schema, sample_path)
        file_schema = StructType(
            [
                fields_by_name.get(name.lower(), StructField(name, StringType()))
                for name in header
            ]
        )
        return (
            spark.read.schema(file_schema)
            .options(**options)
            .csv(path)
            .filter(file_filter)
            .select(*schema.names)
        )

    groups = _group_files_by_header(spark, path, schema, options)
    if len(groups) < 2:
        return scan_group(path, F.lit(True))
    # Files without a valid header fall into the largest group's scan, where they fail header validation.
    group_filters = [F.col(_FILE_PATH).isin(files) for files in groups[1:]]
    sample_paths = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(files[0])) for files in groups
    ]
    return reduce(
        DataFrame.unionByName,
        map(scan_group, sample_paths, [~reduce(or_, group_filters), *group_filters]),
    )


def stream_csv(
    spark: SparkSession, directory: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the schema's columns from CSV files in a directory, resolving them by each file's header.

    Each file is read whole and must have one record per line. Missing columns are read as null, so one bad file
    does not fail the stream. Avoid brackets, braces and wildcards in file names: Spark's file source reads a
    batch containing such a name more than once.
    """
    options = CSV_OPTIONS | options
    separator = options.get("sep", options.get("delimiter", ","))
    unquoted_separator_regex = rf'\Q{separator}\E(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
    raw_header = F.split(F.lower(F.col("lines")[0]), unquoted_separator_regex)
    header = F.transform(raw_header, lambda name: F.btrim(name, F.lit('"\ufeff')))
    fields = F.split("line", unquoted_separator_regex)
    ordered_fields = F.array(
        *(F.get("fields", F.col("places")[index]) for index in range(len(schema)))
    )
    record = F.from_csv(
        F.array_join(ordered_fields, separator, ""), schema.toDDL(), options
    )
    return (
        spark.readStream.options(**options)
        .text(directory, wholetext=True)
        .select(F.split("value", r"\r?\n").alias("lines"))
        .withColumn(
            "places",
            F.array(
                *(
                    F.array_position(header, name).cast("int") - 1
                    for name in schema.names
                )
            ),
        )
        .select("places", F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
        .select("places", fields.alias("fields"))
        # The generator blocks predicate pushdown, so the record is not re-parsed for every downstream filter.
        .select(F.inline(F.array(record)))
    )


def _group_files_by_header(
    spark: SparkSession, path: str, schema: StructType, options: dict[str, str]
) -> list[list[str]]:
    """Group file paths by header, largest group first.

    The header is the first line containing every schema column name. Files without one are omitted.
    """
    lines_df = (
        spark.read.options(**options)
        .text(path)
        .filter("_metadata.file_block_start = 0")
    )
    for name in schema.names:
        lines_df = lines_df.filter(F.lower("value").contains(name))
    headers_df = (
        lines_df.select(
            _FILE_PATH, "value", F.monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "place"))
    )
    files_by_header = defaultdict(list)
    for file_path, header in headers_df.collect():
        files_by_header[header].append(file_path)
    return sorted(files_by_header.values(), key=len, reverse=True)


def read_file(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the schema's columns from a CSV or Parquet file or directory."""
    readers = {"csv": read_csv, "parquet": read_parquet}
    if file_format not in readers:
        raise ValueError(
            f"unknown file format '{file_format}'; known are {', '.join(readers)}"
        )
    return readers[file_format](spark, path, schema, **options)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Works on any Hadoop file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def resolve_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path of a location, or ``None`` if it is on a remote file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_folder(spark: SparkSession, directory: str) -> frozenset[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    return frozenset(
        status.getPath().getName() for status in _list_file_statuses(spark, directory)
    )


def list_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map each entry name in a directory to its size in bytes."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_file_statuses(spark, directory)
    }


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files, sampling them if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = [
        _get_filesystem_and_path(df.sparkSession, unquote(file))
        for file in files[:: len(files) // _FILE_SIZE_SAMPLE_COUNT + 1]
    ]
    sizes = [
        file_system.getFileStatus(path).getLen()
        for file_system, path in sampled_files
        if file_system.exists(path)
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


def write_marker_file(spark: SparkSession, location: str, content: str) -> None:
    """Write a short line of ASCII to a marker file, overwriting any existing content."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.writeBytes(content)


def read_marker_file(spark: SparkSession, location: str) -> str:
    """Return the line written by ``write_marker_file``, or an empty string if the file does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readLine() or ""


def _list_file_statuses(spark: SparkSession, directory: str) -> Iterable[JavaObject]:
    file_system, path = _get_filesystem_and_path(spark, directory)
    return file_system.listStatus(path) if file_system.exists(path) else ()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
