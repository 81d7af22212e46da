"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Fit a year of one series in the in-memory window buffer. The spillable buffer costs megabytes per window frame.
WINDOW_BUFFER = "spark.sql.windowExec.buffer.in.memory.threshold"
WINDOW_BUFFER_ROWS = "131072"

# Performance and memory tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    WINDOW_BUFFER: WINDOW_BUFFER_ROWS,
    # A job over all metric families generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "fleetcast") -> SparkSession:
    """Get or create the CLI's session. Master, memory and partition settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetcast-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed once and survives executor loss.

    Each call writes to a new subdirectory, which is deleted when the application exits.
    """
    spark = frame.sparkSession
    location = new_work_dir(spark, "intermediate")
    frame.write.parquet(location, partitionBy=list(partition_by))
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(location).select(*frame.columns)


def materialize_with_count(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, counting only rows matching ``condition`` if given."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            F.count_if(F.lit(True) if condition is None else condition).alias("rows"),
        )
    )
    return materialized_df, observation.get.get("rows", 0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def series_sized_windows(spark: SparkSession) -> Iterator[None]:
    """Temporarily raise the in-memory window buffer threshold, unless the session already sets it."""
    if spark.conf.get(WINDOW_BUFFER, None) is not None:
        yield
        return
    spark.conf.set(WINDOW_BUFFER, WINDOW_BUFFER_ROWS)
    try:
        yield
    finally:
        spark.conf.unset(WINDOW_BUFFER)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool, each inheriting the caller's job group and local properties."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
