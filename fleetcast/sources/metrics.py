"""Read the wide per-family metric tables and unpivot them into one long-format table of readings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.catalog import (
    METRICS,
    TIME_COLUMN,
    Family,
    Scope,
    group_metrics_by_family,
)
from fleetcast.functions.timegrid import STEP
from fleetcast.operators.readings import union_metric_families
from fleetcast.operators.series import fill_gaps, resample_families
from fleetcast.session import run_concurrently
from fleetcast.sources.files import read_file, stream_csv


@dataclass(frozen=True)
class MetricSource:
    """A directory with one dataset per metric family, such as ``cpu.csv`` or ``vm_cpu.parquet``.

    Each dataset is a file or a directory of files. ``options`` are passed to Spark's reader. File system
    credentials belong in the Hadoop configuration, not in the location.
    """

    location: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, family: Family) -> str:
        name = (
            family.file_name if self.file_format == "csv" else f"{family.table}.parquet"
        )
        return f"{self.location}/{name}"

    def read_families(
        self, spark: SparkSession, scope: Scope = METRICS
    ) -> dict[Family, DataFrame]:
        """Read the wide table of each family in scope with its declared schema. Other tables are not opened."""

        def read_family(family: Family) -> tuple[Family, DataFrame]:
            return family, read_file(
                spark,
                self.path(family),
                family.schema,
                self.file_format,
                **self.options,
            )

        return dict(
            run_concurrently(spark, read_family, group_metrics_by_family(scope))
        )

    def read(self, spark: SparkSession, scope: Scope = METRICS) -> DataFrame:
        """Return the raw readings in scope, in long format."""
        return union_metric_families(self.read_families(spark, scope), scope)

    def read_buckets(
        self,
        spark: SparkSession,
        scope: Scope = METRICS,
        during: Column | None = None,
        step: timedelta = STEP,
        packed: bool = False,
    ) -> DataFrame:
        """Average the readings in scope per time bucket. ``during``, a filter on ``ts``, is pushed down to the scan."""
        family_dfs = self.read_families(spark, scope)
        if during is not None:
            family_dfs = {
                family: wide_df.withColumn("ts", F.col(TIME_COLUMN)).filter(during)
                for family, wide_df in family_dfs.items()
            }
        return resample_families(family_dfs, scope, step, packed)

    def read_series(
        self,
        spark: SparkSession,
        scope: Scope = METRICS,
        during: Column | None = None,
        step: timedelta = STEP,
    ) -> DataFrame:
        """Return the bucket means as gap-filled, indexed series for model input."""
        return fill_gaps(
            self.read_buckets(spark, scope, during, step, packed=True), step
        )

    def stream(self, spark: SparkSession, scope: Scope = METRICS) -> DataFrame:
        """Stream long-format readings from files arriving in each family's directory."""

        def stream_family(family: Family) -> DataFrame:
            if self.file_format == "csv":
                return stream_csv(
                    spark, self.path(family), family.schema, **self.options
                )
            return spark.readStream.load(
                self.path(family), self.file_format, family.schema, **self.options
            )

        return union_metric_families(
            {
                family: stream_family(family)
                for family in group_metrics_by_family(scope)
            },
            scope,
        )


def read_metrics_csv(
    spark: SparkSession, location: str, scope: Scope = METRICS, **options: str
) -> DataFrame:
    """Return long-format readings from a directory of CSV files with headers."""
    return MetricSource(location, "csv", options).read(spark, scope)


def read_metrics_parquet(
    spark: SparkSession, location: str, scope: Scope = METRICS
) -> DataFrame:
    """Return long-format readings from a directory of Parquet tables."""
    return MetricSource(location).read(spark, scope)
