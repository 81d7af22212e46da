"""Profile a fleet's raw readings: host inventory, data quality and value distributions.

A provider/metric pair spans the whole fleet, so these are all aggregations with a map-side combine, and
no window function runs over all of a pair's hosts.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.catalog import HOST_COLUMN, TIME_COLUMN, Family
from fleetcast.functions.numeric import finite_or_null
from fleetcast.operators.readings import drop_null_readings
from fleetcast.schemas import PROVIDER_METRIC_KEY, SERIES_KEY
from fleetcast.session import materialize

SILENCE_THRESHOLD = timedelta(hours=1)
# 2 ** 15 HyperLogLog registers give a standard error of 0.6% and take 16 KB.
_SKETCH_BITS = 15
# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_host_inventory(readings_df: DataFrame) -> DataFrame:
    """Return each reporting series with its reading count, time range and its metric's host count (``n_hosts``)."""
    hosts_df = materialize(
        drop_null_readings(readings_df)
        .groupBy(*SERIES_KEY)
        .agg(*_activity_aggregates())
    )
    return _with_provider_metric_total(hosts_df, F.count("*").alias("n_hosts"))


def compute_host_status(readings_df: DataFrame) -> DataFrame:
    """Return each series' activity stats and ``latest_value`` (the highest on timestamp ties). Supports streaming."""
    latest_value = F.max(F.struct("ts", "value"))["value"].alias("latest_value")
    return (
        drop_null_readings(readings_df)
        .groupBy(*SERIES_KEY)
        .agg(*_activity_aggregates(), latest_value)
    )


def flag_silent_series(
    status_df: DataFrame, max_lag: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Add ``is_silent``, true for series that lag their metric's latest reading by more than ``max_lag``."""
    with_latest_df = _with_provider_metric_total(
        status_df, F.max("last_ts").alias("newest")
    )
    return with_latest_df.select(
        *status_df.columns,
        (F.col("last_ts") < F.col("newest") - max_lag).alias("is_silent"),
    )


def build_quality_report(tables: Mapping[Family, DataFrame]) -> DataFrame:
    """Count invalid rows, duplicates and conflicts for each metric of the wide tables, including empty metrics."""
    return reduce(
        DataFrame.unionByName,
        (
            _compute_family_quality(table_df, family)
            for family, table_df in tables.items()
        ),
    )


def find_shared_host_names(
    readings_df: DataFrame, min_conflict_ratio: float = 0.2, min_conflicts: int = 10
) -> DataFrame:
    """Return series that often have conflicting values at one timestamp, as when cloned hosts share a name.

    Corrected readings also cause conflicts, but only at a few percent of timestamps; hence the two thresholds.
    ``machines`` is the mean number of distinct values per timestamp, and ``most_machines`` is the maximum.
    """
    distinct_count = F.col("values")
    return (
        drop_null_readings(readings_df)
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.count_distinct("value").alias("values"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("moments"),
            F.count_if(distinct_count > 1).alias("contested_moments"),
            F.avg(distinct_count).alias("machines"),
            F.max(distinct_count).alias("most_machines"),
        )
        .filter(
            F.col("contested_moments")
            >= F.greatest(min_conflict_ratio * F.col("moments"), F.lit(min_conflicts))
        )
    )


def estimate_active_hosts(readings_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate each metric's distinct host count per day and over a trailing window of ``window_days``.

    One HyperLogLog sketch is built per day, and the trailing count comes from the union of those sketches.
    """
    daily_sketches_df = (
        drop_null_readings(readings_df)
        .groupBy(
            *PROVIDER_METRIC_KEY,
            F.col("ts").cast("date").alias("reading_date"),
            F.xxhash64("host_id").alias("host"),
        )
        .count()
        .groupBy(*PROVIDER_METRIC_KEY, "reading_date")
        .agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_agg("host", _SKETCH_BITS).alias("hosts"),
        )
    )
    trailing_window = (
        Window.partitionBy(*PROVIDER_METRIC_KEY)
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches_df.select(
        *PROVIDER_METRIC_KEY,
        "reading_date",
        "readings",
        F.hll_sketch_estimate("hosts").alias("hosts_day"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts").over(trailing_window)).alias(
            "hosts_week"
        ),
    )


def estimate_fleet_percentiles(readings_df: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum of each metric per day."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    percentiles = F.percentile_approx(
        "value", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        drop_null_readings(readings_df)
        .groupBy(*PROVIDER_METRIC_KEY, F.col("ts").cast("date").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("value").alias("max_value"),
        )
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def _with_provider_metric_total(hosts_df: DataFrame, agg_expr: Column) -> DataFrame:
    """Add an aggregate per provider and metric. The catalog limits the broadcast side to nine rows."""
    totals_df = hosts_df.groupBy(*PROVIDER_METRIC_KEY).agg(agg_expr)
    return hosts_df.join(F.broadcast(totals_df), list(PROVIDER_METRIC_KEY)).select(
        *hosts_df.columns, totals_df.columns[-1]
    )


def _compute_family_quality(table_df: DataFrame, family: Family) -> DataFrame:
    """Compute quality counts before unpivoting, so each (host, timestamp) key is shuffled only once."""
    has_key = F.col(TIME_COLUMN).isNotNull() & F.col(HOST_COLUMN).isNotNull()
    per_key_aggs = [F.count("*").alias("rows")]
    reports = []
    for index, metric in enumerate(family.metrics):
        value = F.when(has_key, finite_or_null(F.col(metric.column)))
        per_key_aggs += [
            F.count(value).alias(f"usable_{index}"),
            F.count_if(value < 0).alias(f"negative_{index}"),
            (F.min(value) < F.max(value)).cast("int").alias(f"conflict_{index}"),
        ]
        row_count = F.col("rows")
        valid_count = F.col(f"usable_{index}")
        counts = {
            "total_rows": row_count,
            "no_time_or_host": F.when(~has_key, row_count),
            "missing_values": F.when(has_key, row_count - valid_count),
            "usable_rows": valid_count,
            "negative_values": F.col(f"negative_{index}"),
            "surplus_rows": F.greatest(valid_count - 1, F.lit(0)),
            "conflicting_keys": F.col(f"conflict_{index}"),
        }
        totals = [
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        ]
        label_cols = [
            F.lit(metric.provider).alias("provider"),
            F.lit(metric.name).alias("metric"),
        ]
        reports.append(F.struct(*label_cols, *totals))
    per_key_df = table_df.groupBy(HOST_COLUMN, TIME_COLUMN).agg(*per_key_aggs)
    return per_key_df.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
