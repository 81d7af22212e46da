"""Unpivot wide metric tables into the long readings table: provider, host_id, metric, ts, value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.catalog import (
    HOST_COLUMN,
    METRICS,
    TIME_COLUMN,
    Family,
    Metric,
    Scope,
    group_metrics_by_family,
    resolve_metric_scope,
)
from fleetcast.functions.numeric import finite_or_null
from fleetcast.functions.timegrid import timestamp_ntz_literal
from fleetcast.schemas import PROVIDER_METRIC_KEY, SERIES_KEY

LOOKBACK_MONTHS = 3


def select_metrics(table_df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Select ``host_id``, ``ts`` and the given metrics' columns from their family's wide table.

    Rows with a null timestamp or host are dropped, and NaN and infinite values become null. Nothing else is cleaned:
    duplicate rows are kept, and host names keep their case and whitespace.
    """
    return table_df.filter(
        f"{HOST_COLUMN} IS NOT NULL AND {TIME_COLUMN} IS NOT NULL"
    ).select(
        F.col(HOST_COLUMN).alias("host_id"),
        F.col(TIME_COLUMN).alias("ts"),
        *(
            finite_or_null(F.col(metric.column)).alias(metric.column)
            for metric in metrics
        ),
    )


def unpivot_metrics(
    wide_df: DataFrame, metrics: Sequence[Metric], **column_templates: str
) -> DataFrame:
    """Unpivot a family's wide DataFrame into one row per input row and metric.

    Each keyword maps an output column to a source column template, where ``{}`` is the metric's column name:
    ``value="avg_{}"`` reads the CPU metric's value from ``avg_mean_cpu_usage``.
    """
    # Emit the provider from stack() too. As a literal column, Spark would drop it from window keys but not from an
    # explicit partitioning, and shuffle a second time because the two no longer match.
    stack_args = []
    for metric in metrics:
        stack_args += [
            repr(metric.provider),
            repr(metric.name),
            *(template.format(metric.column) for template in column_templates.values()),
        ]
    output_cols = ", ".join([*PROVIDER_METRIC_KEY, *column_templates])
    return wide_df.selectExpr(
        "host_id",
        "ts",
        f"stack({len(metrics)}, {', '.join(stack_args)}) AS ({output_cols})",
    )


def union_metric_families(
    tables: Mapping[Family, DataFrame], scope: Scope = METRICS
) -> DataFrame:
    """Unpivot and union the families' wide tables, so that one job covers every provider and metric."""
    family_dfs = []
    for family, metrics in group_metrics_by_family(scope).items():
        readings_df = unpivot_metrics(
            select_metrics(tables[family], metrics), metrics, value="{}"
        )
        family_dfs.append(
            readings_df.select(
                *SERIES_KEY, F.lit(family.name).alias("family"), "ts", "value"
            )
        )
    return reduce(DataFrame.unionByName, family_dfs)


def drop_null_readings(readings_df: DataFrame) -> DataFrame:
    """Drop the rows of a long table whose ``value`` is null."""
    return readings_df.filter(F.col("value").isNotNull())


def in_scope(scope: Scope) -> Column:
    """Return a predicate for the given provider/metric pairs. It enables partition pruning on those columns."""
    return F.concat_ws("/", "provider", "metric").isin(
        [str(metric) for metric in resolve_metric_scope(scope)]
    )


def is_at_or_before(as_of: datetime) -> Column:
    """Return a predicate for readings up to and including ``as_of``."""
    return F.col("ts") <= timestamp_ntz_literal(as_of)


def in_lookback_window(as_of: datetime, months: int = LOOKBACK_MONTHS) -> Column:
    """Return a predicate for readings in ``(as_of - months, as_of]``, counted in calendar months."""
    return is_at_or_before(as_of) & (
        F.col("ts")
        > timestamp_ntz_literal(as_of) - F.make_ym_interval(months=F.lit(months))
    )
