"""Round required capacities up to the instance sizes that each provider already runs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.numeric import TOLERANCE, is_finite
from fleetcast.operators.partitioning import broadcast_if_small
from fleetcast.operators.sizing import InstanceSpec
from fleetcast.schemas import HOST_KEY
from fleetcast.session import materialize_with_count

# Instance sizes are compared lexicographically by these columns.
SIZE_SORT_COLUMNS = ("vcpu", "memory", "network", "cpu_perf")
REQUIREMENT_COLUMNS = ("required_cpu", "required_memory", "required_network")

SIZES_PER_BLOCK = 2048


def with_default_specs(
    hosts_df: DataFrame, specs_df: DataFrame, default_spec: InstanceSpec
) -> DataFrame:
    """Join hosts to specs; unmatched hosts get ``default_spec`` and ``spec_assumed``. Null spec fields stay null."""
    is_spec_missing = F.col("has_spec").isNull()
    spec_cols = [
        F.when(is_spec_missing, value).otherwise(F.col(name)).alias(name)
        for name, value in asdict(default_spec).items()
    ]
    joined_df = hosts_df.join(
        specs_df.withColumn("has_spec", F.lit(True)), list(HOST_KEY), "left"
    )
    return joined_df.select(
        *HOST_KEY, *spec_cols, is_spec_missing.alias("spec_assumed")
    )


def select_instance_sizes(
    requirements_df: DataFrame,
    specs_df: DataFrame,
    sizes_per_block: int = SIZES_PER_BLOCK,
) -> DataFrame:
    """Add ``status`` and the provider's smallest size in ``specs_df`` that meets each host's ``REQUIREMENT_COLUMNS``.

    The status is 'unknown' if a requirement is null, 'too_large' if no size is sufficient, and 'fitted' otherwise.
    Sizes are collected into array blocks, usually one per provider, so the join avoids a row per host and size.
    """
    is_valid_spec = F.forall(
        F.array(*SIZE_SORT_COLUMNS), lambda value: is_finite(value) & (value > 0)
    )
    sizes_df, size_count = materialize_with_count(
        specs_df.filter(is_valid_spec).select("provider", *SIZE_SORT_COLUMNS).distinct()
    )
    num_blocks = size_count // sizes_per_block + 1
    size_blocks_df = sizes_df.groupBy(
        "provider", F.pmod(F.hash(*SIZE_SORT_COLUMNS), num_blocks).alias("block")
    ).agg(F.collect_list(F.struct(*SIZE_SORT_COLUMNS)).alias("sizes"))

    def meets_requirements(size: Column) -> Column:
        min_cpu, min_memory, min_network = (
            F.col(name) - TOLERANCE for name in REQUIREMENT_COLUMNS
        )
        return (
            (size.vcpu * size.cpu_perf >= min_cpu)
            & (size.memory >= min_memory)
            & (size.network >= min_network)
        )

    has_null_requirement = F.exists(
        F.array(*REQUIREMENT_COLUMNS), lambda requirement: requirement.isNull()
    )
    status = (
        F.when(has_null_requirement, "unknown")
        .when(F.col("size").isNull(), "too_large")
        .otherwise("fitted")
    )
    return (
        requirements_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(
            broadcast_if_small(size_blocks_df, size_count),
            ["provider", "block"],
            "left",
        )
        .select(
            *requirements_df.columns,
            F.array_min(F.filter("sizes", meets_requirements)).alias("size"),
        )
        .groupBy(*requirements_df.columns)
        .agg(F.min("size").alias("size"))
        .select(
            *requirements_df.columns,
            status.alias("status"),
            "size.vcpu",
            "size.cpu_perf",
            "size.memory",
            "size.network",
        )
    )
