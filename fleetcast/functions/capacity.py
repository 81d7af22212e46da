"""Formulas that relate percentage usage to instance capacity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcast.functions.numeric import finite_or_null


def network_mean(inbound: Column, outbound: Column) -> Column:
    """Return the mean of inbound and outbound usage, falling back to whichever is non-null."""
    return F.coalesce((inbound + outbound) / 2, inbound, outbound)


def cpu_capacity(vcpu: Column, cpu_perf: Column) -> Column:
    """Return an instance's compute capacity, or null if it is not finite."""
    return finite_or_null(vcpu * cpu_perf)


def required_capacity(usage_pct: Column, capacity: Column) -> Column:
    """Convert percentage usage to absolute capacity, without headroom, rounding or clamping."""
    return usage_pct / 100 * capacity
