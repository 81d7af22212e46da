"""Timestamp arithmetic on a fixed-interval time grid.

All timestamps are ``timestamp_ntz``, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = timedelta(minutes=5)
HOUR = timedelta(hours=1)
STEPS_PER_HOUR = 12
STEPS_PER_DAY = 288
STEPS_PER_WEEK = 2016


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def bucket_start(
    ts: Column, step: timedelta = STEP, buckets_per_window: int = 1
) -> Column:
    """Return the start of the bucket ``[start, start + step)`` containing ``ts``. Buckets are aligned to midnight.

    If ``buckets_per_window`` is greater than 1, return the start of the first bucket in the window.
    """
    if step <= timedelta(0) or step.microseconds or timedelta(days=1) % step:
        raise ValueError(f"a step must be whole seconds that divide a day, not {step}")
    return F.window(ts, f"{buckets_per_window * int(step.total_seconds())} seconds")[
        "start"
    ]


def add_steps(ts: Column, steps: Column | int, step: timedelta = STEP) -> Column:
    """Shift ``ts`` by a number of grid steps."""
    return ts + F.lit(step) * steps


def steps_between(start: Column, end: Column, step: timedelta = STEP) -> Column:
    """Return the number of whole grid steps from ``start`` to ``end``."""
    return F.floor((end - start).cast("long") / int(step.total_seconds()))


def bucket_number(ts: Column, step: timedelta = STEP) -> Column:
    """Return the number of steps since ``datetime.min``, which is midnight on a Monday."""
    return steps_between(timestamp_ntz_literal(datetime.min), ts, step)


def bucket_time(bucket_index: Column, step: timedelta = STEP) -> Column:
    """Convert a ``bucket_number`` back to the bucket's start timestamp."""
    return add_steps(timestamp_ntz_literal(datetime.min), bucket_index, step)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double")


def last_daily_run(ts: Column, run_time: time) -> Column:
    """Return the latest start at or before ``ts`` of a job scheduled daily at ``run_time``."""
    since_midnight = F.lit(datetime.combine(datetime.min, run_time) - datetime.min)
    return (ts - since_midnight).cast("date").cast("timestamp_ntz") + since_midnight
