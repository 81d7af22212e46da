"""Per-series window specs. They share the same partitioning, so chaining them adds no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

Keys = Sequence[str]


def ordered_window(keys: Keys, order_by: str | Column = "position") -> WindowSpec:
    """Return an ordered window over each series, for ``lag``, ``lead`` and ``row_number``."""
    return Window.partitionBy(*keys).orderBy(order_by)


def cumulative_window(
    keys: Keys, order_by: str | Column = "position", ahead: int = 0
) -> WindowSpec:
    """Return an expanding window from the first row to ``ahead`` rows after the current one.

    Spark evaluates this frame incrementally, whereas it recomputes a sliding or forward-looking frame for
    every row. Rolling statistics over wide windows are therefore derived from this frame.
    """
    return ordered_window(keys, order_by).rowsBetween(Window.unboundedPreceding, ahead)


def whole(keys: Keys, order_by: str | Column = "position") -> WindowSpec:
    """Return an unbounded window over each series, evaluated in the same pass as other frames with this ordering."""
    return ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def consecutive_run_id(keys: Keys, sequence_col: str) -> Column:
    """Return an id shared by each run of consecutive integers in ``sequence_col`` (gaps and islands)."""
    return F.col(sequence_col) - F.row_number().over(ordered_window(keys, sequence_col))
