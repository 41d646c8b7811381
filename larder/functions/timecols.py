"""Time arithmetic on wall-clock (``timestamp_ntz``) values, independent of the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 wall clock (floor for later times)."""
    return F.timestamp_diff("SECOND", _epoch(), ts)


def seconds_crossed(first: Column, last: Column) -> Column:
    """Whole-second boundaries crossed from ``first`` to ``last``: both are
    truncated to the second, then subtracted."""
    return epoch_seconds(last) - epoch_seconds(first)
