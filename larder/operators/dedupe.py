"""Keeping one row per key.

Deduplication is written as an aggregation rather than a window, so Spark
combines rows map-side before the shuffle and a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], pick_by: str) -> DataFrame:
    """One whole source row per distinct ``keys``: the row with the least
    ``pick_by`` value (so the result is deterministic and columns of the kept
    row always belong together)."""
    rest = [c for c in df.columns if c not in keys]
    kept = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(pick_by)).alias("_row")
    return df.groupBy(*keys).agg(kept).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def drop_repeated_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key`` where rows sharing a key are identical copies, as
    re-delivered events are."""
    return df.dropDuplicates([key])


def count_copies(df: DataFrame, cols: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct rows over ``cols`` with how many source rows equal each; nulls
    compare equal to each other."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
