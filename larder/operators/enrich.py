"""Attaching per-key facts computed once, aggregated before the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_count(df: DataFrame, facts: DataFrame, key: str, where: Column | None = None,
                 name: str = "count") -> DataFrame:
    """Add the number of ``facts`` rows (meeting ``where``) sharing ``key``;
    null, not 0, when there are none. Facts are counted map-side first, so the
    join sees one row per key."""
    rows = facts if where is None else facts.where(where)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, key, "left")


def assign_by_place(entities: DataFrame, per_place: DataFrame, on: Sequence[str]) -> DataFrame:
    """Give every entity the answer computed once for its place; entities of a
    place without an answer keep nulls. Spark broadcasts the answers if their
    bytes allow it."""
    return entities.join(per_place, list(on), "left")


def suggest_by_tag(df: DataFrame, tag_col: str, tagged_items: DataFrame, item_tag_col: str,
                   item_col: str, out_col: str) -> DataFrame:
    """Attach the least non-null ``item_col`` (code-point order) among items
    carrying the row's tag; null when none does or the tag is null."""
    first = (tagged_items.where(F.col(item_tag_col).isNotNull())
             .groupBy(F.col(item_tag_col).alias(tag_col)).agg(F.min(item_col).alias(out_col)))
    return df.join(first, tag_col, "left")
