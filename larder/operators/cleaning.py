"""Key clean-up and rule filters applied to whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import lower_key, norm_key


def normalize_keys(df: DataFrame, cols: Sequence[str], case: str = "upper") -> DataFrame:
    """Replace ``cols`` by their trimmed (U+0020 only), upper- or lower-cased
    values so that dirty keys join."""
    fold = {"upper": norm_key, "lower": lower_key}[case]
    return df.withColumns({c: fold(c) for c in cols})


def town_match(city: Column, state: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """The first town of ``state``'s rule (state compared exactly) contained in
    ``city`` ignoring case; null when none matches."""
    low = F.lower(city)
    out = None
    for st, towns in rules.items():
        for town in towns:
            cond = (state == st) & low.contains(town.lower())
            out = F.when(cond, F.lit(town)) if out is None else out.when(cond, F.lit(town))
    return out if out is not None else F.lit(None).cast("string")


def filter_by_region_rules(df: DataFrame, state_col: str, city_col: str,
                           rules: Mapping[str, Sequence[str]], matched_col: str | None = None) -> DataFrame:
    """Rows whose ``state_col`` equals a rule's state and whose trimmed
    ``city_col`` contains one of its towns, ignoring case. With ``matched_col``
    the first matching town is kept in that column. Town names are matched
    literally (no wildcards)."""
    match = town_match(F.trim(F.col(city_col)), F.col(state_col), rules)
    kept = df.where(F.col(state_col).isin(list(rules))).withColumn("_town", match).where(F.col("_town").isNotNull())
    return kept.withColumnRenamed("_town", matched_col) if matched_col else kept.drop("_town")
