"""Food tags: survey answers mapped to tag names, and recipe tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import clean_recipe_tag, lower_key


def survey_with_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Survey rows with ``tag``: the tag's property trimmed and lower-cased,
    null for unknown tag ids or null properties. The tag table is small and
    fixed, so Spark broadcasts it."""
    named = tags.select("tag_id", lower_key("tag_property").alias("tag"))
    return survey.join(named, "tag_id", "left")


def active_answers(survey: DataFrame) -> DataFrame:
    """Survey rows flagged active; false and null flags are dropped."""
    return survey.where(F.col("is_active"))


def explode_tags(df: DataFrame, array_col: str, out_col: str = "tag") -> DataFrame:
    """One row per element of ``array_col`` with the element cleaned (double
    quotes removed, trimmed, lower-cased) in ``out_col``. Null or empty arrays
    give no row; null elements give a null tag."""
    rest = [c for c in df.columns if c != array_col]
    return df.select(*rest, F.explode(array_col).alias("_raw")).select(
        *rest, clean_recipe_tag(F.col("_raw")).alias(out_col))


def recipe_tag_index(recipes: DataFrame) -> DataFrame:
    """One row per element of each recipe's tag list, with the cleaned tag."""
    return explode_tags(recipes.select("recipe_id", "recipe_name", "tag_list"), "tag_list", "recipe_tag")


def first_item_per_tag(index: DataFrame) -> DataFrame:
    """Per cleaned tag: the least non-null recipe name in code-point order and
    the number of distinct recipes carrying it."""
    return index.groupBy("recipe_tag").agg(
        F.min("recipe_name").alias("suggested_recipe"),
        F.count_distinct("recipe_id").alias("recipes"),
    )
