"""Food preferences from surveys, recipe tags and recipe suggestions.

A survey answer names a tag id; its tag is the tag table's property trimmed
and lower-cased (null when unknown). A recipe tag is a tag-list element with
double quotes removed, trimmed and lower-cased. Preferences are a customer's
active answers in code-point order with nulls last, repeats kept; the first
three are spread over three columns. The tag table is small and fixed; every
other input is aggregated before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import lower_key
from larder.operators.dedupe import count_copies
from larder.operators.enrich import suggest_by_tag
from larder.operators.ranking import ranked_pivot, top_n_per_group
from larder.operators.tags import (
    active_answers,
    first_item_per_tag,
    recipe_tag_index,
    survey_with_tags,
)
from larder.plans.locations import customer_locations

TOP_N = 3
PREFERENCE_COLUMNS = [f"preference_{i}" for i in range(1, TOP_N + 1)]


def _preference_order() -> list:
    return [F.col("tag").asc_nulls_last()]


def active_preference_counts(survey: DataFrame) -> DataFrame:
    """Active answers per customer, repeats counted; customers with none are
    absent."""
    return active_answers(survey).groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count"))


def dedupe_survey_answers(survey: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, tag_id, is_active) with its copies."""
    return count_copies(survey, ["customer_id", "tag_id", "is_active"])


def active_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    return survey_with_tags(active_answers(survey).select("customer_id", "tag_id"), tags)


def customer_top_preferences(survey: DataFrame, tags: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each customer with an active answer and its first ``n`` tags in
    code-point order (nulls last, repeats kept)."""
    names = [f"preference_{i}" for i in range(1, n + 1)]
    return ranked_pivot(active_tags(survey, tags), "customer_id", "tag", _preference_order(), n, names)


def tag_popularity(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Active answers and distinct customers per normalised tag (null for
    unknown ids)."""
    return active_tags(survey, tags).groupBy("tag").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("customer_id").alias("customers"))


def recipe_tags_exploded(recipes: DataFrame) -> DataFrame:
    """One row per recipe and tag-list element, with the cleaned tag."""
    return recipe_tag_index(recipes)


def recipe_for_tag(recipes: DataFrame) -> DataFrame:
    """Per cleaned tag: the first recipe name in code-point order and the number
    of recipes carrying it."""
    return first_item_per_tag(recipe_tag_index(recipes))


def unknown_survey_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Survey tag ids missing from the tag table, with their usage."""
    unknown = survey.join(tags.select("tag_id"), "tag_id", "left_anti")
    return unknown.groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("is_active")).alias("active_answers"),
        F.count_distinct("customer_id").alias("customers"),
    )


def recipe_tag_coverage(tags: DataFrame, recipes: DataFrame, survey: DataFrame) -> DataFrame:
    """For every normalised tag of the tag table: recipes carrying it and
    customers actively wanting it (0 when none)."""
    names = tags.select(lower_key("tag_property").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    carried = recipe_tag_index(recipes).groupBy(F.col("recipe_tag").alias("tag")).agg(
        F.count_distinct("recipe_id").alias("recipes"))
    wanted = active_tags(survey, tags).groupBy("tag").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    out = names.join(carried, "tag", "left").join(wanted, "tag", "left")
    return out.select("tag", F.coalesce("recipes", F.lit(0)).alias("recipes"),
                      F.coalesce("active_customers", F.lit(0)).alias("active_customers"))


def preference_by_state(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                        survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Active answers and distinct customers per (state, tag) over customers
    placed in that state; a customer counts once per state."""
    in_state = customer_locations(customers, addresses, cities).select("customer_id", "state_abbr").distinct()
    answers = active_tags(survey, tags).select("customer_id", "tag")
    return in_state.join(answers, "customer_id").groupBy("state_abbr", "tag").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("answers"))


def customer_recipe_suggestions(survey: DataFrame, tags: DataFrame, recipes: DataFrame,
                                n: int = TOP_N) -> DataFrame:
    """One row per customer and filled preference slot with the suggested
    recipe for that tag."""
    ranked = top_n_per_group(active_tags(survey, tags), ["customer_id"], _preference_order(), n, "slot")
    filled = ranked.where(F.col("tag").isNotNull()).select(
        "customer_id", F.col("slot").cast("int").alias("slot"), F.col("tag").alias("preference"))
    return suggest_by_tag(filled, "preference", recipe_tag_index(recipes), "recipe_tag", "recipe_name",
                          "suggested_recipe").select("customer_id", "slot", "preference", "suggested_recipe")


def preference_recipe_report(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                             survey: DataFrame, tags: DataFrame, recipes: DataFrame) -> DataFrame:
    """Placed customer addresses of customers with an active answer: the first
    three preferences and a recipe for the first, sorted by email and ids."""
    located = customer_locations(customers, addresses, cities).select("customer_id", "address_id", "email", "first_name")
    prefs = customer_top_preferences(survey, tags)
    report = suggest_by_tag(located.join(prefs, "customer_id"), "preference_1", recipe_tag_index(recipes),
                            "recipe_tag", "recipe_name", "suggested_recipe")
    return report.select(
        "customer_id",
        F.col("email").alias("customer_email"),
        F.col("first_name").alias("customer_first_name"),
        *[F.col(f"preference_{i}").alias(f"customer_food_preference_{i}") for i in range(1, TOP_N + 1)],
        "suggested_recipe", "address_id",
    ).orderBy(F.col("customer_email").asc_nulls_last(), "customer_id", "address_id").drop("address_id")


def preference_recipe_gaps(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                           survey: DataFrame, tags: DataFrame, recipes: DataFrame) -> DataFrame:
    """Active preferences of placed customers for tags that no recipe carries,
    per state: distinct customers and answers (a customer counts once per
    state). Shows where the menu misses what customers ask for."""
    carried = recipe_tag_index(recipes).where(F.col("recipe_tag").isNotNull()).select(
        F.col("recipe_tag").alias("tag")).distinct()
    demand = preference_by_state(customers, addresses, cities, survey, tags)
    return demand.where(F.col("tag").isNotNull()).join(carried, "tag", "left_anti").select(
        "state_abbr", "tag", "customers", "answers")
