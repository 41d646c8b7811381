"""One row per customer joining location, nearest supplier, first preference,
suggested recipe and website sessions.

Each branch is reduced to one row per customer before the final left joins, so
the joins are one-to-one on the customer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.enrich import assign_by_place
from larder.plans.locations import KEYS, customer_locations, nearest_supplier_per_city
from larder.plans.preferences import customer_top_preferences, recipe_for_tag


def customer_360(customers: DataFrame, addresses: DataFrame, cities: DataFrame, suppliers: DataFrame,
                 survey: DataFrame, tags: DataFrame, recipes: DataFrame, activity: DataFrame) -> DataFrame:
    located = customer_locations(customers, addresses, cities).select("customer_id", *KEYS)
    per_city = nearest_supplier_per_city(cities, suppliers).select(*KEYS, "supplier_id", "distance_miles")
    best = F.min_by(F.struct("supplier_id", "distance_miles"),
                    F.struct(F.col("distance_miles").isNull().alias("n"), F.col("distance_miles").alias("d"),
                             F.col("supplier_id").alias("s")))
    places = assign_by_place(located, per_city, KEYS).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("located_addresses"), best.alias("_best"))
    prefs = customer_top_preferences(survey, tags).select("customer_id", "preference_1")
    sugg = recipe_for_tag(recipes).where(F.col("recipe_tag").isNotNull()).select(
        F.col("recipe_tag").alias("preference_1"), "suggested_recipe")
    prefs = prefs.join(sugg, "preference_1", "left")
    sessions = (activity.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
                .groupBy(F.col("user_id").alias("customer_id"))
                .agg(F.count_distinct("session_id").alias("sessions")))
    out = (customers.select("customer_id", "email")
           .join(places, "customer_id", "left").join(prefs, "customer_id", "left")
           .join(sessions, "customer_id", "left"))
    return out.select(
        "customer_id", "email",
        F.coalesce("located_addresses", F.lit(0).cast("long")).alias("located_addresses"),
        F.col("_best.supplier_id").alias("nearest_supplier_id"),
        F.col("_best.distance_miles").alias("distance_miles"),
        "preference_1", "suggested_recipe",
        F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"),
    )
