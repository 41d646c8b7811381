"""Finding names that differ in a few characters, without comparing all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, most: int) -> Column:
    """The text and all that is left of it after deleting up to ``most``
    characters."""
    def without_one(t: Column) -> Column:
        rests = F.transform(F.sequence(F.lit(1), F.length(t)),
                            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        return F.when(F.length(t) > 0, rests).otherwise(F.array().cast("array<string>"))

    found = left = F.array(text)
    for _ in range(most):
        left = F.array_distinct(F.flatten(F.transform(left, without_one)))
        found = F.concat(found, left)
    return F.array_distinct(found)


def closest_names(df: DataFrame, known: DataFrame, within: str, name: str, most: int = 2) -> DataFrame:
    """For each distinct (``within``, ``name``) of ``df``, the ``closest`` name in
    ``known`` (same columns) with an equal ``within`` and at most ``most``
    characters inserted, deleted or replaced. Ties go to the first name; those
    without one are left out.

    Names that close become equal after deleting up to ``most`` characters of
    each, so they meet in an equality join; the distance is then measured."""
    longest = known.select(F.max(F.length(name)) + most).scalar()
    asked = df.select(within, F.col(name).alias("_asked")).dropna().distinct().where(F.length("_asked") <= longest)
    given = known.select(within, F.col(name).alias("_known")).dropna().distinct()
    # Each name becomes many rows, so spread them first.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash only narrows the search, so equal hashes of different texts do no harm.
    by_rest = lambda rows, c: rows.repartition(tasks).select("*", F.explode(F.transform(shortened(F.col(c), most), lambda t: F.xxhash64(t))).alias("_rest"))
    pairs = by_rest(asked, "_asked").join(by_rest(given, "_known"), [within, "_rest"]).select(within, "_asked", "_known").distinct()
    far = F.levenshtein("_asked", "_known", most)
    return (pairs.withColumn("_far", far).where("_far >= 0").groupBy(within, F.col("_asked").alias(name))
            .agg(F.min(F.struct("_far", "_known"))["_known"].alias("closest")))
