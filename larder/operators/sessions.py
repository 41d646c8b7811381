"""Website events: payload extraction and per-session and per-day aggregates.

Sessions are the ``session_id`` values the log already carries (null ids form
one group); they are never re-derived from time gaps. Every per-session or
per-day figure is an aggregation, so Spark pre-aggregates map-side and a hot
session - a crawler holding a large share of the log - is combined in pieces
rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.payload import strip_stars, with_payload_fields
from larder.functions.timecols import seconds_crossed


def extract_event_fields(df: DataFrame, json_col: str, fields: Mapping[str, str], ts_col: str,
                         date_col: str = "event_date") -> DataFrame:
    """Replace the JSON text column by one text column per key (``fields``
    maps a JSON key to its output name), each stripped of leading and trailing
    '*', and add the calendar date of ``ts_col``. The text is parsed once per
    row; unreadable payloads give nulls."""
    keys = list(fields)
    tmp = [f"_f{i}" for i in range(len(keys))]
    rest = [c for c in df.columns if c != json_col]
    raw = with_payload_fields(df, json_col, keys, tmp)
    return raw.select(*rest, F.to_date(ts_col).alias(date_col),
                      *[strip_stars(F.col(t)).alias(fields[k]) for k, t in zip(keys, tmp)])


def extract_events(activity: DataFrame) -> DataFrame:
    """Website events with ``event_date`` and the payload's ``event_type``,
    ``page_type`` and ``recipe_id``."""
    base = activity.select("event_id", "session_id", "user_id", "event_timestamp", "event_details")
    return extract_event_fields(base, "event_details",
                                {"event": "event_type", "page": "page_type", "recipe_id": "recipe_id"},
                                "event_timestamp")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (0, never null, when none)."""
    return F.count_if(cond)


def session_summary(events: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Per session: first and last event time, start date, whole-second length
    and row count, plus any ``extra`` aggregates."""
    agg = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("event_count"),
        *extra,
    )
    return agg.withColumns({
        "session_date": F.to_date("first_event_at"),
        "session_length_sec": seconds_crossed(F.col("first_event_at"), F.col("last_event_at")),
    })


def search_view_counts() -> list[Column]:
    """Aggregates counting a session's searches and recipe views (exact,
    case-sensitive event names)."""
    return [
        count_where(F.col("event_type") == "search").alias("searches"),
        count_where(F.col("event_type") == "view_recipe").alias("recipe_views"),
    ]


def event_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number; null when den
    is 0."""
    return F.round(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), 0).cast("long")


def most_frequent_per_group(df: DataFrame, group: Sequence[str], item: str,
                            count_name: str = "events") -> DataFrame:
    """Per group, the non-null ``item`` with the most rows and its count; ties go
    to the least item. Two aggregations, no window: the first is combined
    map-side, the second sees one row per (group, item)."""
    counted = df.where(F.col(item).isNotNull()).groupBy(*group, item).agg(
        F.count(F.lit(1)).alias(count_name))
    pick = F.min_by(F.struct(item, count_name),
                    F.struct((-F.col(count_name)).alias("c"), F.col(item).alias("i")))
    return counted.groupBy(*group).agg(pick.alias("_top")).select(
        *group, F.col(f"_top.{item}").alias(item), F.col(f"_top.{count_name}").alias(count_name))


def daily_session_rollup(sessions: DataFrame, top_items: DataFrame, how: str = "inner") -> DataFrame:
    """Roll session metrics (``session_date``, ``session_length_sec``,
    ``ratio``) up to their start date - sessions with an id, rounded mean
    length, rounded mean ratio (nulls skipped) - and attach the date's top item
    (``event_date``, ``item``)."""
    daily = sessions.groupBy("session_date").agg(
        F.count("session_id").alias("total_unique_sessions"),
        F.round(F.avg("session_length_sec"), 0).cast("long").alias("avg_session_length_in_sec"),
        F.round(F.avg("ratio"), 0).cast("long").alias("avg_searches_per_recipe_view"),
    )
    top = top_items.select(F.col("event_date").alias("session_date"), F.col("item").alias("most_viewed_recipe_id"))
    return daily.join(top, "session_date", how)
