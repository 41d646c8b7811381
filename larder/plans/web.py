"""Website event log: clean events, payload inventory, sessions, daily and
hourly traffic, recipe engagement and the daily session report.

Payload fields are read leniently once per row (``extract_events``). Every
figure is an aggregation with map-side combining, so the crawler session that
holds a large share of the log, and the null-session group, are summed in
pieces across tasks. Where the log's re-delivered copies must not count, rows
are deduplicated on ``event_id`` after projecting only the needed columns, to
keep that shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.payload import payload_map, payload_status, payload_values, require_json
from larder.functions.timecols import seconds_crossed
from larder.operators.dedupe import drop_repeated_events
from larder.operators.ranking import rank_within_split
from larder.operators.sessions import (
    daily_session_rollup,
    event_ratio,
    extract_events,
    most_frequent_per_group,
    search_view_counts,
)
from larder.operators.sessions import session_summary as summarize_sessions
from larder.operators.tags import recipe_tag_index

VIEW = "view_recipe"
SEARCH = "search"
SAVE = "save_recipe"
ADD = "add_to_box"

# Sketch size of the approximate distinct counts: 2**14 buckets, a relative
# standard error of about 0.8%, and exact (coupon) counting for small sets.
HLL_LG_K = 14
# Relative accuracy of approximate quantiles (1 / accuracy of the row count).
QUANTILE_ACCURACY = 10000
# Heavy-hitter cut: recipes with at least this share of recipe views are
# reported (midway between the must-report and must-not-report shares).
HEAVY_HITTER_SHARE = 0.0015


def _is(event: str) -> Column:
    return F.col("event_type") == event


# ---------------------------------------------------------------- clean events


def website_events_extracted(activity: DataFrame) -> DataFrame:
    """Every event row (repeats kept) with its date and payload fields."""
    return extract_events(activity)


def event_payload_validation(activity: DataFrame) -> DataFrame:
    """Rows whose payload is null, not valid JSON, or JSON but not an object."""
    checked = activity.withColumn("reason", payload_status(F.col("event_details")))
    return checked.where(F.col("reason").isNotNull()).select(
        "event_id", "session_id", "event_timestamp", "event_details", "reason")


def dedupe_events(activity: DataFrame) -> DataFrame:
    """One row per event id; copies are identical, so the kept one is fixed."""
    return drop_repeated_events(activity).select(
        "event_id", "session_id", "user_id", "event_timestamp", "event_details")


def distinct_event_payloads(activity: DataFrame) -> DataFrame:
    """Distinct payload texts, compared exactly."""
    return activity.select("event_details").distinct()


def event_payload_keys_lenient(activity: DataFrame) -> DataFrame:
    """One row per top-level key of every payload that is a JSON object."""
    exploded = activity.select("event_id", F.explode(payload_map(F.col("event_details"))))
    return exploded.select("event_id", "key", "value")


def payload_key_counts(activity: DataFrame) -> DataFrame:
    """Per top-level key: rows holding it, rows where it is JSON null and rows
    where it is a nested object or array."""
    kv = activity.select(F.explode(payload_values(F.col("event_details"))))
    kind = F.schema_of_variant("value")
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return kv.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("value").isNull() | (kind == "VOID")).alias("null_values"),
        F.count_if(nested).alias("object_values"),
    )


# ---------------------------------------------------------------- sessions


def session_summary(activity: DataFrame) -> DataFrame:
    """Per session id (null ids as one row): first and last time, start date,
    whole-second length and row count."""
    s = summarize_sessions(activity.select("session_id", "event_timestamp"))
    return s.select("session_id", "first_event_at", "last_event_at", "session_date",
                    "session_length_sec", "event_count")


def session_search_view_ratio(activity: DataFrame) -> DataFrame:
    """Per session: searches, recipe views and their rounded ratio."""
    ev = extract_events(activity)
    s = ev.groupBy("session_id").agg(*search_view_counts())
    return s.withColumn("searches_per_recipe_view", event_ratio(F.col("searches"), F.col("recipe_views")))


def searches_before_first_view(activity: DataFrame) -> DataFrame:
    """Per session with a recipe view: searches strictly before its first one.

    Searches are first counted per (session, timestamp), so the join back to
    the per-session first view carries one row per distinct search time.
    """
    ev = drop_repeated_events(
        extract_events(activity).where(F.col("session_id").isNotNull())
        .select("event_id", "session_id", "event_timestamp", "event_type"))
    first_view = ev.where(_is(VIEW)).groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_view_at"))
    searches = ev.where(_is(SEARCH)).groupBy("session_id", "event_timestamp").agg(
        F.count(F.lit(1)).alias("_n"))
    before = searches.join(first_view, "session_id").where(F.col("event_timestamp") < F.col("first_view_at")) \
        .groupBy("session_id").agg(F.sum("_n").alias("searches_before"))
    return first_view.join(before, "session_id", "left").select(
        "session_id", "first_view_at", F.coalesce("searches_before", F.lit(0)).alias("searches_before"))


def midnight_crossing_sessions(activity: DataFrame) -> DataFrame:
    """Sessions whose first and last events fall on different dates."""
    s = summarize_sessions(activity.where(F.col("session_id").isNotNull()).select("session_id", "event_timestamp"))
    s = s.withColumns({"first_date": F.to_date("first_event_at"), "last_date": F.to_date("last_event_at")})
    return s.where(F.col("first_date") != F.col("last_date")).select(
        "session_id", "first_date", "last_date",
        F.datediff("last_date", "first_date").alias("days"),
        F.col("event_count").alias("events"))


# ---------------------------------------------------------------- daily session report


def session_aggregates(events: DataFrame) -> DataFrame:
    """Per session: first and last time, searches and recipe views. All four
    merge across partial inputs (min, max, sum, sum), which is what lets the
    streaming and incremental jobs keep them as state."""
    return events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *search_view_counts(),
    )


def merge_session_aggregates(parts: DataFrame) -> DataFrame:
    """Combine several partial session aggregates of the same sessions."""
    return parts.groupBy("session_id").agg(
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        F.sum("searches").cast("long").alias("searches"),
        F.sum("recipe_views").cast("long").alias("recipe_views"),
    )


def recipe_day_counts(events: DataFrame) -> DataFrame:
    """Events naming each recipe id per event date."""
    return events.where(F.col("recipe_id").isNotNull()).groupBy("event_date", "recipe_id").agg(
        F.count(F.lit(1)).alias("events"))


def merge_recipe_day_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("event_date", "recipe_id").agg(F.sum("events").cast("long").alias("events"))


def session_metrics(aggregates: DataFrame) -> DataFrame:
    """Per session: start date, whole-second length and rounded searches per
    recipe view."""
    return aggregates.select(
        "session_id",
        F.to_date("first_event_at").alias("session_date"),
        seconds_crossed(F.col("first_event_at"), F.col("last_event_at")).alias("session_length_sec"),
        event_ratio(F.col("searches"), F.col("recipe_views")).alias("ratio"),
    )


def top_recipe_per_day(counts: DataFrame) -> DataFrame:
    """Per date, the recipe id with the most events (ties to the least id text)."""
    pick = F.min_by(F.struct("recipe_id", "events"),
                    F.struct((-F.col("events")).alias("c"), F.col("recipe_id").alias("i")))
    return counts.groupBy("event_date").agg(pick.alias("_top")).select(
        "event_date", F.col("_top.recipe_id").alias("recipe_id"), F.col("_top.events").alias("total_views"))


def most_viewed_recipe_per_day(events: DataFrame) -> DataFrame:
    """Per event date: the recipe id named by the most events and that count
    (ties to the least id text)."""
    return most_frequent_per_group(events.select("event_date", "recipe_id"), ["event_date"], "recipe_id",
                                   "total_views")


REPORT_COLUMNS = ["session_date", "total_unique_sessions", "avg_session_length_in_sec",
                  "avg_searches_per_recipe_view", "most_viewed_recipe_id"]


def report_from_aggregates(sessions: DataFrame, counts: DataFrame, keep_all_days: bool = False) -> DataFrame:
    """The daily session report from per-session aggregates and per-day recipe
    counts, unsorted."""
    top = top_recipe_per_day(counts).select("event_date", F.col("recipe_id").alias("item"))
    return daily_session_rollup(session_metrics(sessions), top,
                                "left" if keep_all_days else "inner").select(*REPORT_COLUMNS)


def session_and_recipe_sets(events: DataFrame) -> DataFrame:
    """Per-session aggregates and per-(date, recipe) counts in one
    grouping-sets aggregation over one pass of the log. ``_set`` tells the
    rows apart: grouping_id sets a bit for every column left out, the first
    column highest, so (session_id) rows have 0b011 and (event_date,
    recipe_id) rows 0b100."""
    ev = events.select("session_id", "event_timestamp", "event_type", "event_date", "recipe_id")
    return ev.groupingSets([["session_id"], ["event_date", "recipe_id"]],
                           "session_id", "event_date", "recipe_id").agg(
        F.grouping_id().alias("_set"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *search_view_counts(),
        F.count("recipe_id").alias("events"),
    )


SESSION_SET, RECIPE_SET = 3, 4


def report_from_sets(both: DataFrame, keep_all_days: bool = False) -> DataFrame:
    """The daily session report from ``session_and_recipe_sets`` in a single
    further aggregation by date: session rows are dated by their first event,
    recipe rows by their own date; no join."""
    is_s = F.col("_set") == SESSION_SET
    is_r = (F.col("_set") == RECIPE_SET) & F.col("recipe_id").isNotNull()
    dated = both.where(is_s | is_r).select(
        F.when(is_s, F.to_date("first_event_at")).otherwise(F.col("event_date")).alias("session_date"),
        is_s.alias("_is_s"), "session_id", "recipe_id", "events",
        seconds_crossed(F.col("first_event_at"), F.col("last_event_at")).alias("_len"),
        event_ratio(F.col("searches"), F.col("recipe_views")).alias("_ratio"),
    )
    s = F.col("_is_s")
    top = F.min_by(F.col("recipe_id"), F.when(~s, F.struct((-F.col("events")).alias("c"),
                                                           F.col("recipe_id").alias("i"))))
    daily = dated.groupBy("session_date").agg(
        F.count(F.when(s, F.col("session_id"))).alias("total_unique_sessions"),
        F.round(F.avg(F.when(s, F.col("_len"))), 0).cast("long").alias("avg_session_length_in_sec"),
        F.round(F.avg(F.when(s, F.col("_ratio"))), 0).cast("long").alias("avg_searches_per_recipe_view"),
        top.alias("most_viewed_recipe_id"),
        F.count_if(s).alias("_starts"),
    )
    keep = F.col("_starts") > 0
    if not keep_all_days:
        keep = keep & F.col("most_viewed_recipe_id").isNotNull()
    return daily.where(keep).select(*REPORT_COLUMNS)


def invalid_payload_count() -> Column:
    """Aggregate counting rows whose payload is text but not valid JSON."""
    return F.count_if(payload_status(F.col("event_details")) == "invalid_json").alias("invalid_payloads")


def daily_session_report(activity: DataFrame, keep_all_days: bool = False,
                         observation: Observation | None = None, strict: bool = False) -> DataFrame:
    """Per session start date: sessions, mean length, mean searches per recipe
    view and the day's most viewed recipe, sorted by date.

    Only dates with both a session start and a recipe event appear, unless
    ``keep_all_days``. With ``observation``, the run also records
    ``invalid_payloads``, the rows whose payload is not valid JSON, without a
    second pass over the log. With ``strict``, such a payload fails the run.
    """
    if strict:
        activity = activity.withColumn("event_details", require_json(F.col("event_details")))
    source = activity if observation is None else activity.observe(observation, invalid_payload_count())
    both = session_and_recipe_sets(extract_events(source))
    return report_from_sets(both, keep_all_days).orderBy("session_date")


# ---------------------------------------------------------------- daily and hourly traffic


def daily_recipe_event_counts(activity: DataFrame) -> DataFrame:
    """Per date and recipe id: events naming it, recipe views, sessions."""
    ev = extract_events(activity).where(F.col("recipe_id").isNotNull())
    return ev.groupBy("event_date", "recipe_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is(VIEW)).alias("recipe_views"),
        F.count_distinct("session_id").alias("sessions"),
    )


def daily_event_type_counts(activity: DataFrame) -> DataFrame:
    """Per date and event type (null for unreadable payloads): rows, distinct
    event ids and sessions."""
    ev = extract_events(activity)
    return ev.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("session_id").alias("sessions"),
    )


def daily_unique_sessions(activity: DataFrame) -> DataFrame:
    """Per date: distinct sessions, distinct signed-in users and rows."""
    return activity.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def hour_start(ts: Column) -> Column:
    """Wall-clock timestamp truncated to the hour, staying zone-free."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_event_counts(activity: DataFrame) -> DataFrame:
    """Per clock hour: rows, distinct event ids, sessions and users."""
    return activity.groupBy(hour_start(F.col("event_timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def user_daily_activity(activity: DataFrame) -> DataFrame:
    """Per signed-in user and date, over deduplicated events."""
    ev = drop_repeated_events(extract_events(activity.where(F.col("user_id").isNotNull()))
                              .select("event_id", "user_id", "event_date", "session_id", "event_type"))
    return ev.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(_is(VIEW)).alias("recipe_views"),
        F.count_if(_is(SEARCH)).alias("searches"),
    )


def customer_activity_profile(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Per customer: sessions, events, recipe views, searches and first and
    last activity time over deduplicated events (zeros when none)."""
    ev = drop_repeated_events(extract_events(activity.where(F.col("user_id").isNotNull()))
                              .select("event_id", "user_id", "session_id", "event_timestamp", "event_type"))
    per_user = ev.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is(VIEW)).alias("recipe_views"),
        F.count_if(_is(SEARCH)).alias("searches"),
        F.min("event_timestamp").alias("first_seen_at"),
        F.max("event_timestamp").alias("last_seen_at"),
    )
    out = customers.select("customer_id", "email").join(per_user, "customer_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("customer_id", "email",
                      *[F.coalesce(c, zero).alias(c) for c in ("sessions", "events", "recipe_views", "searches")],
                      "first_seen_at", "last_seen_at")


# ---------------------------------------------------------------- recipes


def recipe_view_totals(activity: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per recipe id viewed: views, distinct viewing sessions and the name of
    the recipe whose decimal id equals the text."""
    ev = drop_repeated_events(extract_events(activity).where(_is(VIEW) & F.col("recipe_id").isNotNull())
                              .select("event_id", "recipe_id", "session_id"))
    views = ev.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("views"),
                                        F.count_distinct("session_id").alias("sessions"))
    names = recipes.select(F.col("recipe_id").cast("string").alias("recipe_id"), "recipe_name")
    return views.join(names, "recipe_id", "left")


def recipe_engagement_funnel(activity: DataFrame) -> DataFrame:
    """Per recipe id: views, saves, box additions, and sessions that viewed it
    strictly before adding it to the box.

    One aggregation per (recipe, session) - the null session included, so its
    events still count - feeds one per recipe; no join is needed.
    """
    ev = drop_repeated_events(extract_events(activity).where(F.col("recipe_id").isNotNull())
                              .select("event_id", "recipe_id", "session_id", "event_timestamp", "event_type"))
    per_session = ev.groupBy("recipe_id", "session_id").agg(
        F.count_if(_is(VIEW)).alias("_views"),
        F.count_if(_is(SAVE)).alias("_saves"),
        F.count_if(_is(ADD)).alias("_adds"),
        F.min(F.when(_is(VIEW), F.col("event_timestamp"))).alias("_first_view"),
        F.max(F.when(_is(ADD), F.col("event_timestamp"))).alias("_last_add"),
    )
    converted = F.col("session_id").isNotNull() & (F.col("_first_view") < F.col("_last_add"))
    return per_session.groupBy("recipe_id").agg(
        F.sum("_views").cast("long").alias("views"),
        F.sum("_saves").cast("long").alias("saves"),
        F.sum("_adds").cast("long").alias("box_adds"),
        F.count_if(converted).alias("view_then_add_sessions"),
    )


def tag_view_counts(activity: DataFrame, recipes: DataFrame) -> DataFrame:
    """Recipe views per date and cleaned recipe tag. Views are summed per
    (date, recipe) before meeting the tag index."""
    ev = drop_repeated_events(extract_events(activity).where(_is(VIEW) & F.col("recipe_id").isNotNull())
                              .select("event_id", "event_date", "recipe_id"))
    per_recipe = ev.groupBy("event_date", "recipe_id").agg(F.count(F.lit(1)).alias("_views"))
    tags = (recipe_tag_index(recipes).where(F.col("recipe_tag").isNotNull())
            .select(F.col("recipe_id").cast("string").alias("recipe_id"), F.col("recipe_tag").alias("tag"))
            .distinct())
    return per_recipe.join(tags, "recipe_id").groupBy("event_date", "tag").agg(
        F.sum("_views").alias("views"))


# ---------------------------------------------------------------- approximate


def approx_daily_unique_sessions(activity: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per date: sketch estimates of distinct sessions and users. Sketches merge
    map-side, so each task sends a few kilobytes per date whatever the volume."""
    return activity.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).alias("approx_sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users"),
    )


def approx_session_length_quantiles(activity: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session start date: session count and approximate median and 90th
    percentile of whole-second session length."""
    s = session_summary(activity.where(F.col("session_id").isNotNull()))
    q = F.percentile_approx("session_length_sec", [0.5, 0.9], accuracy)
    return s.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "session_date", "sessions",
        F.col("_q")[0].cast("long").alias("p50_length_sec"),
        F.col("_q")[1].cast("long").alias("p90_length_sec"))


def approx_top_viewed_recipes(activity: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Recipes taking at least ``share`` of all recipe views, with their view
    counts. Counts are exact per recipe (combined map-side); the total is a
    scalar subquery, so nothing is collected to the driver."""
    views = extract_events(activity).where(_is(VIEW) & F.col("recipe_id").isNotNull()).select("recipe_id")
    counts = views.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("est_views"))
    total = counts.select(F.sum("est_views")).scalar()
    return counts.where(F.col("est_views") >= total * F.lit(share))


def daily_session_report_by_channel(activity: DataFrame) -> DataFrame:
    """Per session start date and channel - ``signed_in`` when any event of the
    session carries a user id, else ``anonymous`` - the session count (ids
    only) and the rounded mean length and searches per recipe view, as in the
    daily session report. Every start date appears."""
    ev = extract_events(activity)
    s = summarize_sessions(ev.select("session_id", "user_id", "event_timestamp", "event_type"),
                           extra=[*search_view_counts(),
                                  F.max(F.col("user_id").isNotNull()).alias("_signed_in")])
    s = s.select("session_date", "session_id", "session_length_sec",
                 F.when(F.col("_signed_in"), F.lit("signed_in")).otherwise(F.lit("anonymous")).alias("channel"),
                 event_ratio(F.col("searches"), F.col("recipe_views")).alias("ratio"))
    return s.groupBy("session_date", "channel").agg(
        F.count("session_id").alias("sessions"),
        F.round(F.avg("session_length_sec"), 0).cast("long").alias("avg_session_length_in_sec"),
        F.round(F.avg("ratio"), 0).cast("long").alias("avg_searches_per_recipe_view"),
    )


# Events per row of a chunked session path.
PATH_CHUNK = 100


def session_event_path_chunks(activity: DataFrame, chunk: int = PATH_CHUNK) -> DataFrame:
    """Each session's event types in time order (then event id), over
    deduplicated events with a session id, cut into numbered chunks of at most
    ``chunk`` events: (session_id, chunk, chunk_start_at, events, path).
    Positions come from the split ranking, so a session holding a large share
    of the log is numbered across many tasks, and no row holds more than
    ``chunk`` entries. Null event types stay in the path."""
    ev = drop_repeated_events(
        extract_events(activity.where(F.col("session_id").isNotNull()))
        .select("event_id", "session_id", "event_timestamp", "event_type"))
    ranked = rank_within_split(ev, ["session_id"], [F.col("event_timestamp").asc(), F.col("event_id").asc()],
                               "_pos")
    chunked = ranked.withColumn("chunk", F.floor((F.col("_pos") - 1) / chunk).cast("int"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("_pos", "event_type"))), lambda e: e["event_type"])
    return chunked.groupBy("session_id", "chunk").agg(
        F.min("event_timestamp").alias("chunk_start_at"),
        F.count(F.lit(1)).alias("events"),
        ordered.alias("path"),
    )
