"""What visitors do on the website: visits within a session, searches and what
follows them, and which sessions are programs rather than visitors. All stay
exact and spread when one session holds a large share of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.payload import payload_text, strip_stars, with_payload_fields
from larder.functions.text import lower_key
from larder.functions.timecols import epoch_seconds, seconds_crossed
from larder.operators.dedupe import drop_repeated_events
from larder.operators.ranking import next_within_split
from larder.operators.sessions import event_ratio

#: Minutes without an event after which a visit is over.
PAUSE_MINUTES = 30
#: Hours without an event that count as a rest, and hours that nobody stays
#: awake for.
REST_HOURS, AWAKE_HOURS = 6, 24
#: Parts of a session that are looked up apart from each other.
PIECES = 64


def website_visits(activity: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions cut wherever nothing happened for more than ``pause_minutes``:
    number of the visit, its first and last time, whole-second length and
    distinct events.

    Events are first summed up by session and clock interval of that length.
    Inside an interval no pause is long enough to cut, so its first and last
    time are all that matters, and a session has no more rows than the log has
    intervals, however many events it holds."""
    events = drop_repeated_events(activity.where("session_id is not null").select("event_id", "session_id", "event_timestamp"))
    parts = events.groupBy("session_id", _interval(pause_minutes)).agg(
        F.min("event_timestamp").alias("_from"), F.max("event_timestamp").alias("_to"), F.count(F.lit(1)).alias("_n"))
    return _numbered(parts, pause_minutes).groupBy("session_id", "visit_no").agg(
        F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"), F.sum("_n").alias("events")).select(
        "session_id", "visit_no", "started_at", "ended_at",
        seconds_crossed(F.col("started_at"), F.col("ended_at")).alias("visit_length_sec"), "events")


def _interval(minutes: int) -> Column:
    return F.floor(epoch_seconds(F.col("event_timestamp")) / (60 * minutes)).alias("_interval")


def _numbered(parts: DataFrame, pause_minutes: int) -> DataFrame:
    """Rows by session and interval, with times ``_from`` and ``_to``, and the
    number of the visit they belong to."""
    in_order = Window.partitionBy("session_id").orderBy("_interval")
    pause = F.col("_from") - F.lag("_to").over(in_order) > F.make_dt_interval(mins=F.lit(pause_minutes))
    return parts.withColumn("_cut", F.coalesce(pause, F.lit(True)).cast("long")).withColumn("visit_no", F.sum("_cut").over(in_order))


def daily_visit_search_effort(activity: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Per date on which visits began: their number, how many showed a recipe,
    how many searched without seeing one, and the searches before a visit's first
    recipe, in total and on average.

    As in ``website_visits``, events are first summed up by session and interval.
    Searches of the intervals before the first one with a recipe all count; in
    that one, those before the recipe do."""
    read = with_payload_fields(activity.where("session_id is not null").select(
        "event_id", "session_id", "event_timestamp", "event_details"), fields=["event"], names=["event_type"])
    events = drop_repeated_events(read.select("event_id", "session_id", "event_timestamp", strip_stars(F.col("event_type")).alias("event_type")))
    search, at = F.col("event_type") == "search", F.col("event_timestamp")
    shown = F.min(F.when(F.col("event_type") == "view_recipe", at)).over(Window.partitionBy("session_id", "_interval"))
    parts = events.withColumn("_interval", _interval(pause_minutes)).withColumn("_shown", shown).groupBy("session_id", "_interval").agg(
        F.min(at).alias("_from"), F.max(at).alias("_to"), F.min("_shown").alias("_shown"), F.count_if(search).alias("_searches"),
        F.count_if(search & (at < F.col("_shown"))).alias("_before"))
    earlier = Window.partitionBy("session_id", "visit_no").orderBy("_interval").rowsBetween(Window.unboundedPreceding, -1)
    counted = (F.when(F.count("_shown").over(earlier) > 0, 0).when(F.col("_shown").isNull(), F.col("_searches")).otherwise(F.col("_before")))
    visits = _numbered(parts, pause_minutes).withColumn("_counted", counted).groupBy("session_id", "visit_no").agg(
        F.to_date(F.min("_from")).alias("visit_date"), (F.count("_shown") > 0).alias("_viewed"),
        F.sum("_searches").alias("_searches"), F.sum("_counted").alias("_counted"))
    return visits.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_viewed").alias("visits_with_view"),
        F.count_if(~F.col("_viewed") & (F.col("_searches") > 0)).alias("visits_in_vain"),
        F.sum(F.when(F.col("_viewed"), F.col("_counted")).otherwise(0)).alias("searches_before_view")).withColumn(
        "avg_searches_before_view", event_ratio(F.col("searches_before_view"), F.col("visits_with_view")))


def automated_sessions(activity: DataFrame, rest_hours: int = REST_HOURS, awake_hours: int = AWAKE_HOURS) -> DataFrame:
    """Sessions of crawlers and other programs, with their distinct events.
    People sleep, so a session is automated if it once went on for more than
    ``awake_hours`` without a rest of more than ``rest_hours``.

    Copies of an event change no run, so only the events of the sessions found
    are told apart."""
    awake = F.max("_to") - F.min("_from") > F.make_dt_interval(hours=F.lit(awake_hours))
    parts = activity.where("session_id is not null").groupBy("session_id", _interval(60 * rest_hours)).agg(
        F.min("event_timestamp").alias("_from"), F.max("event_timestamp").alias("_to"))
    found = _numbered(parts, 60 * rest_hours).groupBy("session_id", "visit_no").agg(awake.alias("_automated")).where(
        "_automated").select("session_id").distinct()
    events = _with_piece(activity.select("event_id", "session_id")).join(_all_pieces(found), ["session_id", "_piece"], "left_semi")
    return drop_repeated_events(events).groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))


def _with_piece(events: DataFrame) -> DataFrame:
    return events.withColumn("_piece", F.pmod("event_id", F.lit(PIECES)).cast("int"))


def _all_pieces(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("_piece"))


def human_events(activity: DataFrame, automated: DataFrame) -> DataFrame:
    """The distinct events outside the ``automated`` sessions. Events without a
    session stay.

    An automated session is where most of a log may lie, so its events, and those
    without a session, are met in several pieces. Copies of an event share its
    session and piece, so they are dropped where they are and whole rows move
    only once."""
    left = _with_piece(activity).join(_all_pieces(automated).hint("merge"), ["session_id", "_piece"], "left_anti")
    return left.dropDuplicates(["session_id", "_piece", "event_id"]).select(*activity.columns)


def search_term_outcomes(activity: DataFrame) -> DataFrame:
    """Per search text (trimmed, lower-cased): searches, distinct sessions, and
    searches after which a recipe was viewed before the session's next search or
    end. Searches without a text still end the one before."""
    read = with_payload_fields(activity.where("session_id is not null").select(
        "event_id", "session_id", "event_timestamp", "event_details"), fields=["event"], names=["event_type"]).withColumn("event_type", strip_stars(F.col("event_type")))
    steps = drop_repeated_events(read.where(F.col("event_type").isin("search", "view_recipe")).select(
        "event_id", "session_id", "event_timestamp", "event_type",
        F.when(F.col("event_type") == "search", lower_key(payload_text(F.col("event_details"), "query"))).alias("term")))
    followed = next_within_split(steps, ["session_id"], ["event_timestamp", "event_id"], "event_type", "next_type")
    return followed.where("event_type = 'search' and term <> ''").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("next_type") == "view_recipe").alias("viewed_after"))
