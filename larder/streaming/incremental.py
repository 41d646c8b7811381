"""Incremental refresh of the daily session report from newly arrived files.

State is kept per date: per-session aggregates (first, last, searches,
views) in one folder per session start date, and per (date, recipe id) event
counts in one folder per event date. Each run ``n`` commits, by appending to
the state folder's log (``larder.streaming.versions``), the list of date
folders that make up version ``n``, a new report folder, and the input files
it consumed.

A run reads only files not named in any committed version. It looks up the
sessions those files touch (reading just the ``session_id`` column of the
state), merges their new events in, and rewrites only the date folders that
change: the old and new start dates of the touched sessions, and the dates of
new recipe events. Every other date folder is carried into the new version by
reference. The report rows of the touched dates are recomputed and all others
kept; dates that no longer qualify drop out. A run stopped before its commit
leaves folders no version names, and the rerun writes new ones, so nothing is
repeated and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.sessions import extract_events
from larder.plans.web import (
    RECIPE_SET,
    REPORT_COLUMNS,
    SESSION_SET,
    merge_recipe_day_counts,
    merge_session_aggregates,
    report_from_aggregates,
    session_and_recipe_sets,
)
from larder.sources.schemas import schema_of
from larder.streaming import versions


def current_report(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = versions.latest(spark, state_dir, "report")
    return None if path is None else spark.read.parquet(path)


def _write_by_date(df: DataFrame, date_col: str, state_dir: str, name: str) -> dict[str, str]:
    """Write ``df`` as one folder per value of ``date_col`` (the column stays
    in the files) and return date text -> folder. Rows of a date are brought
    together first, or each task would write a file for every date."""
    folder = versions.new_folder(state_dir, name)
    df.withColumn("_d", F.col(date_col).cast("string")).hint("rebalance", "_d").write.partitionBy("_d").parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles()
    return {d: f"{folder}/_d={d}" for d in {f.rsplit("_d=", 1)[1].split("/")[0] for f in written}}


def _by_date(paths: list[str]) -> dict[str, str]:
    return {p.rsplit("_d=", 1)[1]: p for p in paths}


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


SESSION_STATE = ("session_id string, first_event_at timestamp_ntz, last_event_at timestamp_ntz, "
                 "searches bigint, recipe_views bigint, session_date date")
COUNT_STATE = "event_date date, recipe_id string, events bigint"


def refresh_daily_report(spark: SparkSession, state_dir: str, files: Sequence[str]) -> DataFrame:
    """Bring the report in ``state_dir`` up to date with every file in
    ``files`` (already-consumed files are skipped) and return it."""
    new = versions.not_committed(spark, state_dir, files)
    if not new:
        report = current_report(spark, state_dir)
        if report is None:
            raise ValueError("no input files")
        return report
    rows = spark.read.schema(schema_of("website_activity")).parquet(*new)
    return merge_rows(spark, state_dir, rows, new)


def merge_rows(spark: SparkSession, state_dir: str, rows: DataFrame, files: Sequence[str]) -> DataFrame:
    """Merge new website-log ``rows`` into the state and report in
    ``state_dir`` and commit the ``files`` they came from, which later runs
    skip. Returns the new report."""
    prev, state = versions.newest(spark, state_dir)
    version = prev + 1
    # A kind is missing as long as no row of it has arrived.
    old_sessions = _by_date(state.get("sessions", []))
    old_counts = _by_date(state.get("recipes", []))

    # The payloads are read once; all that follows starts from these sums.
    batch = versions.new_folder(state_dir, f"batch-v{version}")
    session_and_recipe_sets(extract_events(rows)).write.parquet(batch)
    sums = spark.read.parquet(batch)
    batch_sessions = sums.where(F.col("_set") == SESSION_SET).select(
        "session_id", "first_event_at", "last_event_at", "searches", "recipe_views")
    batch_counts = sums.where((F.col("_set") == RECIPE_SET) & F.col("recipe_id").isNotNull()).select(
        "event_date", "recipe_id", "events")

    # Sessions: find the touched ones and their current start dates.
    touched_ids = batch_sessions.select("session_id")
    known = _read(spark, list(old_sessions.values()), SESSION_STATE).select("session_id", "session_date")
    old_dates = {str(r[0]) for r in known.join(touched_ids, known["session_id"].eqNullSafe(
        touched_ids["session_id"]), "left_semi").select("session_date").distinct().collect()}
    old_rows = _read(spark, [old_sessions[d] for d in sorted(old_dates)], SESSION_STATE)
    old_touched = old_rows.join(touched_ids, old_rows["session_id"].eqNullSafe(touched_ids["session_id"]),
                                "left_semi")
    merged = merge_session_aggregates(old_touched.drop("session_date").unionByName(batch_sessions))
    # Kept, as both the dates and the rows are needed.
    touched = versions.new_folder(state_dir, f"touched-v{version}")
    merged.withColumn("session_date", F.to_date("first_event_at")).write.parquet(touched)
    merged = _read(spark, [touched], SESSION_STATE)
    new_dates = {str(r[0]) for r in merged.select("session_date").distinct().collect()}
    rewrite = sorted(old_dates | new_dates)
    kept = _read(spark, [old_sessions[d] for d in rewrite if d in old_sessions], SESSION_STATE)
    kept = kept.join(touched_ids, kept["session_id"].eqNullSafe(touched_ids["session_id"]), "left_anti")
    written = _write_by_date(kept.unionByName(merged), "session_date", state_dir, f"sessions-v{version}")
    sessions = {**{d: p for d, p in old_sessions.items() if d not in rewrite}, **written}

    # Recipe counts: merge the batch into the dates it names.
    count_dates = sorted({str(r[0]) for r in batch_counts.select("event_date").distinct().collect()})
    prior = _read(spark, [old_counts[d] for d in count_dates if d in old_counts], COUNT_STATE)
    written = _write_by_date(merge_recipe_day_counts(prior.unionByName(batch_counts)), "event_date", state_dir,
                             f"recipes-v{version}")
    counts = {**{d: p for d, p in old_counts.items() if d not in count_dates}, **written}

    # Report: recompute the touched dates, keep the rest.
    touched = sorted(set(rewrite) | set(count_dates))
    day_sessions = _read(spark, [sessions[d] for d in touched if d in sessions], SESSION_STATE).drop("session_date")
    day_counts = _read(spark, [counts[d] for d in touched if d in counts], COUNT_STATE)
    refreshed = report_from_aggregates(day_sessions, day_counts)
    if "report" in state:
        old_report = spark.read.parquet(state["report"][0])
        refreshed = old_report.where(~F.col("session_date").cast("string").isin(touched)).unionByName(refreshed)
    report_path = versions.new_folder(state_dir, f"report-v{version}")
    refreshed.select(*REPORT_COLUMNS).orderBy("session_date").write.parquet(report_path)
    versions.commit(spark, state_dir, version, {"sessions": list(sessions.values()),
                                                "recipes": list(counts.values()),
                                                "report": [report_path], versions.INPUT: list(files)})
    return spark.read.parquet(report_path)


# Column of a micro-batch that names the file a row came from.
SOURCE_FILE = "source_file"


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame) -> None:
    """Merge one micro-batch of the log, as ``foreachBatch`` hands it over, with
    each row's file in ``SOURCE_FILE``. Rows of files that are committed already
    are skipped, so neither a replay after a failure nor a new checkpoint with
    other batches loses or repeats a row."""
    files = [r[0] for r in batch.select(SOURCE_FILE).distinct().orderBy(SOURCE_FILE).collect()]
    new = versions.not_committed(spark, state_dir, files)
    if new:
        merge_rows(spark, state_dir, batch.where(F.col(SOURCE_FILE).isin(new)).drop(SOURCE_FILE), new)


def refresh_daily_report_from_folder(spark: SparkSession, state_dir: str, folder: str) -> DataFrame:
    """``refresh_daily_report`` over every Parquet file currently under
    ``folder``, subfolders included (such as one folder per delivery)."""
    reader = spark.read.schema(schema_of("website_activity")).option("recursiveFileLookup", "true")
    files = sorted(reader.parquet(folder).inputFiles())
    return refresh_daily_report(spark, state_dir, files)
