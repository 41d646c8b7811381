"""Streaming and incremental jobs end with the same tables as the batch jobs
over all rows received, across batches, late rows, copies and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import web
from larder.sources.schemas import schema_of
from larder.streaming import daily_report, events_load, incremental, versions
from tests.compare import frames_match

# Made-up website events: three arrival files. The last file holds a copy of
# event 2, an event that moves session "a" to an earlier start date, a bad
# payload and a copy of event 5 arriving after its original.
ARRIVALS = [
    [(1, "a", 7, "2024-03-02 10:00:00", '{"event": "search", "page": "search"}'),
     (2, "a", 7, "2024-03-02 10:00:30", '{"event": "view_recipe", "recipe_id": 11}'),
     (3, "b", None, "2024-03-02 23:59:59", '{"event": "view_recipe", "recipe_id": "12"}')],
    [(4, "b", None, "2024-03-03 00:00:10", '{"event":"*add_to_box*","recipe_id":"12"}'),
     (5, None, None, "2024-03-03 08:00:00", '{"event": "search"}'),
     (6, "c", 8, "2024-03-03 09:00:00", '{"event": "view_recipe", "recipe_id": "11"}')],
    [(2, "a", 7, "2024-03-02 10:00:30", '{"event": "view_recipe", "recipe_id": 11}'),
     (7, "a", 7, "2024-03-01 22:00:00", '{"event": "search"}'),
     (8, "c", 8, "2024-03-03 09:05:00", '{"event": "view_rec'),
     (5, None, None, "2024-03-03 08:00:00", '{"event": "search"}')],
]


def write_arrivals(spark, folder, upto):
    """Write the first ``upto`` arrival files (each only once) and return all
    their paths in arrival order."""
    files = []
    for i, rows in enumerate(ARRIVALS[:upto]):
        path = f"{folder}/arrival-{i}"
        if not os.path.exists(path):
            parsed = [(e, s, u, dt.datetime.fromisoformat(t), p) for e, s, u, t, p in rows]
            spark.createDataFrame(parsed, schema_of("website_activity")).coalesce(1).write.parquet(path)
        files += sorted(spark.read.parquet(path).inputFiles())
    return files


def all_rows(spark, files):
    return spark.read.schema(schema_of("website_activity")).parquet(*files)


def test_incremental_report_equals_batch_after_every_arrival(spark, tmp_path):
    state = str(tmp_path / "state")
    for upto in range(1, len(ARRIVALS) + 1):
        files = write_arrivals(spark, str(tmp_path / "in"), upto)
        got = incremental.refresh_daily_report(spark, state, files).toPandas()
        want = web.daily_session_report(all_rows(spark, files)).toPandas()
        ok, msg = frames_match(got, want)
        assert ok, (upto, msg)
    again = incremental.refresh_daily_report(spark, state, files).toPandas()
    assert frames_match(again, want)[0]


def test_stream_report_survives_restart(spark, tmp_path):
    source, report, ckpt = str(tmp_path / "in"), str(tmp_path / "report"), str(tmp_path / "ckpt")
    write_arrivals(spark, source, 2)
    daily_report.start_daily_report_stream(spark, source, report, ckpt).awaitTermination()
    files = write_arrivals(spark, source, 3)
    daily_report.start_daily_report_stream(spark, source, report, ckpt).awaitTermination()
    got = daily_report.read_report(spark, report).toPandas()
    want = web.daily_session_report(all_rows(spark, files)).toPandas()
    ok, msg = frames_match(got, want)
    assert ok, msg


def test_stream_load_drops_copies_across_batches_and_quarantines(spark, tmp_path):
    source = str(tmp_path / "in")
    target, quarantine, ckpt = (str(tmp_path / x) for x in ("clean", "quarantine", "ckpt"))
    write_arrivals(spark, source, 2)
    for q in events_load.start_events_load(spark, source, target, quarantine, ckpt):
        q.awaitTermination()
    files = write_arrivals(spark, source, 3)
    for q in events_load.start_events_load(spark, source, target, quarantine, ckpt):
        q.awaitTermination()
    got = events_load.read_loaded(spark, target).toPandas()
    want = web.website_events_extracted(all_rows(spark, files)).dropDuplicates(["event_id"]).toPandas()
    ok, msg = frames_match(got, want)
    assert ok, msg
    bad = events_load.read_loaded(spark, quarantine).collect()
    assert [(r["event_id"], r["reason"]) for r in bad] == [(8, "invalid_json")]


def test_incremental_refresh_from_a_folder_skips_consumed_files(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_arrivals(spark, folder, 2)
    first = incremental.refresh_daily_report_from_folder(spark, state, folder).toPandas()
    files = write_arrivals(spark, folder, 3)
    got = incremental.refresh_daily_report_from_folder(spark, state, folder).toPandas()
    want = web.daily_session_report(all_rows(spark, files)).toPandas()
    assert frames_match(got, want)[0]
    assert len(first) >= 1


def batch_of(spark, files):
    return all_rows(spark, files).select("*", F.col("_metadata.file_path").alias(incremental.SOURCE_FILE))


def assert_report(spark, got, files):
    ok, msg = frames_match(got.toPandas(), web.daily_session_report(all_rows(spark, files)).toPandas())
    assert ok, msg


def test_replayed_micro_batch_is_skipped(spark, tmp_path):
    state = str(tmp_path / "state")
    files = write_arrivals(spark, str(tmp_path / "in"), 3)
    for f in files:
        incremental.merge_batch(spark, state, batch_of(spark, [f]))
    incremental.merge_batch(spark, state, batch_of(spark, [files[1]]))
    assert_report(spark, incremental.current_report(spark, state), files)


def test_new_checkpoint_with_other_batches_loses_nothing(spark, tmp_path):
    source, report = str(tmp_path / "in"), str(tmp_path / "report")
    write_arrivals(spark, source, 2)
    daily_report.start_daily_report_stream(spark, source, report, str(tmp_path / "first")).awaitTermination()
    files = write_arrivals(spark, source, 3)
    daily_report.start_daily_report_stream(spark, source, report, str(tmp_path / "second"),
                                           max_files_per_trigger=2).awaitTermination()
    assert_report(spark, daily_report.read_report(spark, report), files)


def test_first_batch_without_recipe_events(spark, tmp_path):
    """Made-up events: only a search arrives before the first commit."""
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    row = (9, "z", None, dt.datetime(2024, 3, 1, 8), '{"event": "search"}')
    spark.createDataFrame([row], schema_of("website_activity")).coalesce(1).write.parquet(f"{folder}/arrival-0-search")
    first = sorted(spark.read.parquet(f"{folder}/arrival-0-search").inputFiles())
    incremental.refresh_daily_report(spark, state, first)
    files = first + write_arrivals(spark, folder, 3)
    assert_report(spark, incremental.refresh_daily_report(spark, state, files), files)


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    """The log file is deliberately corrupt."""
    state, files = tmp_path / "state", write_arrivals(spark, str(tmp_path / "in"), 1)
    (state / "log").mkdir(parents=True)
    (state / "log" / "part-0.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.refresh_daily_report(spark, str(state), files)


def test_only_the_newest_version_reaches_the_driver(spark, tmp_path):
    state = str(tmp_path / "state")
    for n in range(5):
        versions.commit(spark, state, n, {"report": [f"r{n}"], versions.INPUT: [f"f{n}"]})
    assert versions.newest(spark, state) == (4, {"report": ["r4"]})
    assert versions.not_committed(spark, state, ["f9", "f0", "f7", "f4"]) == ["f9", "f7"]


def test_each_arriving_row_is_read_once(spark, tmp_path):
    state, files = str(tmp_path / "state"), write_arrivals(spark, str(tmp_path / "in"), 3)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = all_rows(spark, files)
    incremental.merge_rows(spark, state, rows.mapInArrow(counted, rows.schema), files)
    assert read.value == sum(map(len, ARRIVALS))
    assert_report(spark, incremental.current_report(spark, state), files)


def test_seen_event_ids_stay_off_the_heap(spark, tmp_path):
    source, ckpt = str(tmp_path / "in"), tmp_path / "ckpt"
    write_arrivals(spark, source, 3)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    clean, bad = events_load.start_events_load(spark, source, str(tmp_path / "clean"), str(tmp_path / "bad"), str(ckpt))
    for q in (clean, bad):
        q.awaitTermination()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    assert "RocksDBStateStoreProvider" in (ckpt / "clean" / "offsets" / "0").read_text()
    # Only the one bad event is remembered for the quarantine.
    assert bad.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
