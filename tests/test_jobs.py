"""The scheduled run writes the five reports as tables equal to the queries,
keeps the sorted reports in order, and counts unreadable payloads."""

from __future__ import annotations

from larder import jobs, queries
from tests.compare import frames_match
from larder.functions.payload import payload_status
from larder.sources.tables import Tables
from pyspark.sql import functions as F


def test_all_reports_run_writes_every_report(spark, tiny, tmp_path):
    out = str(tmp_path / "reports")
    metrics = jobs.all_reports_run(spark, tiny, out)
    assert set(jobs.REPORTS) <= set(metrics)
    for name in jobs.REPORTS:
        written = spark.read.parquet(f"{out}/{name}").toPandas()
        assert len(written) == metrics[name]
        ok, msg = frames_match(written, getattr(queries, name)(spark, tiny).toPandas())
        assert ok, (name, msg)
    activity = Tables(spark, tiny).website_activity
    bad = activity.where(payload_status(F.col("event_details")) == "invalid_json").count()
    assert metrics["invalid_payloads"] == bad


def test_written_sorted_report_keeps_its_order(spark, tiny, tmp_path):
    out = str(tmp_path / "reports")
    jobs.write_queries(spark, tiny, out, ["daily_session_report"])
    dates = [r[0] for r in spark.read.parquet(f"{out}/daily_session_report").collect()]
    assert dates == sorted(dates)


def test_report_and_quarantine_jobs_return_their_counts(spark, tiny, tmp_path):
    invalid = jobs.daily_session_report_job(spark, tiny, str(tmp_path / "daily"))
    activity = Tables(spark, tiny).website_activity
    status = payload_status(F.col("event_details"))
    assert invalid == activity.where(status == "invalid_json").count()
    quarantined = jobs.payload_quarantine_job(spark, tiny, str(tmp_path / "quarantine"))
    assert quarantined == activity.where(status.isNotNull()).count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == quarantined
