"""The daily session report maintained over the website log read as a stream.

The file stream source tracks which log files have been read, in its
checkpoint. Each micro-batch is merged into per-date state by the same code
as the incremental refresh (``larder.streaming.incremental``): the sessions
the batch touches are looked up, their start dates' folders and the dates of
new recipe events are rewritten, the report rows of those dates recomputed,
and the new version committed with the names of the batch's files. There is no watermark, so no
event is dropped for lateness, and a late event can still move a session's
start date. Files found in the commit log are skipped, so a restart, with the
old checkpoint or a new one, neither loses nor double-counts rows; each trigger
costs the dates it touches, not the whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.streaming import incremental
from larder.streaming.events_load import read_activity_stream


def start_daily_report_stream(spark: SparkSession, source: str, report_path: str, checkpoint: str,
                              max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the report (and its state) under ``report_path`` from
    the log files under ``source``; ``read_report`` returns its current
    version."""
    stream = read_activity_stream(spark, source, max_files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias(incremental.SOURCE_FILE))

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_batch(batch.sparkSession, report_path, batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The current version of the report maintained under ``report_path``."""
    report = incremental.current_report(spark, report_path)
    if report is None:
        raise ValueError(f"no report has been written under {report_path}")
    return report
