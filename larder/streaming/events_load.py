"""Streaming load of the website event log into the clean events table.

Re-delivered copies share an ``event_id``; ``dropDuplicates`` keeps the ids
already seen in the checkpointed state store, so a copy arriving late, in a
later batch or after a restart, is still dropped. There is deliberately no
watermark: a copy may arrive any time after the original. The ids seen grow with
the log, so they are kept in RocksDB, on disk and in a fixed share of memory, and
not on the heap. Two queries read the
log: one appends the clean events, one the quarantined payloads. Both write
through Spark's Parquet file sink, whose own commit log makes each batch
appear exactly once, even when a batch is replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.payload import payload_status
from larder.operators.sessions import extract_events
from larder.sources.schemas import schema_of

CLEAN_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp", "event_date",
                 "event_type", "page_type", "recipe_id"]

_STATE = "spark.sql.streaming.stateStore"
STATE_STORE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Queries started inside keep ``settings``; the session gets its own back."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def read_activity_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The website log under ``source`` (Parquet files, also in subfolders, such
    as one folder per delivery) as an unbounded stream, read with its declared
    schema, oldest files first."""
    return (spark.readStream.schema(schema_of("website_activity"))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source))


def start_events_load(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start the load. ``target`` receives one row per distinct event id with
    the extracted fields; ``quarantine`` receives the distinct events whose
    payload is null or not a JSON object, with the reason. ``checkpoint`` holds
    both queries' progress and seen-id state."""
    log = read_activity_stream(spark, source, max_files_per_trigger)
    clean = extract_events(log).select(*CLEAN_COLUMNS).dropDuplicates(["event_id"])
    # Copies are equal, so only the ids of bad events need remembering here.
    bad = log.select("event_id", "session_id", "event_timestamp", "event_details",
                     payload_status(F.col("event_details")).alias("reason")).where(
        F.col("reason").isNotNull()).dropDuplicates(["event_id"])
    started = []
    for df, path, name in ((clean, target, "clean"), (bad, quarantine, "quarantine")):
        writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        with _session_settings(spark, STATE_STORE):
            started.append(writer.start())
    return started


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """A table written by the load (only files its commit log names)."""
    return spark.read.parquet(path)
