"""Immutable table versions with an append-only commit log.

A job that refreshes a table writes every attempt to a new folder
(``<root>/data/<name>-<random>``) and then appends rows naming those folders to
``<root>/log``. Readers take, for the highest committed version, the folders
the log names. Nothing is ever overwritten or deleted: a stopped attempt
leaves an unreferenced folder, and the rerun writes a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, kind string, path string"
# The kind of log rows that name consumed input files.
INPUT = "file"


def new_folder(root: str, name: str) -> str:
    """A fresh, unused folder path for one attempt."""
    return f"{root.rstrip('/')}/data/{name}-{uuid.uuid4().hex[:12]}"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log; None before the first commit. A log that cannot be read
    is an error, never an empty history."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The highest committed version and its paths by kind; -1 and none before
    the first commit. Only that version's rows reach the driver."""
    log = _log(spark, root)
    version = None if log is None else log.agg(F.max("version")).first()[0]
    if version is None:
        return -1, {}
    paths: dict[str, list[str]] = {}
    for r in log.where((F.col("version") == version) & (F.col("kind") != INPUT)).collect():
        paths.setdefault(r["kind"], []).append(r["path"])
    return version, paths


def not_committed(spark: SparkSession, root: str, files: Sequence[str]) -> list[str]:
    """Those of ``files`` that no committed version has consumed, in order."""
    log = _log(spark, root)
    if log is None or not files:
        return list(files)
    given = spark.createDataFrame([(i, f) for i, f in enumerate(files)], "i long, path string")
    left = given.join(log.where(F.col("kind") == INPUT), "path", "left_anti")
    return [r["path"] for r in left.orderBy("i").collect()]


def commit(spark: SparkSession, root: str, version: int, entries: Mapping[str, Sequence[str]]) -> None:
    """Append the log rows of ``version`` in one single-file write; once it
    lands the version is committed."""
    rows = [(version, kind, path) for kind, paths in entries.items() for path in paths]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/log")


def latest(spark: SparkSession, root: str, kind: str) -> str | None:
    """Folder of ``kind`` in the highest committed version, or None."""
    paths = newest(spark, root)[1].get(kind)
    return paths[0] if paths else None
