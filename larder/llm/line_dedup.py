"""Removing lines that many documents share.

Every line becomes a row of its key's hash, its document and its place. These
rows are range-partitioned and sorted, so that each task streams through its
part of the hashes and meets the documents of a line one after another. A line
that half the corpus holds spans many partitions; each reports how many
documents it met, and the sums decide. Only what goes is passed on, gathered
into one compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import free_name
from larder.session import shared_dir

#: Documents that share a line which goes, and characters that its key has at least.
LEAST_DOCUMENTS, LEAST_CHARS = 10, 1

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WHITE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def line_keys(text: bytes) -> list[bytes]:
    """The keys of a UTF-8 text's lines: without ASCII white space at the ends,
    A-Z in lower case."""
    return [line.strip(_WHITE) for line in text.translate(_LOWER).split(b"\n")]


def _identified(docs: DataFrame, id_col: str, text_col: str) -> dict:
    """What tells documents apart: the id, and a hash of the text for ids that
    are missing or occur again."""
    return {"doc": F.coalesce(F.col(id_col).cast("long"), F.lit(0)),
            "version": F.xxhash64(F.col(id_col).isNull(), F.col(text_col))}


def _lines(rows: DataFrame, least_chars: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, key = [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                for at, k in enumerate(line_keys(text)):
                    if len(k) >= least_chars and len(k.translate(None, _CONTINUED)) >= least_chars:
                        row.append(i)
                        place.append(at)
                        key.append(xxhash.xxh3_128_digest(k))
            row = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_pydict({"key": pa.array(key, pa.binary()), "doc": batch.column(0).take(row),
                                              "version": batch.column(1).take(row), "place": pa.array(place, pa.int32())})

    return rows.mapInArrow(cut, "key binary, doc long, version long, place int")


def _shared(batches: Iterator[pd.DataFrame], least: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Lines that go, from rows sorted by key, document and place.

    Runs of equal keys inside a batch are decided at once. One that crosses
    batches is held until ``least`` documents of it are seen, and from then on
    passed through. The first and the last run of a partition may go on in
    others: what is undecided of them is returned with its ``key``, and a row
    without a document tells how many they met here. ``leads`` marks the first
    line of a run."""
    piece = TaskContext.get().partitionId()
    held: list[pd.DataFrame] = []
    run, last, seen, opening = None, None, 0, True

    def rows(part: pd.DataFrame, undecided: bool) -> pd.DataFrame:
        return part.assign(key=part.key if undecided else None, piece=piece, documents=None)

    def ended(closing: bool) -> Iterator[pd.DataFrame]:
        if run is not None and (opening or closing):
            yield from (rows(part, True) for part in held)
            yield pd.DataFrame({"key": [run], "doc": None, "version": None, "place": None, "leads": False, "piece": piece, "documents": seen})

    for batch in batches:
        if batch.empty:
            continue
        batch = batch.assign(leads=False)
        key, doc, version = (batch[c].to_numpy() for c in ("key", "doc", "version"))
        new_run = np.r_[True, key[1:] != key[:-1]]
        new_doc = new_run | np.r_[True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])]
        starts = np.flatnonzero(new_run)
        stops = np.r_[starts[1:], len(batch)]
        documents = np.add.reduceat(new_doc.astype(np.int64), starts)
        goes = np.repeat(documents >= least, stops - starts)
        goes[:stops[0]] = goes[starts[-1]:] = False
        if keep_first:
            goes[starts] = False
        yield rows(batch[goes], False)
        for i in sorted({0, len(starts) - 1}):
            a, b, met = int(starts[i]), int(stops[i]), int(documents[i])
            part = batch.iloc[a:b]
            if key[a] == run:
                met -= (doc[a], version[a]) == last
            else:
                yield from ended(False)
                run, seen, held, opening = key[a], 0, [], run is None
                part = part.assign(leads=[True] + [False] * (b - a - 1))
            seen, last = seen + met, (doc[b - 1], version[b - 1])
            held.append(part)
            if seen >= least:
                for each in held:
                    # Whether a first line is the first of all shows only when the partitions are put together.
                    first = each.leads & keep_first
                    yield rows(each[~first], False)
                    yield rows(each[first], True)
                held = []
    yield from ended(True)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_DOCUMENTS,
                 least_chars: int = LEAST_CHARS, keep_first: bool = False) -> DataFrame:
    """Which lines each document keeps when those that at least ``least``
    documents share go: ``doc``, ``version`` (the document) and ``keep``, a
    compressed bitmap with a bit for each line (see ``kept``). Documents that
    keep all lines have no row.

    A line's repeats inside one document count once. Lines whose key has fewer
    than ``least_chars`` characters always stay. With ``keep_first`` the first
    occurrence in order of document and place stays too. Rows equal in id and
    text are one document. Null and empty texts are one empty line."""
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    lines = _lines(docs.select(*[c.alias(n) for n, c in _identified(docs, id_col, text_col).items()], text.alias("text")), least_chars)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A document's copies of a line stay together, so that they count once.
    ranged = lines.repartitionByRange(tasks, "key", "doc", "version").sortWithinPartitions("key", "doc", "version", "place")
    found = ranged.mapInPandas(lambda batches: _shared(batches, least, keep_first),
                               "key binary, doc long, version long, place int, leads boolean, piece int, documents long").checkpoint()
    sums = (found.where("documents is not null").groupBy("key")
            .agg(F.sum("documents").alias("total"), F.min("piece").alias("start")))
    decided = found.where("doc is not null and key is null").select("doc", "version", "place")
    # Without a sum, a line's run lies inside one partition, which found it shared.
    border = found.where("doc is not null and key is not null").join(sums, "key", "left")
    stays = F.lit(keep_first) & F.col("leads") & (F.col("piece") == F.coalesce("start", "piece"))
    goes = border.where((F.coalesce("total", F.lit(least)) >= least) & ~stays).select("doc", "version", "place")
    places = decided.union(goes).groupBy("doc", "version").agg(F.collect_set("place").alias("places"))
    return places.select("doc", "version", F.pandas_udf(_bitmaps, "binary")("places").alias("keep"))


def bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bitmap in which only the bits ``dropped`` are 0."""
    bits = np.ones((int(dropped.max()) // 8 + 1) * 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes())


def kept(n_lines: int, keep: bytes | None) -> np.ndarray:
    """For each of ``n_lines`` lines whether it stays. Lines beyond the end of
    the bitmap do, and all if there is none."""
    out = np.ones(n_lines, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:n_lines]
        out[:len(bits)] = bits
    return out


def _bitmaps(places: pd.Series) -> pd.Series:
    return places.map(bitmap)


def _remaining(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
    found = []
    for text, keep in zip(texts, keeps):
        if keep is None:
            found.append((text.count("\n") + 1, 0, text))
            continue
        lines = text.split("\n")
        stays = kept(len(lines), keep)
        found.append((len(lines), int((~stays).sum()), "\n".join(compress(lines, stays.tolist()))))
    return pd.DataFrame(found, columns=["n_lines", "n_dropped", "text"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with ``text_col`` reduced to the lines that stay, joined by line
    breaks, and the columns ``n_lines`` (before) and ``n_dropped``, which
    replace any of these names. ``rules`` are those of ``keep_bitmaps``. A null
    text becomes an empty one; without documents the result is empty."""
    key = {free_name(docs, f"_{n}"): c for n, c in _identified(docs, id_col, text_col).items()}
    keep, left = free_name(docs, "_keep"), free_name(docs, "_left")
    bitmaps = keep_bitmaps(docs, id_col, text_col, **rules).toDF(*key, keep)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    remaining = F.pandas_udf(_remaining, "n_lines long, n_dropped long, text string")
    out = docs.withColumns(key).join(bitmaps, list(key), "left").withColumn(left, remaining(text, F.col(keep)))
    new = {"n_lines": F.col(f"{left}.n_lines"), "n_dropped": F.col(f"{left}.n_dropped"), text_col: F.col(f"{left}.text")}
    return out.withColumns(new).select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
