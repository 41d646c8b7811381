"""Benchmark decontamination with a positional inverted index.

``build_index`` stores the word postings of the training texts. The index is
dealt by document: each row is one segment, the postings of a run of whole
documents, so no word's list outgrows a segment, however common the word is.

``find_phrases`` looks benchmark phrases up in it. In each segment a phrase
starts from the postings of its rarest word, shifted by the word's place in the
phrase, and is intersected with the shifted postings of the others, rarest
first. A place survives as an exact match if every word stands where the phrase
has it, and as a proximity match if every word stands within ``slop`` places of
that.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import words
from larder.session import fresh_dir

#: Words of a phrase.
PHRASE_WORDS = 10
#: Words after which a segment ends, with the document that reaches them.
SEGMENT_WORDS = 1_000_000
#: Segments in one file of the index. Spark writes and reads thousands of rows at
#: once if a file has them, and a segment takes several megabytes.
FILE_SEGMENTS = 2
#: Benchmark words looked up in one pass over the index.
BLOCK_WORDS = 1_000_000
#: Free places between the documents of a segment; no match reaches across.
GAP = 64

_SEGMENT = ("segment string, doc_ids array<long>, n_words array<int>, terms array<binary>, "
            "ends array<int>, positions array<int>")
_FOUND = ("segment string, row int, doc_id long, n_words long, spans array<struct<start:int,stop:int>>, "
          "items array<string>, near_items array<string>")


def _segment(name: str, doc_ids: list, lengths: list[int], codes: list[np.ndarray], terms: list[bytes]) -> dict:
    starts = np.cumsum([0, *(n + GAP for n in lengths[:-1])])
    code = np.concatenate(codes)
    place = np.concatenate([s + np.arange(n) for s, n in zip(starts, lengths)])
    by_term = np.argsort(code, kind="stable")
    return {"segment": name, "doc_ids": doc_ids, "n_words": lengths, "terms": terms,
            "ends": np.cumsum(np.bincount(code, minlength=len(terms))).astype(np.int32),
            "positions": place[by_term].astype(np.int32)}


def build_index(docs: DataFrame, id_col: str, text_col: str, path: str | None = None) -> DataFrame:
    """Write the index of ``docs`` as Parquet to the new folder ``path``
    (default: one under the cluster's shared folder) and return it. Null and
    empty texts stay in it as documents without words."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), count()
        schema = pa.schema([("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_words", pa.list_(pa.int32())), ("terms", pa.list_(pa.binary())),
                            ("ends", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32()))])

        def row():
            s = _segment(f"{part}-{next(number)}", ids, lengths, codes, list(code_of))
            return pa.RecordBatch.from_pylist([s], schema)

        def clear():
            new = defaultdict(count().__next__)
            return [], [], [], new

        ids, lengths, codes, code_of = clear()
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = words(text.as_py())
                ids.append(doc_id.as_py())
                lengths.append(len(found))
                codes.append(np.fromiter(map(code_of.__getitem__, found), np.int32, len(found)))
                size += len(found) + GAP
                if size >= SEGMENT_WORDS:
                    yield row()
                    ids, lengths, codes, code_of = clear()
                    size = 0
        if ids:
            yield row()

    path = path or fresh_dir(docs.sparkSession, "postings")
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    texts.mapInArrow(segments, _SEGMENT).write.option("compression", "zstd").option(
        "maxRecordsPerFile", FILE_SEGMENTS).parquet(path)
    return docs.sparkSession.read.schema(_SEGMENT).parquet(path)


class Phrases:
    """Phrases of benchmark items: every run of ``size`` words of an item, or
    all of its words if it has fewer."""

    def __init__(self, size: int) -> None:
        self.size, self.items, self.terms = size, [], {}
        self._words, self._item = {}, []

    def add(self, item: str, found: list[bytes]) -> None:
        codes = [self.terms.setdefault(w, len(self.terms)) for w in found]
        for i in range(max(1, len(codes) - self.size + 1) if codes else 0):
            phrase = tuple(codes[i:i + self.size])
            self._words.setdefault(phrase, set()).add(len(self.items))
        self.items.append(item)

    def arrays(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word codes by phrase, padded with -1, and the items that hold it."""
        table = np.full((len(self._words), self.size), -1, np.int64)
        for row, phrase in zip(table, self._words):
            row[:len(phrase)] = phrase
        return table, [np.array(sorted(x)) for x in self._words.values()]


def _blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size; one at a time is in memory."""
    block, held = Phrases(size), 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string").cast("binary"))
    for item, text in rows.toLocalIterator():
        if item is None or text is None:
            continue
        found = words(bytes(text))
        block.add(item, found)
        held += len(found)
        if held >= BLOCK_WORDS:
            yield block
            block, held = Phrases(size), 0
    yield block


def _intersect(positions, ends, table, slop) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, start and whether exact of every match in a segment.
    ``table`` has the segment's term for each word of a phrase, -1 for none."""
    begins = np.concatenate([[0], ends[:-1]])
    held = table >= 0
    sizes = np.where(held, (ends - begins)[table], np.iinfo(np.int64).max)
    order = np.argsort(sizes, axis=1, kind="stable")
    span = int(positions.max(initial=0)) + 2 * GAP
    keys = np.repeat(np.arange(len(ends)), ends - begins) * span + positions  # ascending
    # Every posting of the rarest word, shifted to where the phrase would start.
    first = table[np.arange(len(table)), order[:, 0]]
    n = (ends - begins)[first]
    phrase = np.repeat(np.arange(len(table)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begins[first][phrase]
    start = positions[at].astype(np.int64) - order[phrase, 0]
    if slop:
        shifts = np.arange(-slop, slop + 1)
        phrase, start = np.repeat(phrase, len(shifts)), (start[:, None] + shifts).ravel()
        phrase, start = np.unique(np.stack([phrase, start]), axis=1)
    exact = np.ones(len(start), bool)
    for k in range(table.shape[1]):
        word = order[phrase, k]
        used = held[phrase, word]
        want = start + word
        key = table[phrase, word] * span + want
        after = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        before = np.maximum(after - 1, 0)
        off = np.minimum(np.abs(keys[after] - key), np.abs(keys[before] - key))
        alive = ~used | (off <= slop)
        exact = (exact & (~used | (off == 0)))[alive]
        phrase, start = phrase[alive], start[alive]
    return phrase, start, exact


def _match(segment: dict, terms: dict[bytes, int], table, holders, items, slop: int, all_docs: bool) -> list[dict]:
    """One row for each document with a match; with ``all_docs``, for every one."""
    lengths = np.array(segment["n_words"], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths - GAP
    hits, near = defaultdict(set), defaultdict(set)
    spans = defaultdict(list)
    ends, positions = (np.asarray(segment[c], np.int64) for c in ("ends", "positions"))
    code = np.full(len(terms) + 1, -2, np.int64)  # -2: a word that the segment lacks
    code[-1] = -1
    for i, t in enumerate(segment["terms"]):
        if (j := terms.get(t)) is not None:
            code[j] = i
    local = code[table]
    whole = np.flatnonzero((local != -2).all(axis=1))
    if len(whole) and len(positions):
        phrase, start, exact = _intersect(positions, ends, local[whole], slop)
        phrase = whole[phrase]
        size = (table >= 0).sum(axis=1)[phrase]
        doc = np.searchsorted(starts, np.maximum(start, 0) + slop, "right") - 1
        for p, s, n, d, e in sorted(zip(phrase.tolist(), start.tolist(), size.tolist(), doc.tolist(), exact.tolist()),
                                    key=lambda m: m[1]):
            (hits if e else near)[d].update(holders[p].tolist())
            if e:
                s -= int(starts[d])
                if spans[d] and s <= spans[d][-1]["stop"]:
                    spans[d][-1]["stop"] = max(spans[d][-1]["stop"], s + n)
                else:
                    spans[d].append({"start": s, "stop": s + n})
    return [{"segment": segment["segment"], "row": d, "doc_id": segment["doc_ids"][d], "n_words": int(lengths[d]),
             "spans": spans.get(d, []), "items": [items[i] for i in sorted(hits.get(d, ()))],
             "near_items": [items[i] for i in sorted(near.get(d, set()) | hits.get(d, set()))]}
            for d in (range(len(lengths)) if all_docs else sorted(hits.keys() | near.keys()))]


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
    step = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["stop"]))).alias("n"),
                                 F.greatest(a["stop"], s["stop"]).alias("stop"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda a: a["n"]).cast("long")


def find_phrases(index: DataFrame, items: DataFrame, id_col: str, text_col: str, size: int = PHRASE_WORDS,
                 slop: int = 1) -> DataFrame:
    """One row for each document of the index: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside an exact match), ``spans`` (the matched stretches of
    words), ``items`` and ``near_items`` (sorted ids, as text, of the items with
    exact matches, and with exact or proximity matches). Items without an id, a
    text or words match nothing; items sharing an id count as one."""
    if size + slop > GAP:
        raise ValueError(f"phrase and slop may have {GAP} words together")

    def looked_up(block: Phrases, all_docs: bool) -> DataFrame:
        table, holders = block.arrays()
        terms, names = block.terms, block.items

        def match(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i] for c in batch.schema.names}
                    segment = {"segment": row["segment"].as_py(), "doc_ids": row["doc_ids"].as_py(),
                               "terms": row["terms"].as_py(),
                               **{c: row[c].values.to_numpy() for c in ("n_words", "ends", "positions")}}
                    if found := _match(segment, terms, table, holders, names, slop, all_docs):
                        yield pa.RecordBatch.from_pylist(found, schema)

        return index.mapInArrow(match, _FOUND)

    text = pa.string()
    schema = pa.schema([("segment", text), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                        ("items", pa.list_(text)), ("near_items", pa.list_(text))])
    found = None
    for block in _blocks(items, id_col, text_col, size):
        part = looked_up(block, all_docs=found is None)
        found = part if found is None else found.unionByName(part)
    gathered = lambda c: F.flatten(F.collect_list(c)).alias(c)
    by_doc = found.groupBy("segment", "row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                                                gathered("spans"), gathered("items"), gathered("near_items"))
    return by_doc.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans",
                         *[F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """Index ``docs`` and look every phrase of ``benchmark`` up in them."""
    return find_phrases(build_index(docs, id_col, text_col), benchmark, item_id_col, item_text_col, size)
