"""Which tokens of two vocabularies stand for the same stretch of text.

Both encode a text, and their tokens are laid over its bytes. Tokens that
overlap belong together, and so does what they overlap in turn: a group ends
where both have a border. Groups are found by pointer jumping: every token
points to the one reaching farthest right among those that overlap it, and
pointers are doubled until each shows the last token of its group.

Pairs of overlapping tokens are counted over all documents. The texts are
handled in blocks of a few million bytes; a block names its distinct pairs once,
so what is shuffled to sum them and to hand the sums back is one row for a pair
and block, not one for each occurrence.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.byte_bpe import PATTERN
from larder.llm.common import slices, tokenizer_file
from larder.session import fresh_dir

#: The byte-level and the piece vocabulary.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text in a block.
BLOCK_BYTES = 4_000_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others as U+0100 and on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: U+2581 is a space, ``<0xHH>`` one byte."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode("utf-8")


@dataclass
class Aligned:
    """The tokens of several texts on both sides, A and B, one text after the
    other. ``a_group`` and ``b_group`` number the groups through; ``a_ends``,
    ``b_ends`` and ``group_ends`` tell where each text's tokens and groups end.
    Texts that B does not spell exactly have no tokens."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    group_ends: np.ndarray
    #: Each pair of overlapping tokens, as places in ``a`` and ``b``.
    a_link: np.ndarray
    b_link: np.ndarray


def groups(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of tokens that end at these bytes of the same text."""
    n = len(a_end)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_start, b_start = np.r_[0, a_end[:-1]], np.r_[0, b_end[:-1]]
    # The farthest overlapping token; of two that end together, A's is the last.
    far = np.searchsorted(b_start, a_end) - 1
    to = np.concatenate([np.where(b_end[far] > a_end, n + far, np.arange(n)), np.searchsorted(a_start, b_end) - 1])
    while not np.array_equal(further := to[to], to):
        to = further
    number = np.cumsum(to[:n] == np.arange(n)) - 1
    return number[to[:n]], number[to[n:]]


class Aligner:
    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        byte = byte_characters()
        vocabulary = {t: i for t, i in json.loads(byte_level)["model"]["vocab"].items() if byte.keys() >= set(t)}
        ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items()}
        # Ids of such a vocabulary are the ranks of its merges.
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(t) for t in ranks]
        self.b_length = np.array([len(t) for t in self.b_bytes], np.int64)
        # Names of tokens with what follows them in the text form of groups.
        n_a, n_b = range(len(self.a_length)), range(len(self.b_length))
        self.names = [b"%d%s" % (i, s) for s, n in ((b",", n_a), (b"|", n_a), (b",", n_b), (b";", n_b)) for i in n]

    def align(self, texts: list[str]) -> Aligned:
        a, b = [], []
        for text in texts:
            ids = self.b.encode(text) if text else []
            # A's tokens always spell the text.
            same = b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + text.encode("utf-8")
            a.append(np.array(self.a.encode_ordinary(" " + text) if same else [], np.int32))
            b.append(np.array(ids if same else [], np.int32))
        a_ends, b_ends = (np.cumsum([len(x) for x in side], dtype=np.int64) for side in (a, b))
        a, b = (np.concatenate([np.zeros(0, np.int32), *side]) for side in (a, b))
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_group, b_group = groups(a_end, b_end)
        first = np.searchsorted(b_end, np.r_[0, a_end[:-1]][:len(a)], "right")
        links = np.searchsorted(np.r_[0, b_end[:-1]][:len(b)], a_end) - first
        a_link = np.repeat(np.arange(len(a)), links)
        b_link = np.arange(len(a_link)) + np.repeat(first - (np.cumsum(links) - links), links)
        group_ends = np.r_[0, a_group + 1][a_ends]
        return Aligned(a, b, a_group, b_group, a_ends, b_ends, group_ends, a_link, b_link)

    def group_digests(self, x: Aligned) -> list[str]:
        """For each text the SHA-256 of its groups, written as A's ids, ``|``
        and B's, with ``;`` between groups; empty for texts without tokens."""
        n_a, n_b = len(self.a_length), len(self.b_length)
        last = lambda group: np.r_[group[1:] != group[:-1], np.ones(min(1, len(group)), bool)]
        names = np.empty(len(x.a) + len(x.b), np.int64)
        names[np.arange(len(x.a)) + np.searchsorted(x.b_group, x.a_group)] = x.a + n_a * last(x.a_group)
        names[np.arange(len(x.b)) + np.searchsorted(x.a_group, x.b_group, "right")] = x.b + 2 * n_a + n_b * last(x.b_group)
        ends = (x.a_ends + x.b_ends).tolist()
        written = (b"".join(map(self.names.__getitem__, names[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends))
        return [hashlib.sha256(w).hexdigest() if w else "" for w in written]


@functools.lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
          byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, the token ids ``a`` and ``b`` of
    the two vocabularies, and the group of each token, ``a_group`` and
    ``b_group``, counted from 0. Null and empty texts have no tokens, nor have
    those that the second vocabulary does not spell exactly."""
    files = tokenizer_file(byte_level, folder), tokenizer_file(pieces, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches, BLOCK_BYTES):
            x = aligner(*files).align(texts)
            before = np.r_[0, x.group_ends[:-1]]
            of = lambda group, ends: _lists((group - np.repeat(before, np.diff(ends, prepend=0))).astype(np.int32), ends)
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "a": _lists(x.a, x.a_ends), "b": _lists(x.b, x.b_ends),
                                              "a_group": of(x.a_group, x.a_ends), "b_group": of(x.b_group, x.b_ends)})

    return _texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, a array<int>, b array<int>, a_group array<int>, b_group array<int>")


_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def linked_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                  byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> DataFrame:
    """Figures of each document and its links: ``pairs`` are places in the list
    of distinct pairs of its ``block``, ``times`` how often it has each. The
    first document of a block carries that list, ``block_pairs`` (A's id in the
    upper 32 bits, B's in the lower) and ``block_times``."""
    files = tokenizer_file(byte_level, folder), tokenizer_file(pieces, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = aligner(*files), TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(slices(batches, BLOCK_BYTES)):
            x, n = own.align(texts), len(texts)
            distinct, pair, times = np.unique(x.a[x.a_link].astype(np.int64) << 32 | x.b[x.b_link], return_inverse=True, return_counts=True)
            doc = np.searchsorted(x.a_ends, x.a_link, "right")
            held, here = np.unique(doc << 32 | pair, return_counts=True)
            ends = np.searchsorted(held >> 32, np.arange(n), "right")
            size = lambda ends: np.diff(ends, prepend=0)
            whole = lambda values: pa.array([values] + [None] * (n - 1), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "n_a": size(x.a_ends), "n_b": size(x.b_ends), "n_groups": size(x.group_ends),
                "n_links": np.bincount(doc, minlength=n), "groups_sha256": own.group_digests(x),
                "block": np.full(n, part << 32 | number), "pairs": _lists((held & 0xFFFFFFFF).astype(np.int32), ends),
                "times": _lists(here.astype(np.int32), ends), "block_pairs": whole(distinct), "block_times": whole(times)})

    kind = f"{_COUNTS}, block long, pairs array<int>, times array<int>, block_pairs array<long>, block_times array<long>"
    return _texts(docs, id_col, text_col).mapInArrow(run, kind)


def _pairs(blocks: DataFrame) -> DataFrame:
    """A row for each distinct pair of each block."""
    each = F.posexplode(F.arrays_zip("block_pairs", "block_times")).alias("place", "held")
    return blocks.where("block_pairs is not null").select("block", each).select(
        "block", "place", F.col("held.block_pairs").alias("pair"), F.col("held.block_times").alias("times"))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links over all documents hold each pair: ``pair``, ``a_id``,
    ``b_id``, ``links``, and whether no other pair of that ``b_id`` has more
    (``best``). ``blocks`` is a result of ``linked_blocks``."""
    sums = _pairs(blocks).groupBy("pair").agg(F.sum("times").alias("links"))
    named = sums.select("pair", F.shiftright("pair", 32).cast("int").alias("a_id"),
                        F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b_id"), "links")
    # No more rows than A has tokens share a ``b_id``.
    return named.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b_id")))


def _weigh(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values("place")
    sizes = docs.pairs.map(len).to_numpy()
    ends = np.cumsum(sizes)
    at = np.concatenate([np.zeros(0, np.int64), *docs.pairs]).astype(np.int64)
    times = np.concatenate([np.zeros(0, np.int64), *docs.times]).astype(np.int64)
    each = lambda values: np.diff(np.r_[0, np.cumsum(values[at] * times)][np.r_[0, ends]])
    return docs[[c.split()[0] for c in _COUNTS.split(", ")]].assign(
        n_best=each(pairs.best.to_numpy().astype(np.int64)), count_sum=each(pairs.links.to_numpy()))


def alignment_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                     byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> DataFrame:
    """One row for each row of ``docs``: numbers of tokens on both sides, of
    groups and of links; ``n_best``, the links whose pair is the most frequent
    one of its B token over all documents (ties included); ``count_sum``, the
    frequencies of all its links' pairs; and a check sum of the groups. All are
    0, and the check sum is empty, for texts without tokens (see ``align``)."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "alignment")
    linked_blocks(docs, id_col, text_col, folder, byte_level, pieces).write.parquet(path)
    blocks = spark.read.parquet(path)
    known = _pairs(blocks).join(pair_counts(blocks), "pair").select("block", "place", "links", "best")
    rows = spark.read.parquet(path).drop("block_pairs", "block_times")
    return (rows.groupBy("block").cogroup(known.groupBy("block"))
            .applyInPandas(_weigh, f"{_COUNTS}, n_best long, count_sum long"))
