"""Near-duplicates by SimHash.

Each text gets a 64-bit fingerprint: a bit is set if over half of the text's
shingle hashes have it set. Two texts are linked if their fingerprints differ in
few bits.

Close pairs are found by the pigeonhole principle. The fingerprint is split
into ``BLOCKS`` blocks; a pair that differs in at most d bits agrees on all but
d blocks at least. So for each choice of d blocks, fingerprints are brought
together by the remaining ones, and their distance is verified. Only distinct
fingerprints take part, and those that share a key can differ in d blocks only:
with 16 blocks and d = 2 that is 8 bits, so a group never exceeds 256
fingerprints, however many copies or near copies the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import shared_dir

#: Words of a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
#: Blocks of a fingerprint; 64 is a multiple of it.
BLOCKS = 16
#: Shingles counted at once.
_PIECE = 65_536

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; 0 for one without words. Words are
    separated by ASCII white space, A-Z count as lower case, and repeated
    shingles count each time."""
    found = text.translate(_LOWER).split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    length = np.fromiter(map(len, found), np.int64, len(found))
    stop = np.cumsum(length + 1) - 1
    start = stop - length
    size = min(size, len(found))
    spans = zip(start[:len(found) - size + 1].tolist(), stop[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8", len(found) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PIECE):
        bits = np.unpackbits(hashes[i:i + _PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("string").cast("binary"))


def _keys(fp: Column, distance: int) -> Column:
    """For each choice of ``distance`` blocks, its number and the fingerprint
    with those blocks blanked."""
    width = 64 // BLOCKS
    keys = []
    for i, left in enumerate(combinations(range(BLOCKS), distance)):
        mask = (1 << 64) - 1
        for b in left:
            mask ^= ((1 << width) - 1) << (b * width)
        keys.append(F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("rest")))
    return F.array(*keys)


def _forest(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what verified links connect among ``members``."""
    members = np.sort(members)
    near = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64)) <= distance
    left, links = set(range(len(members))), []
    while left:
        todo = [min(left)]
        left.discard(todo[0])
        while todo:
            at = todo.pop()
            for other in [x for x in np.flatnonzero(near[at]).tolist() if x in left]:
                left.discard(other)
                todo.append(other)
                links.append((int(members[at]), int(members[other])))
    return links


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def close_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``fp`` of ``fingerprints`` such
    that links connect exactly what pairs within ``distance`` bits connect."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {x for m in batch.members for x in _forest(np.asarray(m, np.int64), distance)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype=np.int64)

    # Each fingerprint becomes many rows, so spread them first.
    spread = fingerprints.select("fp").repartition(_partitions(fingerprints))
    keyed = spread.select("fp", F.explode(_keys(F.col("fp"), distance)).alias("key"))
    groups = (keyed.groupBy("key.choice", "key.rest").agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1).select("members"))
    return groups.mapInPandas(verify, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` it is connected to, for every node
    with a link.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows. That takes
    about as many rounds as the logarithm of the longest chain. Each round is
    checkpointed in the cluster's shared folder."""
    shared_dir(links.sparkSession)

    def pointed(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.distinct()  # a > b from here on
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()

    measure = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = edges.checkpoint()
    before = measure(edges)
    while before[0]:
        edges = pointed(edges).checkpoint()
        now = measure(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_hash``,
    ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id among the
    texts it is connected to) and ``kept``. In each component ``kept`` marks the
    row of least (id, text hash); only rows equal in both share the mark. Null
    and empty texts have fingerprint zero. Rows without an id take part;
    ``component_id`` is null if no row of the component has one."""
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    prints = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         fingerprint_column(text, size).alias("fp")).checkpoint()
    # Nulls last, so that a component with any id has one as its smallest.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("least"))
    roots = components(close_links(distinct, distance))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("first"))
    named = rooted.join(least, "root").select("fp", "first")
    return prints.join(named, "fp").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))
