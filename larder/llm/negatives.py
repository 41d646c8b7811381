"""Hard negatives: for an anchor and a row like it, rows of other labels that
score nearly as high.

Scores are exact integer inner products, computed the Four-Russians way. For
each eight components of an anchor a table holds the sum of every subset of
them, 256 numbers. A candidate's components are taken apart into bit planes, and
eight bits of a plane are packed into one byte. That byte picks the right sum,
so a score is made of look-ups that are shifted by their plane and added.

Rows and anchors are dealt into blocks by a hash of their id. Each pair of
blocks is one group, so no task holds more than two blocks, whatever the labels.
An anchor is scored against rows of its own label first, to find its positives,
and then against all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import shared_dir

#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 5
#: Least score of a negative, as a percentage of its positive's.
LEAST_PERCENT = 80
#: What components are multiplied by before they are rounded down.
SCALE = 256
#: Rows and anchors in a block, on average, and anchors scored together.
ROW_BLOCK, ANCHOR_BLOCK, _TOGETHER = 8192, 2048, 32
#: Scaled components are held within this distance of zero, so that sums fit in 64 bits.
_LARGEST = 2**26

_SUBSETS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector`` with components multiplied by ``scale``
    and rounded down. Rows without an id or label, and vectors that are null or
    hold a null or non-finite component, are left out; of several rows with one
    id the least (label, vector) counts."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))))
    whole = F.transform("row.vector", lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x * scale))).cast("int"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", whole.alias("vector"))


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight components, and row. The last plane holds
    the signs (two's complement)."""
    planes = int(max(np.abs(vectors).max(initial=0), 1)).bit_length() + 1
    bits = (vectors[None] >> np.arange(planes)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").transpose(0, 2, 1).copy()


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each anchor and each eight of its components, the sums of all their
    subsets."""
    return anchors.reshape(len(anchors), -1, 8).astype(np.int64) @ _SUBSETS.T


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner products of all anchors with all rows."""
    out = np.zeros((len(tables), planes.shape[2]), np.int64)
    for plane in range(len(planes) - 1, -1, -1):
        # From the highest plane down: double what is there, then add.
        part = sum(tables[:, group].take(planes[plane, group], axis=1) for group in range(planes.shape[1]))
        out = -part if plane == len(planes) - 1 else 2 * out + part
    return out


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows. Shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _scored(rows: pd.DataFrame, anchors: pd.DataFrame, same: bool) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray]]:
    """Each anchor with the ids and scores of the rows that have its label, or
    of those that do not."""
    width = -(-max(1, rows.vector.map(len).max(), anchors.vector.map(len).max()) // 8) * 8
    ids, labels = rows.id.to_numpy(), rows.label.to_numpy()
    planes = bit_planes(_matrix(rows.vector, width))
    for label, alike in anchors.groupby("label"):
        chosen = (labels == label) == same
        if not chosen.any():
            continue
        held, id_ = planes[:, :, chosen], ids[chosen]
        for i in range(0, len(alike), _TOGETHER):
            part = alike.iloc[i:i + _TOGETHER]
            yield from zip(part.itertuples(), [id_] * len(part), scores(subset_sums(_matrix(part.vector, width)), held))


def _first(ids: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by id."""
    if len(score) > n:
        least = np.partition(score, len(score) - n)[len(score) - n]
        near = np.flatnonzero(score >= least)
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))][:n]


def _best(found: DataFrame, keys: list[str], other: str, score: str, n: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its ``positives`` highest scoring other rows
    of the same label, the ``negatives`` highest scoring rows of other labels
    that reach ``least_percent`` of the positive's score without exceeding it:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller id. Both
    inputs are results of ``whole_vectors``; a shorter vector counts as filled
    up with zeros. Positives without such rows, and anchors without positives,
    have none in the result."""
    shared_dir(vectors.sparkSession)
    blocks = max(1, math.ceil(vectors.count() / ROW_BLOCK))
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumns({"block": block(blocks, 1), "anchor_block": every(anchor_blocks)}).groupBy("block", "anchor_block")

    def in_blocks(asked: DataFrame):
        return rows.cogroup(asked.withColumns({"anchor_block": block(anchor_blocks, 2), "block": every(blocks)}).groupBy("block", "anchor_block"))

    def alike(v: pd.DataFrame, a: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((3, 0), np.int64)]
        for anchor, ids, score in _scored(v, a, True) if len(v) and len(a) else ():
            at = _first(ids, np.where(ids == anchor.id, np.iinfo(np.int64).min, score), positives + 1)
            at = at[ids[at] != anchor.id][:positives]
            out.append(np.stack([np.full(len(at), anchor.id), ids[at], score[at]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor_id", "positive_id", "positive_score"])

    def unlike(v: pd.DataFrame, a: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((5, 0), np.int64)]
        for anchor, ids, score in _scored(v, a, False) if len(v) and len(a) else ():
            for near in anchor.near:
                most = near["positive_score"]
                fits = np.flatnonzero((score <= most) & (100 * score >= least_percent * most))
                at = fits[_first(ids[fits], score[fits], negatives)]
                same = lambda value: np.full(len(at), value)
                out.append(np.stack([same(anchor.id), same(near["positive_id"]), ids[at], same(most), score[at]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = _best(in_blocks(anchors).applyInPandas(alike, "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_id", "positive_score", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    found = in_blocks(anchors.join(near, "id").checkpoint()).applyInPandas(
        unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
