"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the pivots nearest to it, in order. Vectors that
see the pivots in a similar order lie close together, so the footrule distance
between two such orders (how far each pivot has moved) stands in for the angle.
The index posts each vector in the inverted file of each of its pivots. A query
reads the files of its own pivots only, adds up the footrule distance of every
vector met there, and compares the best of them exactly.

Vectors are dealt into blocks of bounded size by a hash of their id, and so are
queries. Each pair of a vector block and a query block is one group, so no task
holds more than two blocks, however many copies a vector has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, and how many of them stand in a vector's order.
PIVOTS, ORDER = 256, 32
#: Vectors and queries in a block, on average.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096
#: The share of a block, and the least number of its vectors, compared exactly.
RERANK_SHARE, RERANK_LEAST = 0.25, 1000


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles): one row an id. Rows without an id, and
    vectors that are null, zero or hold a null or non-finite component, are
    left out. Of several vectors with one id the least counts, and vectors
    whose length is not the most common one take no part."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))
                   & F.exists("vector", lambda x: x != 0)))
    size = (rows.groupBy(F.size("vector").alias("size")).count()
            .orderBy(F.desc("count"), "size").limit(1).select("size"))
    return rows.where(F.size("vector") == size.scalar()).groupBy("id").agg(F.min("vector").alias("vector"))


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Unit vectors of the pivots: the first distinct ones of a sample of
    8 x ``pivots`` rows, taken in the order of a hash of their id."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(8 * pivots).select("vector").collect()
    if not rows:
        return np.zeros((0, 0))
    unit = _unit([r.vector for r in rows])
    _, first = np.unique(unit.round(9), axis=0, return_index=True)
    return unit[np.sort(first)[:pivots]]


def _orders(unit: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Each row's nearest pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :length].astype(np.int32)


def _search_block(ids, unit, orders, q_ids, q_unit, q_orders, n_pivots, k) -> pd.DataFrame:
    """The ``k`` nearest of a block of vectors for each of a block of queries."""
    n, length = orders.shape
    by_pivot = np.argsort(orders, axis=None, kind="stable")  # the inverted files, one after another
    posted, place = np.divmod(by_pivot, length)
    ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))
    keep = min(n, max(RERANK_LEAST, math.ceil(RERANK_SHARE * n)))
    found = []
    for q_id, q, order in zip(q_ids, q_unit, q_orders):
        # A pivot that only one of the two orders has counts as moved to its end.
        distance = np.full(n, length * length, np.int32)
        for at, pivot in enumerate(order):
            file = slice(ends[pivot], ends[pivot + 1])
            distance[posted[file]] -= length - np.abs(place[file] - at).astype(np.int32)
        distance[ids == q_id] = np.iinfo(np.int32).max
        near = np.arange(n) if keep == n else np.sort(np.argsort(distance, kind="stable")[:keep])
        near = near[ids[near] != q_id]
        score = np.einsum("ij,j->i", unit[near], q)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": q_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS,
                       order: int = ORDER) -> DataFrame:
    """The ``k`` vectors of largest cosine found for every query: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``. Ties go to the smaller id, and a
    query never finds its own id. Both inputs are results of
    ``usable_vectors``. Without vectors the result is empty; with no more than
    ``RERANK_LEAST`` of them in a block it is exact."""
    centre = choose_pivots(vectors, pivots)
    n_pivots = len(centre)
    blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def represent(batches):
        for b in batches:
            if len(b):
                unit = _unit(b.vector)
                yield b.assign(vector=list(unit), pivots=list(_orders(unit, centre, order)))

    def search(v: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if v.empty or q.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        v = v.sort_values("id")
        return _search_block(v.id.to_numpy(), np.stack(v.vector), np.stack(v.pivots), q.id.to_numpy(),
                             np.stack(q.vector), np.stack(q.pivots), n_pivots, k)

    schema = "id long, vector array<double>, pivots array<int>"
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = (vectors.mapInPandas(represent, schema).withColumn("block", block(blocks, 1))
             .withColumn("query_block", every(query_blocks)))
    asked = (queries.mapInPandas(represent, schema).withColumn("query_block", block(query_blocks, 2))
             .withColumn("block", every(blocks)))
    found = (index.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
