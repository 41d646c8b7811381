"""Ranking, top-n per group and spreading ranked rows into columns.

``row_number`` followed by a filter on the rank lets Catalyst insert a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at
most n rows per group; a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import shared_dir


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... within each group of ``keys``; no gaps, no
    shared numbers."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group with their rank; ties never add rows."""
    return rank_within(df, keys, order_by, rank_col).where(F.col(rank_col) <= n)


def rank_to_columns(df: DataFrame, keys: Sequence[str], rank_col: str,
                    measures: Mapping[str, str], n: int, extra: Sequence[Column] = ()) -> DataFrame:
    """Spread ranked rows into ``n`` groups of columns, one row per group.

    ``measures`` maps an output name pattern containing ``{n}`` to a source
    column, e.g. ``{"part_{n}_key": "l_orderkey"}``. Missing ranks give nulls.
    Written as one conditional aggregation instead of self-joins; ``extra``
    aggregates ride along in the same pass.
    """
    aggs = []
    for i in range(1, n + 1):
        for pattern, source in measures.items():
            aggs.append(F.max(F.when(F.col(rank_col) == i, F.col(source))).alias(pattern.format(n=i)))
    return df.groupBy(*keys).agg(*aggs, *extra)


def ranked_pivot(df: DataFrame, key: str, value: str, order_by: Sequence[Column],
                 n: int, names: Sequence[str]) -> DataFrame:
    """Each key's first ``n`` values in the given order, spread over the columns
    ``names``, padded with null. Repeated values fill several columns."""
    if len(names) != n:
        raise ValueError("need one output name per slot")
    ranked = top_n_per_group(df, [key], order_by, n, "_slot")
    return ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_slot") == i + 1, F.col(value))).alias(name)
          for i, name in enumerate(names)]
    )


def ordered_key_list(key: str, sep: str = ", ") -> Column:
    """Aggregate joining integer keys as text in ascending numeric order."""
    return F.expr(f"listagg(cast({key} as string), '{sep}') within group (order by {key})")


def last_activity(df: DataFrame, key: str, date_col: str, name: str = "last_date",
                  count_name: str | None = None) -> DataFrame:
    """Latest ``date_col`` per ``key`` over all its rows (and, with
    ``count_name``, how many rows it has)."""
    aggs = [F.max(date_col).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def top_n_summary(df: DataFrame, key: str, id_col: str, measure: Column, order_by: Sequence[Column],
                  n: int, ids_name: str = "ids", total_name: str = "total", sep: str = ", ") -> DataFrame:
    """Per ``key``: the ids of its top ``n`` rows (by ``order_by``) as one
    string in ascending numeric id order, and ``measure`` summed over them.
    The rank filter runs before the shuffle, so the collected list never holds
    more than ``n`` ids."""
    top = top_n_per_group(df, [key], order_by, n, "_rank")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list(id_col)), lambda k: k.cast("string")), sep)
    return top.groupBy(key).agg(ids.alias(ids_name), measure.alias(total_name))


def rank_within_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                      rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``rank_within`` for groups too large for one task.

    The rows are range-partitioned on (keys, order) and checkpointed to the
    cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a
    group holding a large share of the table spans many partitions in order,
    and the partition of each row is fixed. Each (partition, key) piece is
    numbered locally, and each piece's numbers are offset by the row counts of
    the earlier pieces of the same key. No task ever holds more than one
    partition's rows. ``order_by`` must be a total order (end it with a unique
    column) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k).asc() for k in keys], *order_by).checkpoint()
    pieces = ranged.withColumn("_piece", F.spark_partition_id())
    local = rank_within(pieces, ["_piece", *keys], order_by, "_local")
    counts = pieces.groupBy("_piece", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # Null keys form a group too.
    same = reduce(and_, [local[k].eqNullSafe(offsets[k]) for k in keys], local["_piece"] == offsets["_piece"])
    out = local.join(offsets, same).select(*[local[c] for c in local.columns], "_offset")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_piece", "_local", "_offset")


def next_within_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                      name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row in the same group, null after the
    last one. Groups may be too large for one task.

    Rows are range-partitioned and checkpointed as in ``rank_within_split``. A
    partition finds the next row of all but its last one of each group; that
    one gets the first of the following partition. ``order_by`` (ascending) must
    be a total order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = df.repartitionByRange(n, *keys, *order_by).checkpoint().withColumn("_piece", F.spark_partition_id())
    held = F.struct(F.col(value).alias("value"))  # tells a null value from no next row
    local = pieces.withColumn("_next", F.lead(held).over(Window.partitionBy("_piece", *keys).orderBy(*order_by)))
    first = pieces.groupBy("_piece", *keys).agg(F.min_by(held, F.struct(*order_by)).alias("_first"))
    after = first.select("_piece", *keys, F.lead("_first").over(Window.partitionBy(*keys).orderBy("_piece")).alias("_after"))
    same = reduce(and_, [local[k].eqNullSafe(after[k]) for k in keys], local["_piece"] == after["_piece"])
    found = F.coalesce(local["_next"], after["_after"])["value"]
    return local.join(after, same).select(*[local[c] for c in df.columns], found.alias(name))
