"""Urgent-order reports for automobile-segment customers.

The flow: matching orders (customer segment and order priority, both exact) ->
last order date over all of them; the three dearest orders as a key list and
total; the three dearest line items across all matching orders spread into
nine columns -> inner joins on the customer key -> the 100 most recent.

Top-three selections use ``row_number <= 3`` so Spark limits each group on both
sides of the shuffle. Money is summed as ``decimal(18,2)`` so totals do not
depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ranking import (
    last_activity,
    ordered_key_list,
    rank_to_columns,
    rank_within_split,
    top_n_per_group,
    top_n_summary,
)

SEGMENT = "AUTOMOBILE"
PRIORITY = "1-URGENT"
TOP_N = 3
REPORT_ROWS = 100


def money_sum(col: str) -> F.Column:
    """Order-independent sum of prices with two decimals, as a double; null when
    every value is null."""
    return F.sum(F.col(col).cast("decimal(18,2)")).cast("double")


def matching_orders(customer: DataFrame, orders: DataFrame, segment: str = SEGMENT,
                    priority: str = PRIORITY) -> DataFrame:
    """Orders of customers in ``segment`` with priority ``priority`` (exact,
    case-sensitive, untrimmed), with the order date as a calendar date."""
    return in_segment(orders_of_priority(orders, priority), customer, segment)


def orders_of_priority(orders: DataFrame, priority: str = PRIORITY) -> DataFrame:
    """Orders with priority ``priority`` under their customer's key."""
    return orders.where(F.col("o_orderpriority") == priority).select(
        F.col("o_custkey").alias("c_custkey"), "o_orderkey", "o_totalprice", F.to_date("o_orderdate").alias("o_orderdate"))


def in_segment(df: DataFrame, customer: DataFrame, segment: str = SEGMENT) -> DataFrame:
    """Rows of ``df`` whose ``c_custkey`` is a customer in ``segment``. Figures
    per customer are computed first and joined here at one row each, so a
    customer with many orders is combined before any shuffle."""
    return df.join(customer.where(F.col("c_mktsegment") == segment).select("c_custkey"), "c_custkey")


def _price_order() -> list[F.Column]:
    return [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]


def _line_order() -> list[F.Column]:
    return [F.col("l_extendedprice").desc_nulls_last(), F.col("l_orderkey").asc(),
            F.col("l_linenumber").asc(), F.col("l_partkey").asc(), F.col("l_quantity").asc()]


def ranked_orders(matching: DataFrame) -> DataFrame:
    """Every matching order numbered 1, 2, 3, ... by price within its customer
    (ties to the lower order key). Numbering every order, not just the top
    few, needs the whole group in order; the split ranking keeps a customer
    holding a large share of the orders from landing in one task."""
    return rank_within_split(matching, ["c_custkey"], _price_order(), "total_order_price_rank")


def last_order_dates(matching: DataFrame) -> DataFrame:
    """Latest order date and number of matching orders per customer."""
    return last_activity(matching, "c_custkey", "o_orderdate", "last_order_date", "orders")


def top_order_summary(matching: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per customer: keys of the ``n`` dearest orders, ascending numerically and
    joined by ', ', and their summed price."""
    return top_n_summary(matching, "c_custkey", "o_orderkey", money_sum("o_totalprice"), _price_order(), n,
                         "order_numbers", "total_spent")


def matching_lines(matching: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Line items of the matching orders; repeated line rows stay separate."""
    lines = lineitem.select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice")
    return matching.select("c_custkey", "o_orderkey").join(
        lines, F.col("o_orderkey") == F.col("l_orderkey")).drop("o_orderkey")


def top_line_items(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most expensive lines of each customer with their rank."""
    top = top_n_per_group(lines, ["c_custkey"], _line_order(), n, "part_spent_rank")
    return top.select("c_custkey", "part_spent_rank", "l_orderkey", "l_partkey",
                      "l_quantity", "l_extendedprice")


def top_line_columns(top_lines: DataFrame, item_key: str = "l_orderkey", n: int = TOP_N) -> DataFrame:
    """Top lines spread into ``part_N_key``, ``part_N_quantity`` and
    ``part_N_total_spent``, plus ``_lines``, how many ranks were filled."""
    measures = {"part_{n}_key": item_key, "part_{n}_quantity": "l_quantity",
                "part_{n}_total_spent": "l_extendedprice"}
    return rank_to_columns(top_lines, ["c_custkey"], "part_spent_rank", measures, n,
                           extra=[F.count(F.lit(1)).alias("_lines")])


def report_columns(n: int = TOP_N) -> list[str]:
    return ["c_custkey", "last_order_date", "order_numbers", "total_spent"] + [
        f"part_{i}_{m}" for i in range(1, n + 1) for m in ("key", "quantity", "total_spent")]


def top_orders_full(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                    item_key: str = "l_orderkey", min_lines: int = 1, segment: str = SEGMENT,
                    priority: str = PRIORITY, n: int = TOP_N) -> DataFrame:
    """The urgent-orders report for every customer in ``segment`` with an order
    of ``priority`` that has a line item, unsorted, with the ``n`` dearest
    orders and lines. ``item_key`` picks what identifies a top line;
    ``min_lines`` keeps only customers with at least that many lines."""
    chosen = orders_of_priority(orders, priority)
    lines_wide = top_line_columns(top_line_items(matching_lines(in_segment(chosen, customer, segment), lineitem), n),
                                  item_key, n)
    if min_lines > 1:
        lines_wide = lines_wide.where(F.col("_lines") >= min_lines)
    report = (last_order_dates(chosen).join(top_order_summary(chosen, n), "c_custkey")
              .join(lines_wide, "c_custkey"))
    return report.select(*report_columns(n))


def top_orders_report(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                      item_key: str = "l_orderkey", min_lines: int = 1,
                      rows: int = REPORT_ROWS, segment: str = SEGMENT, priority: str = PRIORITY,
                      n: int = TOP_N) -> DataFrame:
    """The first ``rows`` customers of the full report by last order date
    (newest first), then customer key."""
    full = top_orders_full(customer, orders, lineitem, item_key, min_lines, segment, priority, n)
    return full.orderBy(F.col("last_order_date").desc_nulls_last(), F.col("c_custkey").asc()).limit(rows)


def customer_order_key_list(orders: DataFrame) -> DataFrame:
    """Per customer: all order keys as text in ascending numeric order, the
    number of orders and their total price."""
    return orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(
        ordered_key_list("o_orderkey").alias("order_numbers"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("o_totalprice").alias("total_price"),
    )
