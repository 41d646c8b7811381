"""The reports worked out row by row in Python, for tests on small tables.

Each function takes a table folder and returns the report's rows as tuples, or a
list of them in order. They follow the reports' definitions, not their plans."""

from __future__ import annotations

import datetime as dt
import heapq
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.dataset as ds

from larder.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE


def rows(root: str, table: str) -> list[dict]:
    return ds.dataset(Path(root) / f"{table}.parquet").to_table().to_pylist()


def upper(s: str | None) -> str | None:
    """Trimmed and upper-cased character by character."""
    return None if s is None else "".join(c.upper() if len(c.upper()) == 1 else c for c in s.strip(" "))


def last(value) -> tuple:
    """Sorts like ``value``, with None behind everything."""
    return value is None, value


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def miles(p: dict | None, q: dict | None) -> float | None:
    if None in (p, q) or None in (*p.values(), *q.values()):
        return None
    (a, b), (c, d) = ([math.radians(x[k]) for k in ("lat", "lon")] for x in (p, q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))) / METERS_PER_MILE


def gazetteer(root: str) -> dict[tuple, dict | None]:
    """Location of each (city, state); of repeated ones the lowest id counts."""
    out = {}
    for r in sorted(rows(root, "us_cities"), key=lambda r: -r["city_id"]):
        out[upper(r["city_name"]), upper(r["state_abbr"])] = r["geo_location"]
    return out


def located(root: str) -> list[tuple[dict, dict, tuple]]:
    """Customer, address and town of each address that is in the gazetteer."""
    people, towns = {r["customer_id"]: r for r in rows(root, "customer_data")}, gazetteer(root)
    found = [(people.get(r["customer_id"]), r, (upper(r["customer_city"]), upper(r["customer_state"]))) for r in rows(root, "customer_address")]
    return [x for x in found if x[0] and x[2] in towns]


def suppliers_by_distance(root: str, town: tuple, places: int | None = 1, towns: dict | None = None) -> list[tuple[float, int, str, float]]:
    """Suppliers at a known distance from ``town``, nearest first: rounded miles
    (exact ones without ``places``), id, name and exact miles."""
    towns = towns or gazetteer(root)
    out = []
    for r in rows(root, "supplier_info"):
        far = miles(towns[town], towns.get((upper(r["supplier_city"]), upper(r["supplier_state"]))))
        if far is not None:
            out.append((far if places is None else half_up(far, places), r["supplier_id"], r["supplier_name"], far))
    return sorted(out)


def nearest_supplier_report(root: str, places: int | None = 1) -> list[tuple]:
    towns, known = gazetteer(root), {}
    lowest = min(((r["supplier_id"], r["supplier_name"]) for r in rows(root, "supplier_info")), default=(None, None))
    out = []
    for person, _, town in located(root):
        if town not in known:
            near = suppliers_by_distance(root, town, places, towns)[:1]
            known[town] = (near[0][1], near[0][2], half_up(near[0][3], 1)) if near else (*lowest, None)
        out.append((person["customer_id"], person["first_name"], person["last_name"], person["email"], *known[town]))
    return sorted(out, key=lambda r: (last(r[2]), last(r[1])))


def preference_recipe_report(root: str) -> list[tuple]:
    tags = {r["tag_id"]: r["tag_property"] and r["tag_property"].strip(" ").lower() for r in rows(root, "recipe_tags")}
    likes, carried = defaultdict(list), defaultdict(list)
    for r in rows(root, "customer_survey"):
        if r["is_active"]:
            likes[r["customer_id"]].append(tags.get(r["tag_id"]))
    for r in rows(root, "recipe"):
        for tag in r["tag_list"] or ():
            if tag is not None and r["recipe_name"] is not None:
                carried[tag.replace('"', "").strip(" ").lower()].append(r["recipe_name"])
    out = []
    for person, *_ in located(root):
        if person["customer_id"] in likes:
            first = (sorted(likes[person["customer_id"]], key=last) + [None] * 3)[:3]
            out.append((person["customer_id"], person["email"], person["first_name"], *first, min(carried.get(first[0], ()), default=None)))
    return sorted(out, key=lambda r: last(r[1]))


def top_orders(root: str, item: str = "l_orderkey", least: int = 1, most: int | None = 100) -> list[tuple]:
    """The urgent-orders report. Equal prices go to the lower order, then line,
    part and quantity."""
    chosen = {r["c_custkey"] for r in rows(root, "customer") if r["c_mktsegment"] == "AUTOMOBILE"}
    orders, lines = defaultdict(list), defaultdict(list)
    for r in rows(root, "orders"):
        if r["o_custkey"] in chosen and r["o_orderpriority"] == "1-URGENT":
            orders[r["o_custkey"]].append(r)
    buyer = {r["o_orderkey"]: c for c, rs in orders.items() for r in rs}
    for r in rows(root, "lineitem"):
        if r["l_orderkey"] in buyer:
            lines[buyer[r["l_orderkey"]]].append(r)
    dear = lambda price: (price is None, -(price or 0))
    out = []
    for customer, bought in lines.items():
        top = heapq.nsmallest(3, orders[customer], key=lambda r: (*dear(r["o_totalprice"]), r["o_orderkey"]))
        best = heapq.nsmallest(3, bought, key=lambda r: (*dear(r["l_extendedprice"]), r["l_orderkey"], r["l_linenumber"], r["l_partkey"], r["l_quantity"]))
        spent = [Decimal(repr(r["o_totalprice"])) for r in top if r["o_totalprice"] is not None]
        columns = [r[c] for r in best for c in (item, "l_quantity", "l_extendedprice")]
        latest = max((r["o_orderdate"].date() for r in orders[customer] if r["o_orderdate"]), default=None)
        if len(best) >= least:
            out.append((customer, latest, ", ".join(map(str, sorted(r["o_orderkey"] for r in top))),
                        float(sum(spent)) if spent else None, *columns, *[None] * (9 - len(columns))))
    return sorted(out, key=lambda r: (r[1] is None, -(r[1] or dt.date.min).toordinal(), r[0]))[:most]


REPORTS = {
    "nearest_supplier_report": nearest_supplier_report,
    "nearest_supplier_report_unrounded": lambda root: nearest_supplier_report(root, None),
    "preference_recipe_report": preference_recipe_report,
    "top_orders_report": top_orders,
    "top_orders_full": lambda root: top_orders(root, most=None),
    "top_orders_report_by_part_key": lambda root: top_orders(root, item="l_partkey"),
    "top_orders_report_complete_only": lambda root: top_orders(root, least=3),
}
