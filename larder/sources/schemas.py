"""Declared schemas of the source tables.

Every job reads its inputs through these schemas rather than trusting whatever a
file happens to contain, so a drifted file fails loudly at read time instead of
silently changing a report. Timestamps are wall-clock values without a zone
(``timestamp_ntz``).
"""

from __future__ import annotations

_DDL = {
    # Meal-kit tables.
    "us_cities": (
        "city_id bigint, city_name string, state_name string, state_abbr string, "
        "geo_location struct<lat: double, lon: double>"
    ),
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": (
        "address_id bigint, customer_id bigint, customer_city string, customer_state string"
    ),
    "supplier_info": (
        "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string"
    ),
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "recipe_tags": "tag_id bigint, tag_property string",
    "recipe": "recipe_id bigint, recipe_name string, tag_list array<string>",
    "website_activity": (
        "event_id bigint, session_id string, user_id bigint, "
        "event_timestamp timestamp_ntz, event_details string"
    ),
    # Order tables.
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

# Table name -> declared schema as a DDL string (accepted by DataFrameReader.schema).
SCHEMAS: dict[str, str] = dict(_DDL)


def schema_of(name: str) -> str:
    """Declared schema of table ``name`` as DDL."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
