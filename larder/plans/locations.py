"""Gazetteer clean-up, placing customers and suppliers, nearest suppliers and
distance reports.

Every address and supplier is placed by joining its trimmed, upper-cased city
and state to the deduplicated gazetteer. The gazetteer is fixed in size (tens
of thousands of rows), so Spark's size-checked broadcast keeps the growing side
from shuffling. Nearest suppliers are computed once per gazetteer city, not per
customer, and without forming all city-supplier pairs (see
``larder.operators.geo.nearest_neighbor``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import rounded_miles
from larder.functions.text import lower_key, norm_key
from larder.operators.cleaning import filter_by_region_rules, town_match
from larder.operators.dedupe import dedupe_by_key
from larder.operators.enrich import assign_by_place, attach_count
from larder.operators.geo import (
    anchor_location,
    anchor_locations,
    distance_matrix,
    distance_to_anchors,
    distinct_points,
    gazetteer,
    geocode,
    has_coordinates,
    nearest_neighbor,
    nearest_several,
    normalized_gazetteer,
)
from larder.operators.spelling import closest_names

KEYS = ["city_name", "state_abbr"]

# The two fixed anchor cities of the affected-customers report, as spelled in
# the gazetteer: (city_name, state_abbr).
CHICAGO = ("CHICAGO", "IL")
GARY = ("GARY", "IN")
# Output column of each anchor city's distance.
ANCHORS = {"chicago_distance_miles": CHICAGO, "gary_distance_miles": GARY}

# Regional town rules of the affected-customers report: state code -> town
# names searched for in the city name, in the order they are tried.
TOWN_RULES = {
    "KY": ("concord", "georgetown", "ashland"),
    "CA": ("oakland", "pleasant hill"),
    "TX": ("arlington", "brownsville"),
}

# ---------------------------------------------------------------- gazetteer


def normalized_cities(cities: DataFrame) -> DataFrame:
    """Every gazetteer row with names and codes trimmed and upper-cased."""
    return normalized_gazetteer(cities)


def dedupe_cities(cities: DataFrame) -> DataFrame:
    """One gazetteer row per normalised (city_name, state_abbr)."""
    return gazetteer(cities).select(*KEYS, "city_id", "state_name", "geo_location")


def duplicate_city_groups(cities: DataFrame) -> DataFrame:
    """Normalised keys held by two or more gazetteer rows, with their ids and
    the number of distinct locations among them."""
    g = normalized_gazetteer(cities).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("city_id")).alias("city_ids"),
        F.count_distinct("geo_location").alias("locations"),
    )
    return g.where(F.col("rows") >= 2)


# ---------------------------------------------------------------- addresses


def normalized_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses with city and state trimmed and upper-cased."""
    return addresses.select("address_id", "customer_id",
                            norm_key("customer_city").alias("customer_city"),
                            norm_key("customer_state").alias("customer_state"))


def customer_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Addresses joined to their customers; orphan addresses drop out."""
    return addresses.join(customers, "customer_id")


def customer_locations(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Customer addresses placed through the gazetteer, with the location."""
    located = geocode(customer_addresses(customers, addresses), "customer_city", "customer_state",
                    gazetteer(cities))
    return located.select("address_id", "customer_id", "first_name", "last_name", "email",
                          *KEYS, "geo_location")


def eligible_customer_count(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """How many (customer, address) pairs the reports can place."""
    located = geocode(customer_addresses(customers, addresses).select("customer_id", "customer_city",
                                                                    "customer_state"),
                    "customer_city", "customer_state", gazetteer(cities))
    return located.agg(F.count(F.lit(1)).alias("eligible_customers"))


def unlocated_customers(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers none of whose addresses can be placed, with the reason:
    ``no_address``, ``missing_value`` (every address lacks a city or state) or
    ``unknown_place``."""
    known = gazetteer(cities).select(*KEYS, F.lit(True).alias("_known"))
    flagged = addresses.select(
        "customer_id", "customer_city", "customer_state",
        norm_key("customer_city").alias("city_name"), norm_key("customer_state").alias("state_abbr"),
    ).join(known, KEYS, "left")
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if(F.col("_known").isNotNull()).alias("_placed"),
        F.count_if(F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull()).alias("_complete"),
    )
    out = customers.select("customer_id").join(per_customer, "customer_id", "left")
    out = out.where(F.coalesce(F.col("_placed"), F.lit(0)) == 0)
    n = F.coalesce(F.col("addresses"), F.lit(0))
    reason = (F.when(n == 0, F.lit("no_address"))
              .when(F.col("_complete") == 0, F.lit("missing_value"))
              .otherwise(F.lit("unknown_place")))
    return out.select("customer_id", n.cast("long").alias("addresses"), reason.alias("reason"))


# ---------------------------------------------------------------- suppliers


def supplier_locations(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Every supplier with the normalised key and location of its city (null
    when it cannot be placed)."""
    placed = geocode(suppliers, "supplier_city", "supplier_state", gazetteer(cities), "left")
    return placed.select("supplier_id", "supplier_name", *KEYS, "geo_location")


def search_partitions(cities: DataFrame) -> int:
    """Tasks for the nearest-supplier search: as many as shuffles have."""
    return int(cities.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lowest_supplier(suppliers: DataFrame) -> Column:
    """Scalar struct (supplier_id, supplier_name) of the lowest supplier id;
    null when there are no suppliers."""
    return suppliers.select(
        F.min_by(F.struct("supplier_id", "supplier_name"), F.col("supplier_id"))).scalar()


def nearest_supplier_per_city(cities: DataFrame, suppliers: DataFrame,
                              rank_scale: int | None = 1) -> DataFrame:
    """For each gazetteer city, the nearest supplier and the rounded miles.

    Suppliers are ranked on miles rounded to ``rank_scale`` decimals (None:
    exact distance), ties to the lowest supplier id. Unplaced suppliers have no
    distance and lose. A city without coordinates, or with no placed supplier
    anywhere, gets the lowest supplier id and a null distance. No rows when
    there are no suppliers.
    """
    places = gazetteer(cities)
    placed = geocode(suppliers.select("supplier_id", "supplier_name", "supplier_city", "supplier_state"),
                   "supplier_city", "supplier_state", places)
    points = distinct_points(placed, "geo_location", "supplier_id", ["supplier_name"])
    origins = places.where(has_coordinates(F.col("geo_location"))).select(*KEYS, "geo_location")
    best = nearest_neighbor(origins, KEYS, "geo_location", points, "supplier_id", "geo_location",
                            ["supplier_name"], rank_scale, search_partitions(cities))
    fallback = _lowest_supplier(suppliers)
    joined = places.select(*KEYS).join(best, KEYS, "left")
    found = F.col("supplier_id").isNotNull()
    out = joined.select(
        *KEYS,
        F.when(found, F.col("supplier_id")).otherwise(fallback["supplier_id"]).alias("supplier_id"),
        F.when(found, F.col("supplier_name")).otherwise(fallback["supplier_name"]).alias("supplier_name"),
        rounded_miles(F.col("miles")).alias("distance_miles"),
    )
    return out.where(F.col("supplier_id").isNotNull())


def nearest_supplier_per_city_approx(cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """For each gazetteer city with coordinates, a placed supplier at (here:
    exactly) the least great-circle distance, with its rounded miles. The grid
    search makes the exact answer as cheap as an approximate one. No rows when
    no supplier can be placed."""
    places = gazetteer(cities)
    placed = geocode(suppliers.select("supplier_id", "supplier_name", "supplier_city", "supplier_state"),
                   "supplier_city", "supplier_state", places)
    points = distinct_points(placed, "geo_location", "supplier_id")
    origins = places.where(has_coordinates(F.col("geo_location"))).select(*KEYS, "geo_location")
    best = nearest_neighbor(origins, KEYS, "geo_location", points, "supplier_id", "geo_location",
                            rank_scale=None, search_partitions=search_partitions(cities))
    return best.select(*KEYS, "supplier_id", rounded_miles(F.col("miles")).alias("distance_miles"))


def nearest_supplier_report(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                            suppliers: DataFrame, rank_scale: int | None = 1) -> DataFrame:
    """One row per placed customer address with its city's nearest supplier and
    the rounded miles, sorted by last name, first name, customer id and address
    id. The ids let a sort split the rows of a common or missing name."""
    located = customer_locations(customers, addresses, cities)
    per_city = nearest_supplier_per_city(cities, suppliers, rank_scale)
    report = assign_by_place(located, per_city, KEYS).select(
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        "supplier_id", "supplier_name",
        F.col("distance_miles").alias("distance_to_supplier_miles"),
        "address_id",
    )
    return report.orderBy(F.col("customer_last_name").asc_nulls_last(),
                          F.col("customer_first_name").asc_nulls_last(), "customer_id", "address_id").drop("address_id")


def supplier_customer_load(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                           suppliers: DataFrame) -> DataFrame:
    """Per supplier: placed customer addresses whose city it serves as nearest
    supplier, their distinct customers and the farthest rounded distance."""
    located = customer_locations(customers, addresses, cities).select("customer_id", *KEYS)
    per_city = nearest_supplier_per_city(cities, suppliers)
    served = assign_by_place(located, per_city.select(*KEYS, "supplier_id", "distance_miles"), KEYS).where(F.col("supplier_id").isNotNull())
    load = served.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_distinct("customer_id").alias("customers"),
        F.max("distance_miles").alias("max_distance_miles"),
    )
    out = suppliers.select("supplier_id", "supplier_name").join(load, "supplier_id", "left")
    return out.select("supplier_id", "supplier_name",
                      F.coalesce("addresses", F.lit(0)).alias("addresses"),
                      F.coalesce("customers", F.lit(0)).alias("customers"),
                      "max_distance_miles")


# ---------------------------------------------------------------- anchors and rules


def customer_anchor_distances(addresses: DataFrame, cities: DataFrame, anchors=ANCHORS) -> DataFrame:
    """Whole miles from every placed address to each of ``anchors``: output
    column to (city, state)."""
    located = geocode(addresses.select("address_id", "customer_id", "customer_city", "customer_state"),
                    "customer_city", "customer_state", gazetteer(cities))
    places = {name: anchor_location(cities, *place) for name, place in anchors.items()}
    return distance_to_anchors(located, "geo_location", places).select(
        "address_id", "customer_id", *anchors)


def region_rule_addresses(addresses: DataFrame, rules=TOWN_RULES) -> DataFrame:
    """Addresses whose raw state is a rule's state and whose trimmed city
    contains one of its towns, with the first matching town."""
    matched = filter_by_region_rules(addresses, "customer_state", "customer_city", rules, "matched_town")
    return matched.select("address_id", "customer_id", "customer_city", "customer_state", "matched_town")


def affected_customers_report(addresses: DataFrame, customers: DataFrame, cities: DataFrame,
                              survey: DataFrame, dedupe_places: bool = False,
                              rules=TOWN_RULES, anchors=ANCHORS) -> DataFrame:
    """Customers with addresses in the rule towns, with their active preference
    count and whole miles to each of ``anchors`` (output column to city and
    state).

    Addresses match gazetteer rows on lower-cased, trimmed city and state; with
    ``dedupe_places`` repeated gazetteer rows count once, otherwise each repeat
    repeats the address. The rule then tests the raw address state and the
    trimmed gazetteer city name. Both sides are narrowed before the join: the
    addresses to rule states, the gazetteer to names holding some rule town.
    """
    all_towns = [t for towns in rules.values() for t in towns]
    gaz = cities.withColumns({"_city": lower_key("city_name"), "_state": lower_key("state_abbr")})
    if dedupe_places:
        gaz = dedupe_by_key(gaz.select("_city", "_state", "city_id", "city_name", "geo_location"),
                              ["_city", "_state"], "city_id")
    low_name = F.lower(F.trim("city_name"))
    name_has_town = None
    for t in all_towns:
        c = low_name.contains(t)
        name_has_town = c if name_has_town is None else (name_has_town | c)
    gaz = gaz.where(name_has_town).select("_city", "_state", "city_name", "geo_location")

    addr = (addresses.where(F.col("customer_state").isin(list(rules)))
            .withColumns({"_city": lower_key("customer_city"), "_state": lower_key("customer_state")}))
    rows = (addr.join(customers, "customer_id").join(gaz, ["_city", "_state"])
            .where(town_match(F.trim("city_name"), F.col("customer_state"), rules).isNotNull()))
    rows = attach_count(rows, survey, "customer_id", F.col("is_active"), "food_pref_count")
    places = {}
    for i, (name, place) in enumerate(anchors.items()):
        rows = rows.withColumn(f"_anchor{i}", F.explode(anchor_locations(cities, *place)))
        places[name] = F.col(f"_anchor{i}.loc")
    return distance_to_anchors(rows, "geo_location", places).select(
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "customer_city", "customer_state", "food_pref_count", *anchors)


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) shared by two or more customers."""
    keyed = customers.where(F.col("email").isNotNull()).withColumn("email_key", lower_key("email"))
    g = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("customers"),
                                       F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return g.where(F.col("customers") >= 2)


# Distance, in rounded miles, beyond which a placed address counts as poorly
# served by its nearest supplier.
COVERAGE_MILES = 100.0


def supplier_coverage_gaps(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                           suppliers: DataFrame, max_miles: float = COVERAGE_MILES) -> DataFrame:
    """Per state of the placed addresses: how many there are, how many lie
    farther than ``max_miles`` from their nearest supplier (or at no known
    distance), their distinct customers, and the farthest known distance.
    Shows where supplier recruitment would shorten deliveries."""
    located = customer_locations(customers, addresses, cities).select("customer_id", *KEYS)
    per_city = nearest_supplier_per_city(cities, suppliers).select(*KEYS, "distance_miles")
    served = assign_by_place(located, per_city, KEYS)
    far = F.col("distance_miles").isNull() | (F.col("distance_miles") > max_miles)
    return served.groupBy("state_abbr").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if(far).alias("far_addresses"),
        F.count_distinct(F.when(far, F.col("customer_id"))).alias("far_customers"),
        F.max("distance_miles").alias("max_distance_miles"),
    )


# Radius, in miles, of the city-supplier distance listing.
NEARBY_MILES = 100.0


def city_supplier_distances_within(cities: DataFrame, suppliers: DataFrame,
                                   max_miles: float = NEARBY_MILES) -> DataFrame:
    """Every (gazetteer city, placed supplier) pair at most ``max_miles``
    apart by exact great-circle distance, with the miles rounded to one
    decimal: the candidate list a planner compares suppliers from. Pairs are
    found on the grid, never by forming all pairs."""
    places = gazetteer(cities)
    placed = geocode(suppliers.select("supplier_id", "supplier_city", "supplier_state"),
                     "supplier_city", "supplier_state", places).where(has_coordinates(F.col("geo_location")))
    origins = places.where(has_coordinates(F.col("geo_location"))).select(*KEYS, "geo_location")
    return distance_matrix(origins, KEYS, "geo_location", placed.select("supplier_id", "geo_location"),
                           ["supplier_id"], "geo_location", max_miles)


#: Characters in which a misspelt town may differ from the one meant.
TOWN_TYPOS = 2


def address_place_suggestions(addresses: DataFrame, cities: DataFrame, typos: int = TOWN_TYPOS) -> DataFrame:
    """Addresses with a city that the gazetteer lacks, and the town probably
    meant: the closest spelling in the same state (``spelling``), else the only
    state that has a town of this name (``state``), else none (``unknown``).
    Each distinct town is looked up once, however many addresses share it."""
    known = gazetteer(cities).select(*KEYS)
    keyed = addresses.where(F.col("customer_city").isNotNull()).select(
        "address_id", "customer_city", "customer_state", norm_key("customer_city").alias("city_name"), norm_key("customer_state").alias("state_abbr"))
    lost = keyed.join(known, KEYS, "left_anti")
    towns = lost.select(*KEYS).distinct()
    spelt = closest_names(towns, known, "state_abbr", "city_name", typos)
    placed = known.groupBy("city_name").agg(F.min("state_abbr").alias("_only"), F.max("state_abbr").alias("_last")).where("_only = _last").drop("_last")
    answers = towns.join(spelt, KEYS, "left").join(placed, "city_name", "left").select(
        F.col("city_name").alias("_city"), F.col("state_abbr").alias("_state"),
        F.coalesce("closest", F.when(F.col("_only").isNotNull(), F.col("city_name"))).alias("suggested_city"),
        F.when(F.col("closest").isNotNull(), F.col("state_abbr")).otherwise(F.col("_only")).alias("suggested_state"),
        F.when(F.col("closest").isNotNull(), "spelling").when(F.col("_only").isNotNull(), "state").otherwise("unknown").alias("reason"))
    same = (F.col("city_name") == F.col("_city")) & F.col("state_abbr").eqNullSafe(F.col("_state"))
    return lost.join(answers, same).select("address_id", "customer_city", "customer_state", "suggested_city", "suggested_state", "reason")


def supplier_outage_impact(customers: DataFrame, addresses: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """What closing each supplier would mean: the placed addresses it serves as
    the nearest supplier, those of them that no other supplier could serve, and
    for the rest the mean extra miles and the farthest distance to the next
    nearest one. Miles are rounded to one decimal; addresses are summed up by
    city first."""
    places = gazetteer(cities)
    known = has_coordinates(F.col("geo_location"))
    placed = geocode(suppliers.select("supplier_id", "supplier_city", "supplier_state"), "supplier_city", "supplier_state", places).where(known)
    towns = customer_locations(customers, addresses, cities).where(known).groupBy(*KEYS, "geo_location").agg(F.count(F.lit(1)).alias("n"))
    near = nearest_several(towns, KEYS, "geo_location", placed, "supplier_id", "geo_location", 2, search_partitions=search_partitions(cities))
    of = lambda place, column: F.max(F.when(F.col("place") == place, F.col(column)))
    served = near.groupBy(*KEYS).agg(of(1, "supplier_id").alias("supplier_id"), of(1, "miles").alias("own"), of(2, "miles").alias("backup"))
    extra = (F.col("backup") - F.col("own")).cast("decimal(18,1)") * F.col("n")
    has_backup = F.when(F.col("backup").isNotNull(), F.col("n"))
    impact = served.join(towns, KEYS).groupBy("supplier_id").agg(
        F.sum("n").alias("addresses"), F.sum(has_backup).alias("_backed"),
        (F.sum(extra).cast("double") / F.sum(has_backup)).alias("mean_extra_miles"), F.max("backup").alias("max_backup_miles"))
    count = lambda c: F.coalesce(c, F.lit(0))
    return suppliers.select("supplier_id", "supplier_name").join(impact, "supplier_id", "left").select(
        "supplier_id", "supplier_name", count(F.col("addresses")).alias("addresses"),
        (count(F.col("addresses")) - count(F.col("_backed"))).alias("without_backup"), "mean_extra_miles", "max_backup_miles")
