"""Named queries over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the
``<table>.parquet`` files, and returns a lazy DataFrame; nothing runs until the
caller acts on it. The functions only bind tables to the builders in
``larder.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans import customer360 as _c360
from larder.plans import locations as _loc
from larder.plans import orders as _orders
from larder.plans import preferences as _pref
from larder.plans import sites as _sites
from larder.plans import visits as _visits
from larder.plans import web as _web
from larder.operators.sessions import extract_events
from larder.sources.tables import Tables

# ---------------------------------------------------------------- orders


def urgent_auto_orders_ranked(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.ranked_orders(_orders.matching_orders(t.customer, t.orders))


def last_urgent_order_date(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.in_segment(_orders.last_order_dates(_orders.orders_of_priority(t.orders)), t.customer)


def top_order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.in_segment(_orders.top_order_summary(_orders.orders_of_priority(t.orders)), t.customer)


def top_line_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    matching = _orders.matching_orders(t.customer, t.orders)
    return _orders.top_line_items(_orders.matching_lines(matching, t.lineitem))


def top_line_items_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    matching = _orders.matching_orders(t.customer, t.orders)
    wide = _orders.top_line_columns(_orders.top_line_items(_orders.matching_lines(matching, t.lineitem)))
    return wide.drop("_lines")


def top_orders_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.top_orders_report(t.customer, t.orders, t.lineitem)


def top_orders_full(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.top_orders_full(t.customer, t.orders, t.lineitem)


def top_orders_report_by_part_key(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.top_orders_report(t.customer, t.orders, t.lineitem, item_key="l_partkey")


def top_orders_report_complete_only(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _orders.top_orders_report(t.customer, t.orders, t.lineitem, min_lines=3)


def customer_order_key_list(spark: SparkSession, root: str) -> DataFrame:
    return _orders.customer_order_key_list(Tables(spark, root).orders)


# ---------------------------------------------------------------- locations


def normalized_cities(spark: SparkSession, root: str) -> DataFrame:
    return _loc.normalized_cities(Tables(spark, root).us_cities)


def dedupe_cities(spark: SparkSession, root: str) -> DataFrame:
    return _loc.dedupe_cities(Tables(spark, root).us_cities)


def duplicate_city_groups(spark: SparkSession, root: str) -> DataFrame:
    return _loc.duplicate_city_groups(Tables(spark, root).us_cities)


def normalized_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _loc.normalized_addresses(Tables(spark, root).customer_address)


def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.customer_locations(t.customer_data, t.customer_address, t.us_cities)


def eligible_customer_count(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.eligible_customer_count(t.customer_data, t.customer_address, t.us_cities)


def unlocated_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.unlocated_customers(t.customer_data, t.customer_address, t.us_cities)


def supplier_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.supplier_locations(t.supplier_info, t.us_cities)


def nearest_supplier_per_city(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.nearest_supplier_per_city(t.us_cities, t.supplier_info)


def nearest_supplier_per_city_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.nearest_supplier_per_city_approx(t.us_cities, t.supplier_info)


def nearest_supplier_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.nearest_supplier_report(t.customer_data, t.customer_address, t.us_cities, t.supplier_info)


def nearest_supplier_report_unrounded(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.nearest_supplier_report(t.customer_data, t.customer_address, t.us_cities,
                                        t.supplier_info, rank_scale=None)


def supplier_customer_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.supplier_customer_load(t.customer_data, t.customer_address, t.us_cities, t.supplier_info)


def customer_anchor_distances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.customer_anchor_distances(t.customer_address, t.us_cities)


def region_rule_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _loc.region_rule_addresses(Tables(spark, root).customer_address)


def affected_customers_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.affected_customers_report(t.customer_address, t.customer_data, t.us_cities,
                                          t.customer_survey)


def affected_customers_report_deduped_cities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.affected_customers_report(t.customer_address, t.customer_data, t.us_cities,
                                          t.customer_survey, dedupe_places=True)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return _loc.duplicate_customer_emails(Tables(spark, root).customer_data)


# ---------------------------------------------------------------- preferences


def active_preference_counts(spark: SparkSession, root: str) -> DataFrame:
    return _pref.active_preference_counts(Tables(spark, root).customer_survey)


def dedupe_survey_answers(spark: SparkSession, root: str) -> DataFrame:
    return _pref.dedupe_survey_answers(Tables(spark, root).customer_survey)


def customer_top_preferences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.customer_top_preferences(t.customer_survey, t.recipe_tags)


def tag_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.tag_popularity(t.customer_survey, t.recipe_tags)


def recipe_tag_index(spark: SparkSession, root: str) -> DataFrame:
    return _pref.recipe_tags_exploded(Tables(spark, root).recipe)


def recipe_for_tag(spark: SparkSession, root: str) -> DataFrame:
    return _pref.recipe_for_tag(Tables(spark, root).recipe)


def unknown_survey_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.unknown_survey_tags(t.customer_survey, t.recipe_tags)


def recipe_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.recipe_tag_coverage(t.recipe_tags, t.recipe, t.customer_survey)


def preference_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.preference_by_state(t.customer_data, t.customer_address, t.us_cities,
                                     t.customer_survey, t.recipe_tags)


def customer_recipe_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.customer_recipe_suggestions(t.customer_survey, t.recipe_tags, t.recipe)


def preference_recipe_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.preference_recipe_report(t.customer_data, t.customer_address, t.us_cities,
                                          t.customer_survey, t.recipe_tags, t.recipe)


# ---------------------------------------------------------------- website


def website_events_extracted(spark: SparkSession, root: str) -> DataFrame:
    return _web.website_events_extracted(Tables(spark, root).website_activity)


def event_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    return _web.event_payload_validation(Tables(spark, root).website_activity)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return _web.dedupe_events(Tables(spark, root).website_activity)


def distinct_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _web.distinct_event_payloads(Tables(spark, root).website_activity)


def event_payload_keys_lenient(spark: SparkSession, root: str) -> DataFrame:
    return _web.event_payload_keys_lenient(Tables(spark, root).website_activity)


def payload_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return _web.payload_key_counts(Tables(spark, root).website_activity)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return _web.session_summary(Tables(spark, root).website_activity)


def session_search_view_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _web.session_search_view_ratio(Tables(spark, root).website_activity)


def searches_before_first_view(spark: SparkSession, root: str) -> DataFrame:
    return _web.searches_before_first_view(Tables(spark, root).website_activity)


def midnight_crossing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _web.midnight_crossing_sessions(Tables(spark, root).website_activity)


def daily_session_report(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_session_report(Tables(spark, root).website_activity)


def daily_session_report_all_days(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_session_report(Tables(spark, root).website_activity, keep_all_days=True)


def most_viewed_recipe_per_day(spark: SparkSession, root: str) -> DataFrame:
    return _web.most_viewed_recipe_per_day(extract_events(Tables(spark, root).website_activity))


def daily_recipe_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_recipe_event_counts(Tables(spark, root).website_activity)


def daily_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_event_type_counts(Tables(spark, root).website_activity)


def daily_unique_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_unique_sessions(Tables(spark, root).website_activity)


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return _web.hourly_event_counts(Tables(spark, root).website_activity)


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return _web.user_daily_activity(Tables(spark, root).website_activity)


def customer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _web.customer_activity_profile(t.customer_data, t.website_activity)


def recipe_view_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _web.recipe_view_totals(t.website_activity, t.recipe)


def recipe_engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _web.recipe_engagement_funnel(Tables(spark, root).website_activity)


def tag_view_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _web.tag_view_counts(t.website_activity, t.recipe)


def approx_daily_unique_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _web.approx_daily_unique_sessions(Tables(spark, root).website_activity)


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _web.approx_session_length_quantiles(Tables(spark, root).website_activity)


def approx_top_viewed_recipes(spark: SparkSession, root: str) -> DataFrame:
    return _web.approx_top_viewed_recipes(Tables(spark, root).website_activity)


# ---------------------------------------------------------------- customer view


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _c360.customer_360(t.customer_data, t.customer_address, t.us_cities, t.supplier_info,
                              t.customer_survey, t.recipe_tags, t.recipe, t.website_activity)


def supplier_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.supplier_coverage_gaps(t.customer_data, t.customer_address, t.us_cities, t.supplier_info)


def preference_recipe_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pref.preference_recipe_gaps(t.customer_data, t.customer_address, t.us_cities,
                                        t.customer_survey, t.recipe_tags, t.recipe)


def city_supplier_distances_within(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.city_supplier_distances_within(t.us_cities, t.supplier_info)


def daily_session_report_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return _web.daily_session_report_by_channel(Tables(spark, root).website_activity)


def session_event_path_chunks(spark: SparkSession, root: str) -> DataFrame:
    return _web.session_event_path_chunks(Tables(spark, root).website_activity)


# ---------------------------------------------------------------- customers and visits


def address_place_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.address_place_suggestions(t.customer_address, t.us_cities)


def supplier_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _loc.supplier_outage_impact(t.customer_data, t.customer_address, t.us_cities, t.supplier_info)


def warehouse_site_selection(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _sites.warehouse_site_selection(t.customer_address, t.us_cities)


def website_visits(spark: SparkSession, root: str) -> DataFrame:
    return _visits.website_visits(Tables(spark, root).website_activity)


def search_term_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _visits.search_term_outcomes(Tables(spark, root).website_activity)


def daily_visit_search_effort(spark: SparkSession, root: str) -> DataFrame:
    return _visits.daily_visit_search_effort(Tables(spark, root).website_activity)
