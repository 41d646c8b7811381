"""Jobs that write query results as tables.

``all_reports_run`` is the scheduled entry point: it binds every source table
once and writes the five reports, each to its own Parquet table under an output
folder. Sorted reports keep their order across the written files.

Command line::

    python -m larder.jobs <table-folder> <output-folder> [query ...]

writes the named queries (default: the five reports) to
``<output-folder>/<query>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder import queries
from larder.functions.payload import is_json
from larder.plans import customers, locations, orders, preferences, visits, web
from larder.session import fresh_dir
from larder.sources.tables import Tables
from larder.streaming import versions

REPORTS = ("nearest_supplier_report", "preference_recipe_report", "affected_customers_report",
           "daily_session_report", "top_orders_report")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table at ``path``; an existing path is an
    error rather than something to replace."""
    df.write.parquet(path)


def five_reports(t: Tables, observation: Observation | None = None) -> dict[str, DataFrame]:
    """The five reports over one set of bound source tables."""
    return {
        "nearest_supplier_report": locations.nearest_supplier_report(
            t.customer_data, t.customer_address, t.us_cities, t.supplier_info),
        "preference_recipe_report": preferences.preference_recipe_report(
            t.customer_data, t.customer_address, t.us_cities, t.customer_survey, t.recipe_tags, t.recipe),
        "affected_customers_report": locations.affected_customers_report(
            t.customer_address, t.customer_data, t.us_cities, t.customer_survey),
        "daily_session_report": web.daily_session_report(t.website_activity, observation=observation),
        "top_orders_report": orders.top_orders_report(t.customer, t.orders, t.lineitem),
    }


def all_reports_run(spark: SparkSession, root: str, out_dir: str) -> dict[str, object]:
    """Write the five reports under ``out_dir`` and return run metrics: rows
    per report and the count of event payloads that are not valid JSON."""
    observation = Observation("daily_session_report")
    metrics: dict[str, object] = {}
    for name, df in five_reports(Tables(spark, root), observation).items():
        write_table(df, f"{out_dir}/{name}")
        metrics[name] = spark.read.parquet(f"{out_dir}/{name}").count()
    metrics["invalid_payloads"] = observation.get["invalid_payloads"]
    return metrics


def all_reports_run_query(spark: SparkSession, root: str) -> DataFrame:
    """Run ``all_reports_run`` into a fresh folder under the shared folder and
    return one row per written report with its path and row count."""
    out_dir = fresh_dir(spark, "all-reports")
    metrics = all_reports_run(spark, root, out_dir)
    rows = [(name, f"{out_dir}/{name}", int(metrics[name])) for name in REPORTS]
    summary = spark.createDataFrame(rows, "report string, path string, rows bigint")
    return summary.withColumn("invalid_payloads", F.lit(int(metrics["invalid_payloads"])).cast("long"))


def daily_session_report_job(spark: SparkSession, root: str, path: str) -> int:
    """Write the daily session report, sorted by date, to ``path``. Returns the
    number of event payloads that are not valid JSON, counted by an
    Observation during the same pass."""
    observation = Observation("invalid_payloads")
    report = web.daily_session_report(Tables(spark, root).website_activity, observation=observation)
    write_table(report, path)
    return int(observation.get["invalid_payloads"])


def payload_quarantine_job(spark: SparkSession, root: str, path: str) -> int:
    """Write the events whose payload is missing or not a JSON object to their
    own table at ``path``. Returns how many rows were quarantined, counted
    while writing."""
    observation = Observation("quarantined")
    rows = web.event_payload_validation(Tables(spark, root).website_activity)
    write_table(rows.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def strict_event_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Extract the website events and publish them as the newest version of the
    table ``target``, but only if every payload is valid JSON. One pass writes
    the rows to a new folder and checks these same rows; the version log names
    the folder only after that. A bad payload, or a stop at any time, leaves the
    published table as it was.

    Returns one row: ``rows_read``, ``invalid_payloads``,
    ``first_invalid_event_id`` and ``published``."""
    observation = Observation("strict_event_load")
    wrong = ~is_json(F.col("event_details"))
    activity = Tables(spark, root).website_activity.observe(
        observation, F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("invalid"), F.min(F.when(wrong, F.col("event_id"))).alias("first"))
    folder = versions.new_folder(target, "events")
    write_table(web.website_events_extracted(activity), folder)
    found = observation.get
    valid = found["invalid"] == 0
    if valid:
        versions.commit(spark, target, versions.newest(spark, target)[0] + 1, {"events": [folder]})
    return spark.createDataFrame([(found["rows"], found["invalid"], found["first"], valid)],
                                 "rows_read bigint, invalid_payloads bigint, first_invalid_event_id bigint, published boolean")


def published_events(spark: SparkSession, target: str) -> DataFrame | None:
    """The table that ``strict_event_load`` published last; None before that."""
    folder = versions.latest(spark, target, "events")
    return None if folder is None else spark.read.parquet(folder)


def strict_event_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Run ``strict_event_load`` into a new table under the shared folder."""
    return strict_event_load(spark, root, fresh_dir(spark, "strict-events"))


def human_event_log(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the event log without automated sessions to ``out_dir/events``, and
    these sessions with their number of events to ``out_dir/automated_sessions``.
    Returns the log."""
    activity = Tables(spark, root).website_activity
    write_table(visits.automated_sessions(activity), f"{out_dir}/automated_sessions")
    write_table(visits.human_events(activity, spark.read.parquet(f"{out_dir}/automated_sessions")), f"{out_dir}/events")
    return spark.read.parquet(f"{out_dir}/events")


def human_event_log_query(spark: SparkSession, root: str) -> DataFrame:
    """Run ``human_event_log`` into a fresh folder under the shared folder."""
    return human_event_log(spark, root, fresh_dir(spark, "human-events"))


def merge_customer_accounts(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Merge the records of one person into one account. Writes under ``out_dir``:
    ``account_ids`` (each old id with its new one), ``accounts``, and
    ``customer_address``, ``customer_survey`` and ``website_activity`` with all
    their rows under the new ids. Returns the accounts."""
    t = Tables(spark, root)
    write_table(customers.account_ids(customers.customer_identity_groups(t.customer_data, t.customer_address)), f"{out_dir}/account_ids")
    ids = spark.read.parquet(f"{out_dir}/account_ids")
    write_table(customers.merged_accounts(ids, t.customer_data, t.customer_address, t.customer_survey, t.website_activity), f"{out_dir}/accounts")
    for name, id_col in (("customer_address", "customer_id"), ("customer_survey", "customer_id"), ("website_activity", "user_id")):
        write_table(customers.under_new_ids(getattr(t, name), ids, id_col), f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/accounts")


def merged_customer_accounts_query(spark: SparkSession, root: str) -> DataFrame:
    """Run ``merge_customer_accounts`` into a fresh folder under the shared folder."""
    return merge_customer_accounts(spark, root, fresh_dir(spark, "accounts"))


def write_queries(spark: SparkSession, root: str, out_dir: str, names=REPORTS) -> None:
    for name in names:
        write_table(getattr(queries, name)(spark, root), f"{out_dir}/{name}")


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName("larder").getOrCreate()
    root, out_dir, names = argv[0], argv[1], argv[2:] or REPORTS
    write_queries(spark, root, out_dir, names)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
