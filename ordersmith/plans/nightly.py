"""Jobs that combine the request jobs: the nightly batch and the rejection report."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.ids import max_id
from ordersmith.operators.requests import latest_arrival
from ordersmith.plans import admin, line_changes, ordering, payments, signups
from ordersmith.plans.common import write_result
from ordersmith.plans.reports import order_summary
from ordersmith.sources.snapshot import (
    Tables, new_work_folder, read_log, read_published, read_tables, table_path, write_table,
)

ARRIVAL = {
    "signup_request": "requested_at", "order_request": "requested_at",
    "payment_request": "requested_at", "line_change": "changed_at",
    "admin_change": "changed_at", "login_attempt": "attempted_at",
}


def night_as_of(spark: SparkSession, data_dir: str, logs: list[str]) -> datetime:
    """The arrival time of the latest request across ``logs``."""
    return max(latest_arrival(read_log(spark, data_dir, name), ARRIVAL[name]) for name in logs)


def nightly_request_batch(spark: SparkSession, data_dir: str, out_dir: str,
                          as_of: datetime | None = None) -> DataFrame:
    """Registrations, then orders, then payments, then line changes; publish the summary.

    Each step runs on the table set the step before it wrote, so an order may
    name a diner registered the same night and a payment copies a total the
    order step derived.  Every step writes its outcomes, rejected requests
    and a published table set under ``out_dir``.
    """
    logs = ["signup_request", "order_request", "payment_request", "line_change"]
    as_of = as_of or night_as_of(spark, data_dir, logs)
    tables = read_tables(spark, data_dir)

    def step(folder: str, result, outcome_name: str) -> Tables:
        write_result(spark, result, f"{out_dir}/{folder}", outcome_name)
        return replace(read_published(spark, f"{out_dir}/{folder}/tables"),
                       single=result.single())

    tables = step("1_register_customers", signups.register_customers(
        tables, read_log(spark, data_dir, "signup_request")), "outcomes")
    tables = step("2_place_orders", ordering.place_orders(
        tables, read_log(spark, data_dir, "order_request"), as_of), "receipts")
    tables = step("3_record_payments", payments.record_payments(
        tables, read_log(spark, data_dir, "payment_request"), as_of), "outcomes")
    tables = step("4_apply_line_changes", line_changes.apply_line_changes(
        tables, read_log(spark, data_dir, "line_change")), "outcomes")
    write_table(order_summary(tables), out_dir, "order_summary")
    return spark.read.parquet(table_path(out_dir, "order_summary"))


def run_nightly_request_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              as_of: datetime | None = None) -> DataFrame:
    return nightly_request_batch(spark, data_dir, out_dir or new_work_folder(spark, "nightly"),
                                 as_of)


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected requests per reason, each request job run alone.

    Every job decides its whole log against the given tables; only the
    verdicts are counted, so no table is written.
    """
    tables = read_tables(spark, data_dir)

    def log(name):
        return read_log(spark, data_dir, name)

    order_start, line_start = ordering.id_starts(tables)
    verdicts = {
        "register_customers": signups.decide_signups(
            tables.diner, log("signup_request"), max_id(tables.diner, "customer_id") + 1),
        "place_orders": ordering.decide_orders(
            tables.diner, tables.menu_item, log("order_request"), order_start, line_start),
        "record_payments": payments.decide_payments(
            tables.food_order, tables.payment, log("payment_request"),
            max_id(tables.payment, "payment_id") + 1),
        "apply_line_changes": line_changes.decide_line_changes(
            tables, log("line_change"), line_start),
        "add_restaurants": admin.add_restaurants(tables, log("admin_change")).outcomes,
        "add_menu_items": admin.add_menu_items(tables, log("admin_change")).outcomes,
    }
    parts = [v.select(F.lit(job).alias("job"),
                      F.coalesce("reason", F.lit("accepted")).alias("outcome"))
             for job, v in verdicts.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("job", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))


def run_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejection_report(spark, data_dir)


# Reference SQL (DuckDB): the per-job verdict queries, counted.

REJECTION_REPORT_SQL = f"""
WITH _register AS ({signups.REGISTER_CUSTOMERS_SQL}),
_place AS ({ordering.PLACE_ORDERS_SQL}),
_pay AS ({payments.RECORD_PAYMENTS_SQL}),
_lines AS ({line_changes.APPLY_LINE_CHANGES_SQL}),
_restaurants AS ({admin.ADD_RESTAURANTS_SQL}),
_items AS ({admin.ADD_MENU_ITEMS_SQL})
SELECT job, outcome, count(*) AS requests FROM (
  SELECT 'register_customers' AS job, coalesce(reason, 'accepted') AS outcome FROM _register
  UNION ALL SELECT 'place_orders', coalesce(reason, 'accepted') FROM _place
  UNION ALL SELECT 'record_payments', coalesce(reason, 'accepted') FROM _pay
  UNION ALL SELECT 'apply_line_changes', coalesce(reason, 'accepted') FROM _lines
  UNION ALL SELECT 'add_restaurants', coalesce(reason, 'accepted') FROM _restaurants
  UNION ALL SELECT 'add_menu_items', coalesce(reason, 'accepted') FROM _items
) GROUP BY job, outcome
"""
