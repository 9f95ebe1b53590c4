"""Jobs about diners: merging double accounts, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import text_key
from ordersmith.operators.dedup import distinct_rows
from ordersmith.schema import STORED_SCHEMAS
from ordersmith.sources.snapshot import (
    Tables, materialized, new_work_folder, read_tables, write_tables,
)


def duplicate_diners(diner: DataFrame) -> DataFrame:
    """customer_id and kept_id of every diner whose email belongs to a lower id.

    Emails compare ignoring case and trailing spaces; missing and blank ones
    belong to nobody.
    """
    named = diner.select("customer_id", text_key("email").alias("_email")).filter("_email <> ''")
    shared = named.groupBy("_email").agg(
        F.min("customer_id").alias("kept_id"), F.max("customer_id").alias("_last")).filter(
        "kept_id < _last").drop("_last")
    return named.join(shared, "_email").filter("customer_id <> kept_id").select(
        "customer_id", "kept_id")


def merge_diners(t: Tables, merged: DataFrame) -> Tables:
    """The tables without the merged diners, their orders moved to those who stay."""
    orders = distinct_rows(t.food_order, "food_order").join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id"))
    return t.with_tables(
        diner=t.diner.join(merged, "customer_id", "left_anti"),
        food_order=orders.select(*STORED_SCHEMAS["food_order"].fieldNames()))


def run_merge_duplicate_diners(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the merged tables; return each merged diner with the number of moved orders."""
    t = read_tables(spark, data_dir)
    merged = materialized(duplicate_diners(t.diner))
    write_tables(merge_diners(t, merged), out_dir or new_work_folder(spark, "merge_diners"))
    moved = distinct_rows(t.food_order, "food_order").join(merged, "customer_id", "left_semi").groupBy(
        "customer_id").agg(F.count("*").alias("_orders"))
    return merged.join(moved, "customer_id", "left").select(
        "customer_id", "kept_id", F.coalesce("_orders", F.lit(0)).cast("long").alias("moved_orders"))


def diner_retention(t: Tables) -> DataFrame:
    """Per month of a first order and per later month, how many diners order again.

    Orders shrink to one row per diner with the months they ordered in, so the
    table is read once and a diner with very many orders is one small row.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    diners = t.food_order.filter("customer_id is not null and order_date is not null").groupBy(
        "customer_id").agg(F.collect_set(month).alias("months"))
    active = diners.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("_month")).groupBy(
        "cohort_month", "_month").agg(F.count("*").alias("active_diners"))
    # Everyone is active in the first month, so that month's number is the cohort's size.
    size = F.max(F.when(F.col("_month") == F.col("cohort_month"), F.col("active_diners"))).over(
        Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_later"),
        size.alias("cohort_diners"), "active_diners",
        (F.col("active_diners") / size).alias("retention"))


def run_diner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return diner_retention(read_tables(spark, data_dir))


# Reference SQL (DuckDB).

MERGE_DUPLICATE_DINERS_SQL = """
WITH d AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(rtrim(email, ' '))) AS kept_id
           FROM diner WHERE rtrim(email, ' ') <> '')
SELECT d.customer_id, kept_id,
       (SELECT count(DISTINCT order_id) FROM food_order o WHERE o.customer_id = d.customer_id) AS moved_orders
FROM d WHERE d.customer_id <> kept_id
"""

DINER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM food_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
d AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_diners FROM d GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_diners, count(*) AS active_diners, count(*) / cohort_diners AS retention
FROM o JOIN d USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_diners
"""
