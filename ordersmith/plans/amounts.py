"""Jobs that derive line subtotals and order totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators import pricing
from ordersmith.plans.reports import CURRENT_TOTALS_CTE
from ordersmith.sources.snapshot import (
    Tables, new_work_folder, publish, read_table, read_tables, write_table,
)
from ordersmith.schema import COPIED_TABLES, STORED_TABLES


def write_refreshed(tables: Tables, folder: str) -> Tables:
    """Reprice all lines, recompute all totals, and write the six tables as a set.

    The repriced lines are written once, and the totals are summed from the
    stored lines.  Which amounts did not fit is not stored, but such a line has
    no subtotal, so only lines without one are priced again to tell.
    """
    spark = tables.spark
    paths = {}
    for name in ("restaurant", "menu_item", "diner", "payment"):
        paths[name] = tables.stored_path(name) or write_table(tables.get(name), folder, name)
    lines = pricing.reprice(tables.rows("order_line"), tables.menu_item)
    paths["order_line"] = write_table(lines.select(*pricing.LINE_COLUMNS), folder, "order_line")
    stored = read_table(spark, folder, "order_line")
    columns = ("order_detail_id", "order_id", "subtotal", "overflow")
    amounts = pricing.dealt_amounts(
        stored.filter("subtotal is not null").withColumn("overflow", F.lit(False)).select(
            *columns).unionByName(
            pricing.reprice(stored.filter("subtotal is null"), tables.menu_item).select(*columns)),
        tables.parts())
    orders = pricing.with_amounts(tables.rows("food_order"), amounts)
    paths["food_order"] = write_table(orders.select(*pricing.ORDER_COLUMNS), folder, "food_order")
    publish(spark, folder, list(STORED_TABLES), paths)
    return replace(read_tables(spark, folder), single=COPIED_TABLES)


def refreshed_totals(tables: Tables) -> DataFrame:
    """``order_id, total_amount, overflow`` read from a refreshed set.

    After a refresh a total is NULL exactly when it overflowed.
    """
    return tables.food_order.select(
        "order_id", "total_amount", F.col("total_amount").isNull().alias("overflow"))


def run_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return pricing.price_lines(t.order_line, t.menu_item)


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return pricing.order_totals(t.food_order, t.order_line)


def run_refresh_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the refreshed set to ``out_dir`` and return each order's new total."""
    out = out_dir or new_work_folder(spark, "refresh_amounts")
    return refreshed_totals(write_refreshed(read_tables(spark, data_dir), out))


# Reference SQL (DuckDB).

PRICE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
p AS (SELECT l.order_detail_id, l.order_id,
             CAST(l.quantity AS DECIMAL(10,0)) * m.price AS amount
      FROM l JOIN menu_item m ON l.item_id = m.item_id)
SELECT order_detail_id, order_id,
       CASE WHEN abs(amount) <= 99999999.99 THEN CAST(amount AS DECIMAL(10,2)) END AS subtotal,
       coalesce(abs(amount) > 99999999.99, false) AS overflow
FROM p
"""

ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
s AS (SELECT order_id, sum(subtotal) AS s FROM l WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id,
       CASE WHEN abs(coalesce(s.s, 0)) <= 99999999.99
            THEN CAST(coalesce(s.s, 0) AS DECIMAL(10,2)) END AS total_amount,
       abs(coalesce(s.s, 0)) > 99999999.99 AS overflow
FROM (SELECT DISTINCT order_id FROM food_order) o LEFT JOIN s ON s.order_id = o.order_id
"""

REFRESH_AMOUNTS_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT order_id, total_amount, overflow FROM current_totals
"""
