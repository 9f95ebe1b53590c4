"""One wide table of order lines for analysts, stored by month.

A line comes with its order, dish, restaurant and payment, so reports need no
joins, and a report over one month reads that month's folder only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_amount, to_money
from ordersmith.operators.dedup import distinct_rows
from ordersmith.plans.reports import first_payments
from ordersmith.sources.snapshot import Tables, new_work_folder, read_tables

MONTH = "order_month"
FACT_COLUMNS = (
    "order_detail_id", "order_id", "item_id", "quantity", "subtotal", "customer_id", "order_date",
    "status", "item_name", "category", "restaurant_id", "restaurant_name", "payment_method",
    "payment_status",
)


def order_line_facts(t: Tables) -> DataFrame:
    """Every distinct order line, priced at current prices, with what it refers to.

    Columns of an order, dish, restaurant or payment that does not exist are
    NULL; no line is dropped.  An order's first payment counts.
    """
    restaurants = t.restaurant.select("restaurant_id", F.col("name").alias("restaurant_name"))
    dishes = t.menu_item.select(
        "item_id", "restaurant_id", F.col("name").alias("item_name"), "category", "price").join(
        restaurants, "restaurant_id", "left")
    orders = distinct_rows(t.food_order, "food_order").select(
        "order_id", "customer_id", "order_date", "status").join(
        first_payments(t.payment), "order_id", "left")
    return (
        distinct_rows(t.order_line, "order_line").drop("subtotal")
        .join(dishes, "item_id", "left").join(orders, "order_id", "left")
        .withColumn("subtotal", to_money(line_amount("quantity", "price")))
        .select(*FACT_COLUMNS)
    )


def write_facts(facts: DataFrame, folder: str) -> None:
    """Write the facts in one folder per calendar month of ``order_date``.

    Lines without a date have a folder of their own.  Rows are gathered by
    month before they are written, so that a month is a few files of even size
    and not one from every task; adaptive execution splits large months.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    facts.withColumn(MONTH, month).hint("rebalance", MONTH).write.mode("overwrite").partitionBy(
        MONTH).parquet(folder)


def read_facts(spark: SparkSession, folder: str, month: date | None = None) -> DataFrame:
    """The facts of all months, or of the one that begins with ``month``."""
    stored = spark.read.parquet(folder)
    if month is not None:
        stored = stored.filter(F.col(MONTH) == F.lit(month))
    return stored.select(*FACT_COLUMNS)


def run_order_line_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of facts and return it as stored."""
    out = out_dir or new_work_folder(spark, "order_line_facts")
    write_facts(order_line_facts(read_tables(spark, data_dir)), out)
    return read_facts(spark, out)


# Reference SQL (DuckDB).

ORDER_LINE_FACTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
o AS (SELECT DISTINCT * FROM food_order),
p AS (SELECT order_id, payment_method, payment_status FROM payment
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id) = 1),
priced AS (SELECT l.*, m.name AS item_name, m.category, m.restaurant_id, r.name AS restaurant_name,
                  CAST(l.quantity AS DECIMAL(10,0)) * m.price AS amount
           FROM l LEFT JOIN menu_item m ON m.item_id = l.item_id
           LEFT JOIN restaurant r ON r.restaurant_id = m.restaurant_id)
SELECT order_detail_id, x.order_id, item_id, quantity,
       CASE WHEN abs(amount) <= 99999999.99 THEN CAST(amount AS DECIMAL(10,2)) END AS subtotal,
       customer_id, order_date, status, item_name, category, restaurant_id, restaurant_name,
       payment_method, payment_status
FROM priced x LEFT JOIN o ON o.order_id = x.order_id LEFT JOIN p ON p.order_id = o.order_id
"""
