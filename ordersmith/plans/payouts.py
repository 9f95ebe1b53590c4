"""What each restaurant is paid out of its diners' payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import label_in, line_amount, to_money
from ordersmith.operators.layout import dealt, run_of
from ordersmith.schema import MONEY
from ordersmith.sources.snapshot import (
    Tables, new_work_folder, read_tables, table_path, write_table,
)

WHOLE = "decimal(38,0)"


def restaurant_payouts(tables: Tables) -> DataFrame:
    """Completed payments split among the restaurants of their orders, to the cent.

    A restaurant's part of an order is what its lines cost at current prices,
    lines above zero only.  Shares are rounded down to the cent; the cents left
    go one each to those that lost most by it, then to the lower restaurant_id.
    A payment whose order has no such line stays whole, with a NULL restaurant.
    Lines are summed per order and restaurant, within runs of ids first, before
    they meet payments, so an order of very many lines costs no task more.

    Returns payment_id, order_id, restaurant_id, share and payment_date.
    """
    items = tables.menu_item.filter("restaurant_id is not null").select(
        "item_id", "restaurant_id", "price")
    count = tables.parts()
    runs = tables.order_line.filter("order_id is not null").withColumn(
        "run", run_of("order_detail_id"))
    costs = (
        dealt(runs, count, "order_id", "run")
        .dropDuplicates(["order_id", "run", "order_detail_id"]).join(items, "item_id")
        .withColumn("cost", to_money(line_amount("quantity", "price"))).filter("cost > 0")
        .groupBy("order_id", "run", "restaurant_id").agg(F.sum("cost").alias("cost"))
    )
    parts = dealt(costs, count, "order_id").groupBy("order_id", "restaurant_id").agg(
        (F.sum("cost") * 100).cast(WHOLE).alias("part"))
    completed = tables.payment.filter(
        label_in("payment_status", ["completed"]) & F.col("amount").isNotNull())
    paid = dealt(completed.filter("order_id is not null"), count, "order_id")
    # A payment has one order; naming it keeps its rows where they met the order's.
    each = Window.partitionBy("order_id", "payment_id")
    product = (F.col("amount") * 100).cast(WHOLE) * F.col("part")
    split = (
        paid.join(parts, "order_id", "left")
        .withColumn("whole", F.sum("part").over(each).cast(WHOLE))
        .withColumn("product", product.cast(WHOLE))
        .withColumn("lost", F.pmod("product", "whole"))
        .withColumn("cents", F.expr("(product - lost) div whole"))
        .withColumn("left_over", (F.col("amount") * 100).cast("long") - F.sum("cents").over(each))
        .withColumn("turn", F.row_number().over(each.orderBy(F.desc("lost"), "restaurant_id")))
    )
    cents = F.col("cents") + (F.col("turn") <= F.col("left_over")).cast("long")
    return split.select(
        "payment_id", "order_id", "restaurant_id",
        F.coalesce((cents.cast("decimal(18,0)") / 100).cast(MONEY), "amount").alias("share"),
        "payment_date").unionByName(completed.filter("order_id is null").select(
            "payment_id", "order_id", F.lit(None).cast("long").alias("restaurant_id"),
            F.col("amount").alias("share"), "payment_date"))


def run_restaurant_payouts(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Write the shares and each restaurant's sum per month of payment; return the shares."""
    out = out_dir or new_work_folder(spark, "restaurant_payouts")
    write_table(restaurant_payouts(read_tables(spark, data_dir)), out, "shares")
    shares = spark.read.parquet(table_path(out, "shares"))
    month = F.trunc("payment_date", "month").alias("payment_month")
    write_table(shares.groupBy("restaurant_id", month).agg(F.sum("share").alias("amount")),
                out, "monthly_payouts")
    return shares.drop("payment_date")


# Reference SQL (DuckDB).

RESTAURANT_PAYOUTS_SQL = """
WITH costs AS (
  SELECT l.order_id, m.restaurant_id,
         CAST(100 * CAST(l.quantity AS DECIMAL(10,0)) * m.price AS HUGEINT) AS cost
  FROM (SELECT DISTINCT * FROM order_line) l JOIN menu_item m USING (item_id)
  WHERE m.restaurant_id IS NOT NULL),
parts AS (SELECT order_id, restaurant_id, CAST(sum(cost) AS HUGEINT) AS part FROM costs
          WHERE cost BETWEEN 1 AND 9999999999 GROUP BY ALL),
split AS (
  SELECT p.payment_id, p.order_id, restaurant_id, p.amount, CAST(100 * p.amount AS HUGEINT) AS paid,
         part, CAST(sum(part) OVER (PARTITION BY p.payment_id) AS HUGEINT) AS whole
  FROM payment p LEFT JOIN parts ON parts.order_id = p.order_id
  WHERE lower(rtrim(payment_status)) = 'completed' AND amount IS NOT NULL),
lost AS (SELECT *, ((paid * part) % whole + whole) % whole AS lost FROM split),
cents AS (SELECT *, (paid * part - lost) // whole AS cents FROM lost),
turns AS (
  SELECT *, paid - sum(cents) OVER (PARTITION BY payment_id) AS left_over,
         row_number() OVER (PARTITION BY payment_id ORDER BY lost DESC, restaurant_id) AS turn
  FROM cents)
SELECT payment_id, order_id, restaurant_id,
       CASE WHEN restaurant_id IS NULL THEN amount
            ELSE CAST(CAST(cents + CASE WHEN turn <= left_over THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01
                      AS DECIMAL(10,2)) END AS share
FROM turns
"""
