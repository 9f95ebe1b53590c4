"""The database's views as DataFrame plans: order summary, full menu, directory.

Each plan aggregates *before* joining: lines are counted per order and the
first payment is picked per order, both with partial (map-side) aggregation,
so no join fans out and a hot order or diner never sits in one task.  All the
per-order inputs are hash-partitioned on ``order_id`` and join without a
further shuffle; only the join to the diner moves rows by ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.pricing import current_orders
from ordersmith.sources.snapshot import Tables, read_tables

SUMMARY_COLUMNS = (
    "order_id", "customer_name", "email", "order_date", "status", "total_amount",
    "payment_method", "payment_status", "item_count",
)


def first_payments(payment: DataFrame) -> DataFrame:
    """Per order, the method and status of its payment with the lowest id."""
    return (
        payment.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min_by(F.struct("payment_method", "payment_status"), "payment_id").alias("_p"))
        .select("order_id", "_p.payment_method", "_p.payment_status")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per order, the number of its lines, which hold no copies (not units, not items)."""
    return (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("order_detail_id").alias("item_count"))
    )


def summarize(orders: DataFrame, tables: Tables) -> DataFrame:
    """One row per order of a known diner, from orders that carry their ``item_count``."""
    diners = tables.diner.select("customer_id", F.col("name").alias("customer_name"), "email")
    return (
        orders.join(first_payments(tables.payment), "order_id", "left")
        .join(diners, "customer_id")
        .select("order_id", "customer_name", "email", "order_date", "status", "total_amount",
                "payment_method", "payment_status",
                F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"))
    )


def order_summary(tables: Tables) -> DataFrame:
    """Per order of a known diner: who, when, status, stored total, payment, lines."""
    return summarize(tables.rows("food_order").join(
        line_counts(tables.rows("order_line")), "order_id", "left"), tables)


def refreshed_order_summary(tables: Tables) -> DataFrame:
    """The order summary with every total recomputed at current prices."""
    return summarize(current_orders(tables), tables)


def full_menu(tables: Tables) -> DataFrame:
    """Every menu item of a known restaurant with the restaurant's name and location."""
    restaurants = tables.restaurant.select(
        "restaurant_id", F.col("name").alias("restaurant_name"), "location")
    return tables.menu_item.join(restaurants, "restaurant_id").select(
        "item_id", "restaurant_id", "restaurant_name", "location",
        F.col("name").alias("item_name"), "category", "price",
    )


def customer_directory(tables: Tables) -> DataFrame:
    """Every diner's id, name and email; no credentials or contact details."""
    return distinct_rows(tables.diner, "diner").select("customer_id", "name", "email")


def register_views(tables: Tables) -> dict[str, DataFrame]:
    """Offer ``order_summary`` and ``full_menu`` to SQL queries of this session by name."""
    views = {"order_summary": order_summary(tables), "full_menu": full_menu(tables)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views and report what a query by name finds in each."""
    views = register_views(read_tables(spark, data_dir))
    counted = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}").withColumn(
            "column_names", F.array(*map(F.lit, df.columns))) for name, df in views.items()]
    return counted[0].unionByName(counted[1])


def run_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_summary(read_tables(spark, data_dir))


def run_refreshed_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_order_summary(read_tables(spark, data_dir))


def run_full_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_menu(read_tables(spark, data_dir))


def run_customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_directory(read_tables(spark, data_dir))


# Reference SQL (DuckDB) over the stored tables registered as views.

# Each order's total at current prices: the line trigger's result.
CURRENT_TOTALS_CTE = """
_lines AS (SELECT DISTINCT * FROM order_line),
_priced AS (
  SELECT l.order_id,
         CASE WHEN m.item_id IS NULL THEN l.subtotal
              WHEN abs(CAST(l.quantity AS DECIMAL(10,0)) * m.price) <= 99999999.99
              THEN CAST(CAST(l.quantity AS DECIMAL(10,0)) * m.price AS DECIMAL(10,2)) END AS subtotal,
         coalesce(m.item_id IS NOT NULL
                  AND abs(CAST(l.quantity AS DECIMAL(10,0)) * m.price) > 99999999.99, false) AS overflow
  FROM _lines l LEFT JOIN menu_item m ON l.item_id = m.item_id),
_sums AS (
  SELECT order_id, sum(subtotal) AS s, bool_or(overflow) AS ov
  FROM _priced WHERE order_id IS NOT NULL GROUP BY order_id),
current_totals AS (
  SELECT o.order_id,
         CASE WHEN coalesce(a.ov, false) OR abs(coalesce(a.s, 0)) > 99999999.99 THEN NULL
              ELSE CAST(coalesce(a.s, 0) AS DECIMAL(10,2)) END AS total_amount,
         (coalesce(a.ov, false) OR abs(coalesce(a.s, 0)) > 99999999.99) AS overflow
  FROM (SELECT DISTINCT order_id FROM food_order) o LEFT JOIN _sums a ON a.order_id = o.order_id)
"""

_SUMMARY_PARTS = """
_orders AS (SELECT DISTINCT * FROM food_order),
_first_payment AS (
  SELECT order_id, payment_method, payment_status FROM (
    SELECT order_id, payment_method, payment_status,
           row_number() OVER (PARTITION BY order_id ORDER BY payment_id) AS rn
    FROM payment WHERE order_id IS NOT NULL) WHERE rn = 1),
_counts AS (
  SELECT order_id, count(DISTINCT order_detail_id) AS item_count
  FROM order_line WHERE order_id IS NOT NULL GROUP BY order_id)
"""

ORDER_SUMMARY_SQL = f"""
WITH {_SUMMARY_PARTS}
SELECT o.order_id, d.name AS customer_name, d.email, o.order_date, o.status, o.total_amount,
       p.payment_method, p.payment_status, CAST(coalesce(c.item_count, 0) AS BIGINT) AS item_count
FROM _orders o
JOIN diner d ON o.customer_id = d.customer_id
LEFT JOIN _first_payment p ON p.order_id = o.order_id
LEFT JOIN _counts c ON c.order_id = o.order_id
"""

REFRESHED_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_TOTALS_CTE}, {_SUMMARY_PARTS}
SELECT o.order_id, d.name AS customer_name, d.email, o.order_date, o.status, t.total_amount,
       p.payment_method, p.payment_status, CAST(coalesce(c.item_count, 0) AS BIGINT) AS item_count
FROM _orders o
JOIN diner d ON o.customer_id = d.customer_id
LEFT JOIN current_totals t ON t.order_id = o.order_id
LEFT JOIN _first_payment p ON p.order_id = o.order_id
LEFT JOIN _counts c ON c.order_id = o.order_id
"""

FULL_MENU_SQL = """
SELECT m.item_id, r.restaurant_id, r.name AS restaurant_name, r.location,
       m.name AS item_name, m.category, m.price
FROM menu_item m JOIN restaurant r ON m.restaurant_id = r.restaurant_id
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT DISTINCT customer_id, name, email FROM diner
"""
