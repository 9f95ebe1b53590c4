"""Business reports over the stored tables, priced at current menu prices.

Every report starts from one copy of each row, prices lines with the same
join the line trigger uses, and aggregates with partial (map-side)
aggregation, so hot items, diners or orders shrink to one row per task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_amount, money_overflows, text_key, to_money
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.pricing import current_orders
from ordersmith.operators.ranking import rank_by_count, top_k_per_group
from ordersmith.plans.reports import CURRENT_TOTALS_CTE
from ordersmith.schema import MONEY_SUM
from ordersmith.sources.snapshot import Tables, read_tables

# Size of the distinct-count sketches (log2 of the number of buckets).  Each
# estimate must land within 5% of the exact count.  At 2**14 buckets the
# sketch's relative standard error is about 0.8%, so 5% is six standard
# errors away, and small groups are counted exactly from the sketch's list
# of hashed values before it switches to buckets.
SKETCH_LG_K = 14


def approx_distinct(c: str, lg_k: int) -> Column:
    """Mergeable distinct-count estimate of a column, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def payment_reconciliation(t: Tables) -> DataFrame:
    """Each payment of a known order against the order's total at current prices."""
    totals = current_orders(t).select("order_id", F.col("total_amount").alias("recomputed_total"))
    paid = t.payment.select("payment_id", "order_id", "amount").join(totals, "order_id")
    difference = F.col("amount") - F.col("recomputed_total")
    return paid.select(
        "payment_id", "order_id", "amount", "recomputed_total",
        difference.cast("decimal(11,2)").alias("difference"),
        F.when(difference.isNull(), "unknown").when(difference == 0, "match")
        .otherwise("mismatch").alias("state"),
    )


def stale_total_audit(t: Tables) -> DataFrame:
    """Orders whose stored total differs from the total at current prices."""
    return (
        current_orders(t).withColumnRenamed("total_amount", "recomputed_total")
        .filter(~F.col("stored_total").eqNullSafe(F.col("recomputed_total")))
        .select("order_id", "stored_total", "recomputed_total", "overflow")
    )


def unpaid_orders(t: Tables) -> DataFrame:
    """Orders no payment names, with their total at current prices."""
    paid = t.payment.filter(F.col("order_id").isNotNull()).select("order_id")
    return current_orders(t).join(paid, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status",
        F.col("total_amount").alias("recomputed_total"))


def restaurant_sales(t: Tables) -> DataFrame:
    """Per restaurant and order status: orders, lines, units and amount at current prices."""
    lines = distinct_rows(t.order_line, "order_line")
    items = t.menu_item.filter(F.col("restaurant_id").isNotNull()).select(
        "item_id", "restaurant_id", "price")
    orders = distinct_rows(t.food_order, "food_order").select(
        "order_id", text_key("status").alias("status"))
    amount = line_amount("quantity", "price")
    # Summed per order and restaurant first, each order counts once without its id being kept.
    parts = (
        lines.filter(F.col("order_id").isNotNull()).join(items, "item_id")
        .groupBy("order_id", "restaurant_id").agg(
            F.count("order_detail_id").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(to_money(amount)).alias("amount"),
            F.count_if(money_overflows(amount)).alias("overflow_lines"))
    )
    return parts.join(orders, "order_id").groupBy("restaurant_id", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.sum("overflow_lines").alias("overflow_lines"),
    )


def item_counts(t: Tables) -> DataFrame:
    """Per menu item named by a line: restaurant, lines, orders and units."""
    # Lines are counted before the join, so a dish on very many lines joins as one row.
    counts = distinct_rows(t.order_line, "order_line").groupBy("item_id").agg(
        F.count("order_detail_id").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
    )
    return t.menu_item.select("item_id", "restaurant_id").join(counts, "item_id")


def item_popularity(t: Tables) -> DataFrame:
    """Menu items ranked by the number of lines naming them (ties share a rank)."""
    ranked = rank_by_count(item_counts(t), "lines", "popularity_rank")
    return ranked.select("item_id", "restaurant_id", "lines", "orders", "units", "popularity_rank")


def top_items_per_restaurant(t: Tables, k: int = 3) -> DataFrame:
    """Each restaurant's k items named on the most lines (ties by lower item id)."""
    counts = item_counts(t).join(t.restaurant.select("restaurant_id"), "restaurant_id", "left_semi")
    top = top_k_per_group(
        counts, "restaurant_id", [F.col("lines").desc(), F.col("item_id").asc()], "item_id",
        k, "item_rank")
    return top.select("restaurant_id", F.col("item_rank").cast("int"), "item_id", "lines")


def diner_order_stats(t: Tables) -> DataFrame:
    """Per diner with orders: order count, first and last date, value at current prices."""
    return (
        current_orders(t).join(t.diner.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("orders_value"),
        )
    )


def daily_order_totals(t: Tables) -> DataFrame:
    """Per calendar day: orders, their lines, and their value at current prices."""
    return (
        current_orders(t).filter(F.col("order_date").isNotNull())
        .withColumn("day", F.to_date("order_date"))
        .groupBy("day")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("item_count").alias("lines"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("order_value"),
        )
    )


def approx_distinct_diners_per_restaurant(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per restaurant, an estimate of how many distinct diners ordered its items."""
    items = t.menu_item.filter(F.col("restaurant_id").isNotNull()).select("item_id", "restaurant_id")
    orders = distinct_rows(t.food_order, "food_order").filter(
        F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        t.order_line.select("order_id", "item_id")
        .join(orders, "order_id")
        .join(items, "item_id")
        .groupBy("restaurant_id")
        .agg(approx_distinct("customer_id", lg_k).alias("distinct_diners"))
    )


def approx_daily_active_diners(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per calendar day, an estimate of how many distinct diners placed an order."""
    return (
        t.food_order.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(approx_distinct("customer_id", lg_k).alias("active_diners"))
    )


def category_sales(t: Tables) -> DataFrame:
    """Per menu category (case and trailing spaces ignored): items sold, lines, units, amount.

    Lines are priced at current menu prices; a NULL category is its own
    group; overflowing lines are counted apart and left out of the amount.
    """
    lines = distinct_rows(t.order_line, "order_line")
    items = t.menu_item.select("item_id", text_key("category").alias("category"), "price")
    amount = line_amount("quantity", "price")
    priced = lines.join(items, "item_id").select(
        "category", "item_id", "order_detail_id", "quantity",
        to_money(amount).alias("subtotal"), money_overflows(amount).alias("overflow"))
    return priced.groupBy("category").agg(
        F.countDistinct("item_id").alias("items"),
        F.count("order_detail_id").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("subtotal").cast(MONEY_SUM).alias("amount"),
        F.count(F.when(F.col("overflow"), 1)).alias("overflow_lines"),
    )


def payment_method_mix(t: Tables) -> DataFrame:
    """Payments per month, method and status (labels compared on case and trailing spaces)."""
    return (
        t.payment.groupBy(
            F.trunc(F.to_date("payment_date"), "month").alias("month"),
            text_key("payment_method").alias("payment_method"),
            text_key("payment_status").alias("payment_status"))
        .agg(F.count(F.lit(1)).alias("payments"),
             F.sum("amount").cast(MONEY_SUM).alias("amount"))
    )


def _job(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(read_tables(spark, data_dir))
    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = report.__doc__
    return run


run_payment_reconciliation = _job(payment_reconciliation)
run_stale_total_audit = _job(stale_total_audit)
run_unpaid_orders = _job(unpaid_orders)
run_restaurant_sales = _job(restaurant_sales)
run_item_popularity = _job(item_popularity)
run_top_items_per_restaurant = _job(top_items_per_restaurant)
run_diner_order_stats = _job(diner_order_stats)
run_daily_order_totals = _job(daily_order_totals)
run_approx_distinct_diners_per_restaurant = _job(approx_distinct_diners_per_restaurant)
run_approx_daily_active_diners = _job(approx_daily_active_diners)
run_category_sales = _job(category_sales)
run_payment_method_mix = _job(payment_method_mix)


# Reference SQL (DuckDB).

PAYMENT_RECONCILIATION_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT p.payment_id, p.order_id, p.amount, t.total_amount AS recomputed_total,
       CAST(p.amount - t.total_amount AS DECIMAL(11,2)) AS difference,
       CASE WHEN p.amount - t.total_amount IS NULL THEN 'unknown'
            WHEN p.amount - t.total_amount = 0 THEN 'match' ELSE 'mismatch' END AS state
FROM payment p JOIN current_totals t ON p.order_id = t.order_id
"""

STALE_TOTAL_AUDIT_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT o.order_id, o.total_amount AS stored_total, t.total_amount AS recomputed_total, t.overflow
FROM (SELECT DISTINCT order_id, total_amount FROM food_order) o
JOIN current_totals t ON o.order_id = t.order_id
WHERE o.total_amount IS DISTINCT FROM t.total_amount
"""

UNPAID_ORDERS_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT o.order_id, o.customer_id, o.order_date, o.status, t.total_amount AS recomputed_total
FROM (SELECT DISTINCT * FROM food_order) o
JOIN current_totals t ON o.order_id = t.order_id
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.order_id = o.order_id)
"""

RESTAURANT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
o AS (SELECT DISTINCT order_id, lower(rtrim(status)) AS status FROM food_order),
x AS (
  SELECT m.restaurant_id, o.status, l.order_id, l.order_detail_id, l.quantity,
         CAST(l.quantity AS DECIMAL(10,0)) * m.price AS amount
  FROM l JOIN menu_item m ON l.item_id = m.item_id
  JOIN o ON l.order_id = o.order_id
  WHERE m.restaurant_id IS NOT NULL)
SELECT restaurant_id, status, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_detail_id) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN abs(amount) <= 99999999.99 THEN amount END) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE abs(amount) > 99999999.99) AS overflow_lines
FROM x GROUP BY restaurant_id, status
"""

_ITEM_COUNTS = """
_item_counts AS (
  SELECT m.item_id, m.restaurant_id, count(DISTINCT l.order_detail_id) AS lines,
         count(DISTINCT l.order_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM order_line) l JOIN menu_item m ON l.item_id = m.item_id
  GROUP BY m.item_id, m.restaurant_id)
"""

ITEM_POPULARITY_SQL = f"""
WITH {_ITEM_COUNTS}
SELECT item_id, restaurant_id, lines, orders, units,
       CAST(rank() OVER (ORDER BY lines DESC) AS BIGINT) AS popularity_rank
FROM _item_counts
"""

TOP_ITEMS_PER_RESTAURANT_SQL = f"""
WITH {_ITEM_COUNTS},
r AS (
  SELECT c.restaurant_id, c.item_id, c.lines,
         row_number() OVER (PARTITION BY c.restaurant_id ORDER BY c.lines DESC, c.item_id) AS rk
  FROM _item_counts c WHERE c.restaurant_id IN (SELECT restaurant_id FROM restaurant))
SELECT restaurant_id, CAST(rk AS INTEGER) AS item_rank, item_id, lines FROM r WHERE rk <= 3
"""

DINER_ORDER_STATS_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT o.customer_id, count(*) AS orders, min(o.order_date) AS first_order,
       max(o.order_date) AS last_order,
       CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(20,2)) AS orders_value
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM food_order) o
JOIN current_totals t ON o.order_id = t.order_id
WHERE o.customer_id IN (SELECT customer_id FROM diner)
GROUP BY o.customer_id
"""

DAILY_ORDER_TOTALS_SQL = f"""
WITH {CURRENT_TOTALS_CTE},
lc AS (SELECT order_id, count(DISTINCT order_detail_id) AS n FROM order_line
       WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(o.order_date AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(lc.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(20,2)) AS order_value
FROM (SELECT DISTINCT order_id, order_date FROM food_order WHERE order_date IS NOT NULL) o
LEFT JOIN lc ON lc.order_id = o.order_id
JOIN current_totals t ON t.order_id = o.order_id
GROUP BY CAST(o.order_date AS DATE)
"""

CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
x AS (SELECT lower(rtrim(m.category)) AS category, m.item_id, l.order_detail_id, l.quantity,
             CAST(l.quantity AS DECIMAL(10,0)) * m.price AS amount
      FROM l JOIN menu_item m ON l.item_id = m.item_id)
SELECT category, count(DISTINCT item_id) AS items, count(DISTINCT order_detail_id) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN abs(amount) <= 99999999.99 THEN amount END) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE abs(amount) > 99999999.99) AS overflow_lines
FROM x GROUP BY category
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       lower(rtrim(payment_method)) AS payment_method,
       lower(rtrim(payment_status)) AS payment_status,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM payment GROUP BY ALL
"""

# Exact counts the sketches estimate.
EXACT_DISTINCT_DINERS_PER_RESTAURANT_SQL = """
SELECT m.restaurant_id, CAST(count(DISTINCT o.customer_id) AS DOUBLE) AS distinct_diners
FROM order_line l JOIN menu_item m ON l.item_id = m.item_id
JOIN food_order o ON l.order_id = o.order_id
WHERE m.restaurant_id IS NOT NULL AND o.customer_id IS NOT NULL
GROUP BY m.restaurant_id
"""

EXACT_DAILY_ACTIVE_DINERS_SQL = """
SELECT CAST(order_date AS DATE) AS day, CAST(count(DISTINCT customer_id) AS DOUBLE) AS active_diners
FROM food_order WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CAST(order_date AS DATE)
"""
