"""What is ordered together, and what is ordered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.lookback import with_previous
from ordersmith.operators.ranking import top_k_per_group
from ordersmith.operators.requests import parse_order_lines
from ordersmith.plans import ordering
from ordersmith.sources.snapshot import Tables, materialized, read_log, read_tables

COMPANIONS = 5


def items_ordered_together(t: Tables, k: int = COMPANIONS) -> DataFrame:
    """For each menu item, the ``k`` others found in most of the same orders.

    An item counts once per order.  ``share`` is the part of the item's orders
    that also hold the companion; equal companions are ranked by id.  Pairs are
    counted one way round, before any shuffle, and turned round afterwards, and
    an item on very many orders has its companions ranked in several tasks.
    """
    known = t.order_line.filter("order_id is not null").join(
        t.menu_item.select("item_id"), "item_id", "left_semi")
    held = materialized(known.select("order_id", "item_id").distinct())
    pairs = held.join(held.select("order_id", F.col("item_id").alias("companion_id")), "order_id").filter(
        "item_id < companion_id").groupBy("item_id", "companion_id").agg(
        F.count("*").alias("orders_together"))
    pairs = materialized(pairs)
    both = pairs.unionByName(pairs.select(
        F.col("companion_id").alias("item_id"), F.col("item_id").alias("companion_id"),
        "orders_together"))
    best = top_k_per_group(both, "item_id", [F.desc("orders_together"), F.asc("companion_id")],
                           "companion_id", k, "companion_rank")
    orders = held.groupBy("item_id").agg(F.count("*").alias("_orders"))
    return best.join(orders, "item_id").select(
        "item_id", "companion_rank", "companion_id", "orders_together",
        (F.col("orders_together") / F.col("_orders")).alias("share"))


def run_items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_ordered_together(read_tables(spark, data_dir))


def double_orders(t: Tables, requests: DataFrame) -> DataFrame:
    """Accepted order requests that repeat an earlier one of the same diner.

    Two requests are equal when their lines hold the same pairs of item and
    quantity, each equally often, in any order and however they are written.
    Each repeat names the latest equal request before it.
    """
    placed = ordering.decide_orders(t.diner, t.menu_item, requests, *ordering.id_starts(t)).filter(
        "order_id is not null and _lines > 0").select("seq", "order_id", "customer_id")
    baskets = parse_order_lines(requests).groupBy("seq").agg(F.sort_array(F.collect_list(
        F.struct("item_id", "quantity"))).alias("basket"))
    orders = materialized(placed.join(baskets, "seq").join(
        requests.select("seq", "requested_at"), "seq"))
    return with_previous(orders, ["customer_id", "basket"], "seq",
                         ["seq", "order_id", "requested_at"]).filter(
        "previous is not null").select(
        "seq", "order_id", F.col("previous.seq").alias("earlier_seq"),
        F.col("previous.order_id").alias("earlier_order_id"), "requested_at",
        F.col("previous.requested_at").alias("earlier_requested_at"))


def run_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_orders(read_tables(spark, data_dir), read_log(spark, data_dir, "order_request"))


# Reference SQL (DuckDB).

ITEMS_ORDERED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, item_id FROM order_line
              WHERE order_id IS NOT NULL AND item_id IN (SELECT item_id FROM menu_item)),
pairs AS (SELECT a.item_id, b.item_id AS companion_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL),
n AS (SELECT item_id, count(*) AS orders FROM held GROUP BY item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
                     ORDER BY orders_together DESC, companion_id) AS INTEGER) AS companion_rank,
       companion_id, orders_together, orders_together / orders AS share
FROM pairs JOIN n USING (item_id)
QUALIFY companion_rank <= 5
"""

DOUBLE_ORDERS_SQL = f"""
WITH placed AS ({ordering.PLACE_ORDERS_SQL}),
lines AS ({ordering.PARSE_ORDER_LINES_SQL}),
baskets AS (SELECT seq, list_sort(list(item_id || 'x' || quantity)) AS basket FROM lines GROUP BY seq),
orders AS (
  SELECT p.seq, p.order_id, r.requested_at,
         lag(p.seq) OVER w AS earlier_seq, lag(p.order_id) OVER w AS earlier_order_id,
         lag(r.requested_at) OVER w AS earlier_requested_at
  FROM placed p JOIN baskets b ON b.seq = p.seq JOIN order_request r ON r.seq = p.seq
  WHERE p.order_id IS NOT NULL
  WINDOW w AS (PARTITION BY r.customer_id, b.basket ORDER BY p.seq))
SELECT seq, order_id, earlier_seq, earlier_order_id, requested_at, earlier_requested_at
FROM orders WHERE earlier_seq IS NOT NULL
"""
