"""Placing orders from a log of order requests.

Each request names a diner and two comma-separated lists, items and
quantities, paired by position.  A request is all or nothing: every line must
be valid for the order to be placed.  The whole log is decided at once:

1. parse every request into lines inside its row (no shuffle);
2. join the lines to the menu for prices and fold each request's line checks
   into one verdict with a partial aggregate by ``seq``;
3. join the verdicts to the diner ids;
4. number accepted orders by ``seq``, and reserve a block of line ids per
   order sized by its line count, so line ids follow ``(seq, position)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import any_true, first_reason, line_amount, money_overflows, to_money
from ordersmith.operators.ids import assign_id_ranges, assign_ids, max_id
from ordersmith.operators.requests import latest_arrival, parse_order_lines, timestamp_literal
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.schema import ORDER_PLACED_MESSAGE
from ordersmith.sources.snapshot import Tables, materialized, new_work_folder, read_log, read_tables

OUTCOME_COLUMNS = ("seq", "order_id", "message", "reason")


def run_parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_lines(read_log(spark, data_dir, "order_request"))


def run_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New order ids for every order request, continuing after the highest stored one."""
    start = max_id(read_tables(spark, data_dir).food_order, "order_id") + 1
    requests = read_log(spark, data_dir, "order_request").select("seq")
    return assign_ids(requests, "new_id", start)


def priced_request_lines(requests: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Parsed lines with their price, known-item flag and exact amount."""
    items = menu_item.select("item_id", "price", F.lit(True).alias("_known"))
    return (
        parse_order_lines(requests)
        .join(items, "item_id", "left")
        .withColumn("_amount", line_amount("quantity", "price"))
    )


def decide_orders(diner: DataFrame, menu_item: DataFrame, requests: DataFrame,
                  order_start: int, line_start: int) -> DataFrame:
    """The verdict on every request.

    Returns ``seq, order_id, message, reason`` plus the request's
    ``customer_id``, and for an accepted order ``_first_line``, the first of
    the consecutive line ids reserved for it, and ``_lines``, their number.  First reason wins: ``unknown_customer``,
    ``bad_token``, ``bad_quantity``, ``unknown_item``, ``overflow`` (a line or
    the order's total beyond DECIMAL(10,2)).
    """
    lines = priced_request_lines(requests, menu_item)
    per_request = lines.groupBy("seq").agg(
        any_true(F.col("item_id").isNull() | F.col("quantity").isNull()).alias("_bad_token"),
        any_true(F.col("quantity") <= 0).alias("_bad_quantity"),
        any_true(F.col("item_id").isNotNull() & F.col("_known").isNull()).alias("_unknown_item"),
        any_true(money_overflows("_amount")).alias("_line_overflow"),
        F.sum("_amount").alias("_total"),
        F.count(F.lit(1)).alias("_lines"),
    )
    diners = diner.select("customer_id", F.lit(True).alias("_diner")).distinct()
    verdict = (
        requests.select("seq", "customer_id")
        .join(per_request, "seq", "left")
        .join(diners, "customer_id", "left")
        .withColumn("reason", first_reason(
            (F.col("_diner").isNull(), "unknown_customer"),
            (F.col("_bad_token"), "bad_token"),
            (F.col("_bad_quantity"), "bad_quantity"),
            (F.col("_unknown_item"), "unknown_item"),
            (F.col("_line_overflow") | money_overflows("_total"), "overflow"),
        ))
    )
    accepted = verdict.filter(F.col("reason").isNull()).select(
        "seq", F.coalesce(F.col("_lines"), F.lit(0)).alias("_lines"))
    numbered = assign_id_ranges(assign_ids(accepted, "order_id", order_start),
                                "_first_line", line_start, "_lines")
    return verdict.join(numbered.select("seq", "order_id", "_first_line"), "seq", "left").select(
        "seq", "order_id",
        F.when(F.col("order_id").isNotNull(), F.lit(ORDER_PLACED_MESSAGE)).alias("message"),
        "reason", "customer_id", "_first_line",
        F.coalesce(F.col("_lines"), F.lit(0)).alias("_lines"),
    )


def new_rows(accepted: DataFrame, lines: DataFrame, as_of: datetime
             ) -> tuple[DataFrame, DataFrame]:
    """The pending orders and the priced lines of the accepted requests."""
    orders = accepted.select(
        "order_id", "customer_id", timestamp_literal(as_of).alias("order_date"),
        F.lit("pending").alias("status"), F.lit(None).cast("decimal(10,2)").alias("total_amount"))
    new_lines = lines.join(accepted.select("seq", "order_id", "_first_line"), "seq").select(
        (F.col("_first_line") + F.col("line_no") - 1).alias("order_detail_id"),
        "order_id", "item_id", "quantity", to_money("_amount").alias("subtotal"))
    return orders, new_lines


def apply_order_outcomes(tables: Tables, requests: DataFrame, decided: DataFrame,
                         as_of: datetime) -> JobResult:
    """Append the orders and lines ``decided`` accepted; refresh amounts if any.

    Only accepted requests are parsed again, inside their rows, to rebuild
    their lines.
    """
    accepted = decided.filter(F.col("order_id").isNotNull())
    outcomes = decided.select(*OUTCOME_COLUMNS)
    rejected = rejected_requests(requests, decided)
    if accepted.limit(1).count() == 0:
        return JobResult(outcomes, rejected, tables)
    lines = priced_request_lines(requests.join(accepted.select("seq"), "seq", "left_semi"),
                                 tables.menu_item)
    orders, new_lines = new_rows(accepted, lines, as_of)
    grown = tables.with_tables(
        food_order=tables.food_order.unionByName(orders),
        order_line=tables.order_line.unionByName(new_lines),
    )
    return JobResult(outcomes, rejected, grown, refresh=True)


def id_starts(tables: Tables) -> tuple[int, int]:
    """The next order id and the next line id."""
    return (max_id(tables.food_order, "order_id") + 1,
            max_id(tables.order_line, "order_detail_id") + 1)


def place_orders(tables: Tables, requests: DataFrame, as_of: datetime) -> JobResult:
    """Decide every order request and append the accepted orders with their lines."""
    order_start, line_start = id_starts(tables)
    decided = decide_orders(tables.diner, tables.menu_item, requests, order_start,
                            line_start).transform(materialized)
    return apply_order_outcomes(tables, requests, decided, as_of)


def run_place_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: datetime | None = None) -> DataFrame:
    """Write the new tables, the receipts and the rejected requests.

    ``as_of`` dates the new orders; by default it is the arrival time of the
    latest request in the log.  Verdicts are written first, so appending and
    refreshing read them instead of deciding again.
    """
    tables = read_tables(spark, data_dir)
    requests = read_log(spark, data_dir, "order_request")
    as_of = as_of or latest_arrival(requests, "requested_at")
    out = out_dir or new_work_folder(spark, "place_orders")
    order_start, line_start = id_starts(tables)
    decide_orders(tables.diner, tables.menu_item, requests, order_start, line_start).write.mode(
        "overwrite").parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    return write_result(spark, apply_order_outcomes(tables, requests, decided, as_of), out,
                        "receipts")


# Reference SQL (DuckDB).

PARSE_ORDER_LINES_SQL = """
WITH s AS (
  SELECT seq, string_split(item_ids, ',') AS i, string_split(quantities, ',') AS q
  FROM order_request WHERE item_ids IS NOT NULL AND quantities IS NOT NULL),
p AS (
  SELECT seq, k, i[k] AS it, q[k] AS qt
  FROM (SELECT seq, i, q, unnest(range(1, least(len(i), len(q)) + 1)) AS k FROM s))
SELECT seq, CAST(k AS INTEGER) AS line_no,
       CASE WHEN regexp_full_match(it, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(it) AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(qt, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(qt) AS INTEGER) END AS quantity
FROM p
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(order_id), 0) FROM food_order) + row_number() OVER (ORDER BY seq) AS new_id
FROM order_request
"""

PLACE_ORDERS_SQL = f"""
WITH lines AS ({PARSE_ORDER_LINES_SQL}),
priced AS (
  SELECT l.seq, l.item_id, l.quantity, m.item_id AS known,
         CAST(l.quantity AS DECIMAL(10,0)) * m.price AS amount
  FROM lines l LEFT JOIN menu_item m ON l.item_id = m.item_id),
per AS (
  SELECT seq,
         bool_or(item_id IS NULL OR quantity IS NULL) AS bad_token,
         bool_or(coalesce(quantity <= 0, false)) AS bad_quantity,
         bool_or(item_id IS NOT NULL AND known IS NULL) AS unknown_item,
         bool_or(coalesce(abs(amount) > 99999999.99, false)) AS line_overflow,
         sum(amount) AS total
  FROM priced GROUP BY seq),
v AS (
  SELECT r.seq,
         CASE WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM diner WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
              WHEN coalesce(p.bad_token, false) THEN 'bad_token'
              WHEN coalesce(p.bad_quantity, false) THEN 'bad_quantity'
              WHEN coalesce(p.unknown_item, false) THEN 'unknown_item'
              WHEN coalesce(p.line_overflow, false) OR coalesce(abs(p.total) > 99999999.99, false)
                THEN 'overflow' END AS reason
  FROM order_request r LEFT JOIN per p ON p.seq = r.seq)
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(order_id), 0) FROM food_order)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS order_id,
       CASE WHEN reason IS NULL THEN '{ORDER_PLACED_MESSAGE}' END AS message,
       reason
FROM v
"""
