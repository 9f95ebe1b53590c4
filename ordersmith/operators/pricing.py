"""Derived amounts: line subtotals and order totals.

The database derives both with a trigger on order lines: after any line
change it reprices *every* line at the item's current price and sets *every*
order's total to the sum of its subtotals.  Here that is one join of lines to
menu items and one aggregate of lines per order, computed for the whole table
at once.

Money stays decimal throughout.  ``quantity * price`` is computed in a
decimal wide enough never to overflow and cast back to DECIMAL(10,2) only when
it fits; a value that does not fit becomes NULL and is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import line_amount, money_overflows, to_money
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.layout import dealt, run_of
from ordersmith.schema import COPIED_TABLES, MONEY, STORED_SCHEMAS
from ordersmith.sources.snapshot import Tables

LINE_COLUMNS = STORED_SCHEMAS["order_line"].fieldNames()
ORDER_COLUMNS = STORED_SCHEMAS["food_order"].fieldNames()


def price_lines(order_line: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Price every line whose item exists at that item's current price.

    Returns ``order_detail_id, order_id, subtotal, overflow``; lines with a
    NULL or unknown item are left out, and stored subtotals are ignored.
    """
    lines = distinct_rows(order_line, "order_line")
    priced = lines.join(menu_item.select("item_id", "price"), "item_id")
    amount = line_amount("quantity", "price")
    return priced.select(
        "order_detail_id",
        "order_id",
        to_money(amount).alias("subtotal"),
        money_overflows(amount).alias("overflow"),
    )


def reprice_lines(order_line: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Every line with its subtotal recomputed at current prices, plus ``overflow``.

    A line whose item is NULL or unknown keeps its stored subtotal; a NULL
    quantity or price gives NULL; a product that does not fit gives NULL and
    ``overflow`` true.
    """
    return reprice(distinct_rows(order_line, "order_line"), menu_item)


def reprice(lines: DataFrame, menu_item: DataFrame) -> DataFrame:
    """:func:`reprice_lines` for lines without copies."""
    items = menu_item.select("item_id", "price", F.lit(True).alias("_known"))
    joined = lines.join(items, "item_id", "left")
    amount = line_amount("quantity", "price")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        "order_detail_id", "order_id", "item_id", "quantity",
        F.when(known, to_money(amount)).otherwise(F.col("subtotal")).alias("subtotal"),
        (known & money_overflows(amount)).alias("overflow"),
    )


def orders_with_totals(food_order: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct order with its total derived from ``lines``.

    ``lines`` holds distinct lines with ``order_id, subtotal`` and optionally
    a per-line ``overflow`` flag.  ``total_amount`` is the sum of the subtotals with
    NULLs ignored, 0.00 for an order without lines, and NULL with ``overflow``
    true when a line or the sum does not fit.  Lines of unknown orders are
    ignored.  ``stored_total`` keeps the total as it was stored and
    ``item_count`` is the number of lines, so a report needs one pass over
    the orders and one over the lines.
    """
    if "overflow" not in lines.columns:
        lines = lines.withColumn("overflow", F.lit(False))
    return with_amounts(distinct_rows(food_order, "food_order"), line_amounts(lines))


def line_amounts(lines: DataFrame, sign: int = 1, by: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """What ``lines`` (order_id, subtotal, overflow) add to each order's amount.

    ``amount`` is the sum of their subtotals, ``unfit`` the number of lines
    whose amount does not fit, ``lines`` their number.  Such rows can be added
    up: with ``sign`` -1 they take lines away that changed or went.
    """
    return lines.filter(F.col("order_id").isNotNull()).groupBy(*by).agg(
        (F.sum("subtotal") * sign).cast("decimal(38,2)").alias("amount"),
        (F.count_if("overflow") * sign).alias("unfit"),
        (F.count(F.lit(1)) * sign).alias("lines"))


def added_amounts(amounts: DataFrame) -> DataFrame:
    """One row per order from any number of :func:`line_amounts`."""
    return amounts.groupBy("order_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum("unfit").alias("unfit"),
        F.sum("lines").alias("lines"))


def dealt_amounts(lines: DataFrame, parts: int | None) -> DataFrame:
    """:func:`line_amounts` of lines with ids, dealt into ``parts`` if there are many.

    Lines are added up within runs of ids first, so no task holds all lines of
    an order of very many.
    """
    if parts is None:
        return line_amounts(lines)
    by = ("order_id", "_run")
    runs = lines.filter(F.col("order_id").isNotNull()).withColumn("_run", run_of("order_detail_id"))
    return added_amounts(dealt(line_amounts(dealt(runs, parts, *by), by=by), parts, "order_id"))


def orders_with_amounts(food_order: DataFrame, amounts: DataFrame) -> DataFrame:
    """:func:`orders_with_totals` from one row of amounts per order."""
    return with_amounts(distinct_rows(food_order, "food_order"), amounts)


def with_amounts(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    """:func:`orders_with_amounts` for orders without copies."""
    joined = orders.join(amounts, "order_id", "left")
    overflow = F.coalesce(F.col("unfit") > 0, F.lit(False)) | money_overflows("amount")
    total = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "order_id", "customer_id", "order_date", "status",
        F.when(~overflow, total.try_cast(MONEY)).alias("total_amount"),
        F.col("total_amount").alias("stored_total"),
        overflow.alias("overflow"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("item_count"),
    )


def totals_from_lines(food_order: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, total_amount, overflow`` for every distinct order."""
    return orders_with_totals(food_order, lines).select("order_id", "total_amount", "overflow")


def order_totals(food_order: DataFrame, order_line: DataFrame) -> DataFrame:
    """Each order's total from its lines' *stored* subtotals (lines not repriced)."""
    lines = distinct_rows(order_line, "order_line").select("order_id", "subtotal")
    return totals_from_lines(food_order, lines)


def current_orders(tables: Tables) -> DataFrame:
    """Every order with its total at current prices, as :func:`orders_with_totals` gives it."""
    return orders_with_totals(
        tables.food_order, reprice(tables.rows("order_line"), tables.menu_item))


@dataclass(frozen=True)
class Refreshed:
    tables: Tables
    totals: DataFrame  # order_id, total_amount, overflow


def refresh_amounts(tables: Tables) -> Refreshed:
    """Reprice every line and recompute every order's total (lazy plan).

    Running it on its own output gives the same tables: repricing uses only
    quantities and current prices, and lines of unknown items keep the
    subtotal they already have.
    """
    lines = reprice(tables.rows("order_line"), tables.menu_item)
    orders = with_amounts(tables.rows("food_order"), line_amounts(lines))
    return Refreshed(
        tables.with_tables(single=COPIED_TABLES, order_line=lines.select(*LINE_COLUMNS),
                           food_order=orders.select(*ORDER_COLUMNS)),
        orders.select("order_id", "total_amount", "overflow"),
    )
