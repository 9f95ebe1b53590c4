"""Applying a log of order-line inserts, updates and deletes.

The changes apply in ``seq`` order, but only one rule depends on earlier
changes: an update or delete must name a stored line that no earlier change
deleted.  A delete of a stored line can fail on nothing else, so a line is
gone from the first delete that names it.  With that time per line (a
``min(seq)`` aggregate) every change is judged independently, and the final
value of an updated line is its last applied update (a ``max_by``
aggregate).  Both aggregates combine on the map side, so a line changed by a
fifth of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import first_reason, line_amount, money_overflows, text_key
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.ids import assign_ids, max_id
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.operators.pricing import LINE_COLUMNS
from ordersmith.sources.snapshot import Tables, materialized, new_work_folder, read_log, read_tables

OPS = ("insert", "update", "delete")
OUTCOME_COLUMNS = ("seq", "order_detail_id", "reason")
GONE = "gone"


def judge_alone(tables: Tables, changes: DataFrame) -> DataFrame:
    """``changes`` plus ``_op`` and ``_own``: why a change fails whatever the others are, or null.

    Whether its line is still there is left open, as is ``bad_op``.
    """
    op = text_key("op")
    orders = tables.rows("food_order").select("order_id", F.lit(True).alias("_order"))
    items = tables.menu_item.select("item_id", "price", F.lit(True).alias("_item"))
    writes = F.col("_op").isin("insert", "update")
    return (
        changes.withColumn("_op", F.when(op.isin(*OPS), op))
        .join(orders, "order_id", "left").join(items, "item_id", "left")
        .withColumn("_own", first_reason(
            (writes & (F.col("order_id").isNull() | F.col("item_id").isNull()
                       | F.col("quantity").isNull()), "missing_value"),
            (writes & (F.col("quantity") <= 0), "bad_quantity"),
            (writes & F.col("_order").isNull(), "unknown_order"),
            (writes & F.col("_item").isNull(), "unknown_item"),
            (writes & money_overflows(line_amount("quantity", "price")), "overflow")))
        .select(*changes.columns, "_op", "_own")
    )


def decide_line_changes(tables: Tables, changes: DataFrame, line_start: int,
                        present: DataFrame | None = None) -> DataFrame:
    """``seq, order_detail_id, reason`` for every change, plus ``_op`` and the row.

    ``present`` lists the ids of the stored lines still present (default:
    every stored line); lines inserted by the log itself cannot be named.
    First reason wins: ``bad_op``, ``unknown_line``, ``missing_value``,
    ``bad_quantity``, ``unknown_order``, ``unknown_item``, ``overflow``.
    Applied inserts get consecutive ids from ``line_start`` in ``seq`` order.
    """
    if present is None:
        present = tables.rows("order_line").select("order_detail_id")
    judged = judge_alone(tables, changes)
    names = F.col("_op").isin("update", "delete")
    first_delete = (
        judged.filter((F.col("_op") == "delete") & F.col("order_detail_id").isNotNull())
        .groupBy("order_detail_id").agg(F.min("seq").alias("_deleted_at"))
    )
    lines = (present.select("order_detail_id", F.lit(True).alias("_present"))
             .join(first_delete, "order_detail_id", "left")
             .withColumnRenamed("order_detail_id", "_line"))
    judged = judged.withColumn("_line", F.when(names, F.col("order_detail_id"))).join(
        lines, "_line", "left")
    gone = F.col("_present").isNull() | (F.col("seq") > F.col("_deleted_at"))
    judged = judged.withColumn("reason", F.coalesce(first_reason(
        (F.col("_op").isNull(), "bad_op"),
        (names & (F.col("_line").isNull() | gone), "unknown_line")), F.col("_own")))
    inserted = assign_ids(
        judged.filter(F.col("reason").isNull() & (F.col("_op") == "insert")).select("seq"),
        "_new_line", line_start)
    return judged.join(inserted, "seq", "left").select(
        "seq",
        F.when(F.col("reason").isNull(), F.coalesce("_new_line", "_line")).alias(
            "order_detail_id"),
        "reason", "_op", F.col("order_id").alias("_order_id"), F.col("item_id").alias("_item_id"),
        F.col("quantity").alias("_quantity"),
    )


def lines_before(order_line: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored lines that ``changes`` name, as earlier changes left them.

    ``earlier`` is what those left for the line: ``GONE``, or its order, item
    and quantity as JSON; null when the line is still as stored.
    """
    named = changes.filter(F.col("order_detail_id").isNotNull()).groupBy("order_detail_id").agg(
        F.max("earlier").alias("earlier"))
    now = F.from_json("earlier", "order_id long, item_id long, quantity int")
    return (
        distinct_rows(order_line.join(named, "order_detail_id"), "order_line")
        .filter(F.col("earlier").isNull() | (F.col("earlier") != GONE))
        .select("order_detail_id", *[
            F.when(F.col("earlier").isNull(), F.col(c)).otherwise(now[c]).alias(c)
            for c in ("order_id", "item_id", "quantity")], "subtotal")
    )


def changed_lines(order_line: DataFrame, decided: DataFrame) -> DataFrame:
    """The line table after the applied changes (subtotals not yet derived)."""
    return change_lines(distinct_rows(order_line, "order_line"), decided)


def change_lines(lines: DataFrame, decided: DataFrame) -> DataFrame:
    """:func:`changed_lines` for lines without copies."""
    applied = decided.filter(F.col("reason").isNull())
    deleted = applied.filter(F.col("_op") == "delete").select("order_detail_id")
    updates = (
        applied.filter(F.col("_op") == "update").groupBy("order_detail_id")
        .agg(F.max_by(F.struct("_order_id", "_item_id", "_quantity"), "seq").alias("_u"))
    )
    lines = (
        lines.join(deleted, "order_detail_id", "left_anti")
        .join(updates, "order_detail_id", "left")
        .select(
            "order_detail_id",
            F.coalesce("_u._order_id", "order_id").alias("order_id"),
            F.when(F.col("_u").isNotNull(), F.col("_u._item_id")).otherwise(
                F.col("item_id")).alias("item_id"),
            F.when(F.col("_u").isNotNull(), F.col("_u._quantity")).otherwise(
                F.col("quantity")).alias("quantity"),
            "subtotal",
        )
    )
    inserts = applied.filter(F.col("_op") == "insert").select(
        "order_detail_id", F.col("_order_id").alias("order_id"),
        F.col("_item_id").alias("item_id"), F.col("_quantity").alias("quantity"),
        F.lit(None).cast("decimal(10,2)").alias("subtotal"))
    return lines.unionByName(inserts).select(*LINE_COLUMNS)


def apply_line_changes(tables: Tables, changes: DataFrame) -> JobResult:
    """Apply the whole log; amounts are refreshed once, even if nothing applied."""
    decided = decide_line_changes(
        tables, changes, max_id(tables.order_line, "order_detail_id") + 1).transform(materialized)
    return apply_decided(tables, changes, decided)


def apply_decided(tables: Tables, changes: DataFrame, decided: DataFrame) -> JobResult:
    return JobResult(
        outcomes=decided.select(*OUTCOME_COLUMNS),
        rejected=rejected_requests(changes, decided),
        tables=tables.with_tables(single=frozenset({"order_line"}), order_line=change_lines(
            tables.rows("order_line"), decided)),
        refresh=True,
    )


def run_apply_line_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Write the changed and refreshed tables, the outcomes and the rejected changes."""
    tables = read_tables(spark, data_dir)
    changes = read_log(spark, data_dir, "line_change")
    out = out_dir or new_work_folder(spark, "apply_line_changes")
    start = max_id(tables.order_line, "order_detail_id") + 1
    decide_line_changes(tables, changes, start).write.mode("overwrite").parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    return write_result(spark, apply_decided(tables, changes, decided), out, "outcomes")


# Reference SQL (DuckDB).

APPLY_LINE_CHANGES_SQL = """
WITH c AS (
  SELECT *, CASE WHEN lower(rtrim(op)) IN ('insert', 'update', 'delete') THEN lower(rtrim(op)) END AS o
  FROM line_change),
stored AS (SELECT DISTINCT order_detail_id FROM order_line),
del AS (SELECT order_detail_id, min(seq) AS deleted_at FROM c
        WHERE o = 'delete' AND order_detail_id IS NOT NULL GROUP BY order_detail_id),
j AS (
  SELECT c.seq, c.o, c.order_detail_id,
    CASE
      WHEN c.o IS NULL THEN 'bad_op'
      WHEN c.o IN ('update', 'delete') AND (c.order_detail_id IS NULL
           OR c.order_detail_id NOT IN (SELECT order_detail_id FROM stored)
           OR c.seq > coalesce((SELECT deleted_at FROM del WHERE del.order_detail_id = c.order_detail_id), c.seq))
        THEN 'unknown_line'
      WHEN c.o <> 'delete' AND (c.order_id IS NULL OR c.item_id IS NULL OR c.quantity IS NULL)
        THEN 'missing_value'
      WHEN c.o <> 'delete' AND c.quantity <= 0 THEN 'bad_quantity'
      WHEN c.o <> 'delete' AND c.order_id NOT IN (SELECT order_id FROM food_order WHERE order_id IS NOT NULL)
        THEN 'unknown_order'
      WHEN c.o <> 'delete' AND m.item_id IS NULL THEN 'unknown_item'
      WHEN c.o <> 'delete' AND abs(CAST(c.quantity AS DECIMAL(10,0)) * m.price) > 99999999.99
        THEN 'overflow'
    END AS reason
  FROM c LEFT JOIN menu_item m ON c.item_id = m.item_id)
SELECT seq,
  CASE WHEN reason IS NOT NULL THEN NULL
       WHEN o = 'insert' THEN (SELECT coalesce(max(order_detail_id), 0) FROM order_line)
            + row_number() OVER (PARTITION BY reason IS NULL AND o = 'insert' ORDER BY seq)
       ELSE order_detail_id END AS order_detail_id,
  reason
FROM j
"""
