"""Every version that an order line had while the change log was applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.ids import max_id
from ordersmith.operators.lookback import with_position, with_previous
from ordersmith.plans import line_changes
from ordersmith.sources.snapshot import Tables, materialized, read_log, read_tables

VALUES = ("order_id", "item_id", "quantity")
# Sorts before every change; its negative is a number too.
AS_STORED = -(2**62)


def order_line_history(tables: Tables, changes: DataFrame) -> DataFrame:
    """The versions of all order lines, numbered per line from 1.

    ``from_seq`` is the change that began a version, NULL for a line as
    stored; ``to_seq`` the update or delete that ended it, NULL if it stands.
    Rejected changes leave no trace.  Only lines that a change touches are put
    in order, and in buckets, so one that a large part of the log changes
    does not fill a task.
    """
    decided = materialized(line_changes.decide_line_changes(
        tables, changes, max_id(tables.order_line, "order_detail_id") + 1))
    applied = decided.filter("reason is null").select(
        "order_detail_id", *[F.col(f"_{v}").alias(v) for v in VALUES],
        F.col("seq").alias("from_seq"), (F.col("_op") == "delete").alias("gone"))
    stored = distinct_rows(tables.order_line, "order_line").select("order_detail_id", *VALUES)
    nothing = F.lit(None).cast("long")
    events = (
        stored.join(applied, "order_detail_id", "left_semi")
        .withColumns({"from_seq": nothing, "gone": F.lit(False)}).unionByName(applied)
        .withColumn("at", F.coalesce("from_seq", F.lit(AS_STORED))).withColumn("back", -F.col("at"))
    )
    numbered = with_position(events, ["order_detail_id"], "at", "version")
    # Seen backwards, the change before a version is the one that ended it.
    touched = with_previous(numbered, ["order_detail_id"], "back", ["from_seq"]).filter(
        ~F.col("gone")).withColumn("to_seq", F.col("previous.from_seq"))
    untouched = stored.join(applied, "order_detail_id", "left_anti").withColumns(
        {"version": F.lit(1).cast("long"), "from_seq": nothing, "to_seq": nothing})
    columns = ("order_detail_id", "version", *VALUES, "from_seq", "to_seq")
    return touched.select(*columns).unionByName(untouched.select(*columns))


def run_order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_line_history(read_tables(spark, data_dir), read_log(spark, data_dir, "line_change"))


# Reference SQL (DuckDB).

ORDER_LINE_HISTORY_SQL = f"""
WITH outcomes AS ({line_changes.APPLY_LINE_CHANGES_SQL}),
events AS (
  SELECT order_detail_id, order_id, item_id, quantity, NULL AS from_seq, '' AS o
  FROM (SELECT DISTINCT * FROM order_line)
  UNION ALL
  SELECT a.order_detail_id, c.order_id, c.item_id, c.quantity, c.seq, lower(rtrim(c.op))
  FROM outcomes a JOIN line_change c USING (seq) WHERE a.reason IS NULL),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(from_seq) OVER w AS to_seq
  FROM events WINDOW w AS (PARTITION BY order_detail_id ORDER BY from_seq NULLS FIRST))
SELECT order_detail_id, version, order_id, item_id, quantity, from_seq, to_seq
FROM versions WHERE o <> 'delete'
"""
