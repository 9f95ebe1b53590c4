"""Consecutive surrogate ids in arrival order, independent of partitioning.

``row_number()`` over a window without ``PARTITION BY`` moves every row into a
single task.  Instead rows are grouped into buckets of consecutive ``seq``
values (``seq >> bits``): each bucket holds at most ``2**bits`` rows because
``seq`` is unique, the per-bucket counts form a small table (one row per
non-empty bucket) whose running sum gives each bucket's offset, and a
``row_number`` inside each bucket finishes the numbering.  The result is a
pure function of the rows, so it is the same under any partitioning, and a
recomputed task produces the same ids.

The offset table has one row per non-empty bucket: about N / 2**20 rows for a
dense log of N rows, but up to N for widely spaced numbers such as times.  So
its running sum is itself taken in two levels, within ranges of 2**22 buckets
and over the ranges, and no task sorts more than 2**22 rows however the
numbers are spread.  The table is joined back on the bucket, and adaptive
execution turns that join into a broadcast if its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 20
RANGE_BITS = 22


def _bucketed(rows: DataFrame, order_col: str, bits: int) -> DataFrame:
    return rows.withColumn("_bucket", F.shiftright(F.col(order_col), bits))


def _offsets(bucketed: DataFrame, weight: Column) -> DataFrame:
    """Per bucket, the total weight of all earlier buckets."""
    sizes = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_size")).withColumn(
        "_range", F.shiftright("_bucket", RANGE_BITS))

    def earlier(window) -> Column:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_size").over(before), F.lit(0))

    ranges = sizes.groupBy("_range").agg(F.sum("_size").alias("_size")).select(
        "_range", earlier(Window.orderBy("_range")).alias("_start"))
    return sizes.join(ranges, "_range").select("_bucket", (F.col("_start") + earlier(
        Window.partitionBy("_range").orderBy("_bucket"))).cast("long").alias("_offset"))


def assign_ids(
    rows: DataFrame,
    id_col: str,
    start: Column | int,
    order_col: str = "seq",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``id_col`` = start + the number of rows with a smaller ``order_col``.

    ``order_col`` must be unique.  ``start`` may be a literal or a column (for
    example one taken from a one-row aggregate joined onto the rows).
    """
    return assign_id_ranges(rows, id_col, start, weight=None, order_col=order_col, bits=bits)


def assign_id_ranges(
    rows: DataFrame,
    id_col: str,
    start: Column | int,
    weight: str | Column | None,
    order_col: str = "seq",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``id_col`` = start + total ``weight`` of the rows with a smaller ``order_col``.

    With a weight of n a row reserves n consecutive ids starting at ``id_col``
    (an order request reserving ids for its n lines).  Without a weight every
    row counts 1.
    """
    w = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight).cast("long")
    start_col = F.lit(start).cast("long") if isinstance(start, int) else start.cast("long")
    b = _bucketed(rows, order_col, bits).withColumn("_w", w)
    offsets = _offsets(b, F.col("_w"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = b.join(offsets, "_bucket").withColumn(
        id_col,
        start_col + F.col("_offset") + F.coalesce(F.sum("_w").over(within), F.lit(0)).cast("long"),
    )
    return out.drop("_bucket", "_offset", "_w")


def max_id(df: DataFrame, id_col: str) -> int:
    """Highest stored id, or 0 for an empty table (ids start at 1)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
