"""The row before each row of a group, also for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20


def with_previous(rows: DataFrame, group: list[str], order: str, values: list[str],
                  bits: int = BUCKET_BITS) -> DataFrame:
    """``rows`` with ``previous``: the ``values`` of the row of the same group before each.

    ``order`` is a whole number, unique within a group; ``previous`` is null
    for a group's first row.  A window over whole groups would sort a hot one
    in a single task.  So rows look back within buckets of ``2**bits`` numbers,
    and a bucket's first row takes the last one of the bucket before, found
    among one row per group and bucket.
    """
    here = F.struct(*values)
    bucketed = rows.withColumn("_bucket", F.shiftright(order, bits))
    keys = [*group, "_bucket"]
    across = Window.partitionBy(*group).orderBy("_bucket")
    lasts = bucketed.groupBy(*keys).agg(
        F.min(order).alias("_first"), F.max_by(here, order).alias("_last")).withColumn(
        "_before", F.lag("_last").over(across)).filter(F.col("_before").isNotNull()).select(
        *[F.col(g).alias(f"_of_{i}") for i, g in enumerate(group)],
        F.col("_first").alias("_at"), "_before")
    within = bucketed.withColumn("previous", F.lag(here).over(
        Window.partitionBy(*keys).orderBy(order)))
    same = F.col(order) == F.col("_at")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{i}"))
    return within.join(lasts, same, "left").select(
        *rows.columns, F.coalesce("previous", "_before").alias("previous"))


def with_position(rows: DataFrame, group: list[str], order: str, name: str,
                  bits: int = BUCKET_BITS) -> DataFrame:
    """``rows`` with ``name``: the place of each row in its group by ``order``, from 1.

    Rows are counted in the same buckets as in :func:`with_previous`; one row
    per group and bucket says how many came before it.
    """
    bucketed = rows.withColumn("_bucket", F.shiftright(order, bits))
    keys = [*group, "_bucket"]
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    here = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return bucketed.withColumn("_here", here).join(starts, keys).select(
        *rows.columns, (F.col("_start") + F.col("_here")).alias(name))
