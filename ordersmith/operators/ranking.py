"""Ranks and top-k without funnelling a table or a hot group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a larger ``count_col``.

    Ties share a rank, as ``rank()`` over a global ordering would give, but
    the ordering is done on a histogram of the counts instead of the rows.
    The histogram has one row per distinct count; n distinct positive counts
    need at least n(n+1)/2 units behind them, so it has at most sqrt(2N) rows
    for N counted units and is safe to broadcast.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_col, (F.lit(1) + F.coalesce(F.sum("_n").over(larger), F.lit(0))).cast("long")
        .alias(rank_col))
    return df.join(F.broadcast(ranks), count_col)


def top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list, tie_col: str, k: int, rank_col: str,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, numbered 1..k in ``rank_col``.

    A group's rows are first split over ``salts`` sub-groups by a hash of
    ``tie_col`` and cut to k each, so even a group holding a third of all rows
    is ranked by many tasks; the final ranking sees at most ``k * salts`` rows
    per group.  ``order_cols`` must give a total order (end with a unique
    column) so the result is deterministic.
    """
    salt = F.pmod(F.xxhash64(tie_col), F.lit(salts))
    first = Window.partitionBy(group_col, "_salt").orderBy(*order_cols)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(group_col).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(
        F.col(rank_col) <= k)
