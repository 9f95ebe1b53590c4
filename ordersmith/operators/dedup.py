"""Collapsing exact repeated rows of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordersmith.schema import COPIED_TABLES, PRIMARY_KEY


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """One copy of every row of a stored table.

    Orders and order lines may be exported twice; copies share their id, so
    collapsing on the id keeps one copy.  The aggregate combines copies on the
    map side before the shuffle (a hot id costs one row per task), and the
    result is hash-partitioned on the id, which later joins and aggregates on
    that id reuse.  The other tables never repeat an id and pass unchanged.
    """
    if table in COPIED_TABLES:
        return df.dropDuplicates([PRIMARY_KEY[table]])
    return df


def exact_distinct(df: DataFrame, table: str) -> DataFrame:
    """One copy of every exact repeated row, comparing all columns.

    Unlike :func:`distinct_rows` this keeps two rows that share an id but
    differ elsewhere, so a repeated key is still visible to the key checks.
    """
    if table in COPIED_TABLES:
        return df.distinct()
    return df
