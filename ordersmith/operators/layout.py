"""Dealing large tables into parts that one task can hold.

Spark sizes the partitions of a shuffle by their compressed bytes.  Rows of a
few numbers take many times that once they are sorted or hashed, and grouping
them by a nearly unique key before the shuffle holds a whole file in memory
without making it smaller.  So large tables are dealt by their number of rows:
the memory of a task stays the same however large they grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_ROWS = 4_000_000   # up to here Spark chooses the parts
PART_ROWS = 500_000
RUN_BITS = 16


def part_count(rows: DataFrame) -> int | None:
    """How many parts to deal ``rows`` into; None leaves it to Spark.

    Never fewer than a shuffle has by default, or Spark would deal them again
    to join them.
    """
    n = rows.count()
    if n <= LARGE_ROWS:
        return None
    default = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-n // PART_ROWS))


def dealt(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` in one part; later steps by these keys stay there."""
    return rows.repartition(*keys) if parts is None else rows.repartition(parts, *keys)


def run_of(id_col: str) -> Column:
    """The run of neighbouring ids that an id is in.

    Lines of one order mostly share a run, while those of an order of very many
    lines fall into several and so into several tasks.
    """
    return F.shiftright(id_col, RUN_BITS)
