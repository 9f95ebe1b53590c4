"""Building blocks of the request jobs: list parsing, defaults, arrival time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import integer_token
from ordersmith.schema import DATE_DEFAULTS, DEFAULT_STATUS, STATUS_DEFAULTS


def parse_order_lines(requests: DataFrame) -> DataFrame:
    """Pair the item and quantity lists of each request by position.

    ``item_ids`` and ``quantities`` are comma-separated; empty tokens are kept
    (an empty string is one empty token).  The k-th item pairs with the k-th
    quantity up to the shorter list; surplus tokens are dropped.  A NULL list
    gives no lines.  Returns ``seq, line_no, item_id, quantity`` with NULL
    where a token is not an integer of the column's width.  Everything happens
    inside the row (split, zip, explode): no shuffle.
    """
    items = F.split(F.col("item_ids"), ",", -1)
    qtys = F.split(F.col("quantities"), ",", -1)
    pairs = F.slice(F.arrays_zip(items.alias("i"), qtys.alias("q")), 1,
                    F.least(F.size(items), F.size(qtys)))
    return (
        requests.filter(F.col("item_ids").isNotNull() & F.col("quantities").isNotNull())
        .select("seq", F.posexplode(pairs).alias("_pos", "_pair"))
        .select(
            "seq",
            (F.col("_pos") + 1).cast("int").alias("line_no"),
            integer_token(F.col("_pair.i"), "bigint").alias("item_id"),
            integer_token(F.col("_pair.q"), "int").alias("quantity"),
        )
    )


def timestamp_literal(value: datetime) -> Column:
    """A zoneless timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def apply_defaults(rows: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Add the defaulted columns a batch for ``table`` omits.

    A default applies only to an omitted column: a supplied column is kept as
    given, explicit NULLs included.  Status defaults to ``pending`` and the
    date column to ``as_of``.
    """
    out = rows
    status = STATUS_DEFAULTS.get(table)
    if status and status not in rows.columns:
        out = out.withColumn(status, F.lit(DEFAULT_STATUS))
    date = DATE_DEFAULTS.get(table)
    if date and date not in rows.columns:
        out = out.withColumn(date, timestamp_literal(as_of))
    return out


def latest_arrival(log: DataFrame, time_col: str) -> datetime:
    """The arrival time of the latest request of a log: a batch's default ``as_of``."""
    value = log.agg(F.max(time_col)).first()[0]
    return value if value is not None else datetime(1970, 1, 1)
