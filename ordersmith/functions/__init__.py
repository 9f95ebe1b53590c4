"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.schema import MONEY, MONEY_LIMIT

# A list token converts to an integer when it is spaces, an optional sign,
# ASCII digits and spaces, nothing else.
INTEGER_TOKEN = r"^ *[+-]?[0-9]+ *\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Comparison key for emails and labels: case and trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))


def label_in(c: str | Column, labels: Iterable[str]) -> Column:
    """True when the label is in the list, ignoring case and trailing spaces.

    NULL stays NULL, so a check written as ``~label_in(...)`` passes NULLs.
    """
    return text_key(c).isin([label.lower() for label in labels])


def char_length(c: str | Column) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.char_length(F.rtrim(col(c)))


def too_long(c: str | Column, limit: int) -> Column:
    """True when the text exceeds its declared length; NULL passes (False)."""
    return F.coalesce(char_length(c) > F.lit(limit), F.lit(False))


def money_fits(c: str | Column) -> Column:
    """True when a value fits DECIMAL(10,2); NULL for NULL."""
    return F.abs(col(c)) <= F.lit(MONEY_LIMIT)


def money_overflows(c: str | Column) -> Column:
    """True when a non-NULL value does not fit DECIMAL(10,2)."""
    return F.coalesce(~money_fits(c), F.lit(False))


def to_money(c: str | Column) -> Column:
    """Cast to DECIMAL(10,2) when it fits, else NULL (never raises)."""
    return F.when(money_fits(c), col(c).try_cast(MONEY))


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Exact quantity times price, in a decimal wide enough never to overflow."""
    return col(quantity).cast("decimal(10,0)") * col(price)


def integer_token(token: str | Column, kind: str) -> Column:
    """Convert one list token to ``kind`` (bigint or int), or NULL if invalid."""
    t = col(token)
    return F.when(t.rlike(INTEGER_TOKEN), F.trim(t).try_cast(kind))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The name of the first check that is true, in the order given, else NULL."""
    out = None
    for cond, name in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def any_true(c: str | Column) -> Column:
    """Aggregate: true when any value is true (NULL counts as false)."""
    return F.coalesce(F.max(F.coalesce(col(c), F.lit(False))), F.lit(False))
