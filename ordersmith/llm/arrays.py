"""Walking through long arrays inside a row.

``aggregate`` copies its whole state at every step, so collecting n results in
it costs n squared.  Here the steps collect into the short array of one part
of the input; what is finished is copied once per part only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time."""
    return F.transform(F.array(value), use)[0]


def parts(items: Column) -> Column:
    """The array cut into an array of short ones."""
    return once(items, lambda all_: F.when(F.size(all_) > 0, F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(PART)),
        lambda start: F.slice(all_, start, PART))).otherwise(F.array()))


def gathered(items: Column, start: dict[str, Column], element: str,
             step: Callable[[Column, Column], tuple[dict[str, Column], Column]],
             end: Callable[[Column], Column] | None = None) -> Column:
    """All results of ``step`` for each item in order, as one array of ``element``.

    ``step`` gets the state, first ``start``, and the item, and gives the next
    state and an array with the item's results; ``end`` may add results of the
    last state.
    """
    none = F.array().cast(f"array<{element}>")

    def fields(values) -> list[Column]:
        return [values[name].alias(name) for name in start]

    def one(state: Column, item: Column) -> Column:
        new, found = step(state, item)
        return F.struct(*fields(new), F.concat(state["found"], found).alias("found"))

    def part(state: Column, some: Column) -> Column:
        return once(F.aggregate(some, F.struct(*fields(state), none.alias("found")), one),
                    lambda r: F.struct(*fields(r), F.concat(
                        state["done"], F.array(r["found"])).alias("done")))

    def whole(state: Column) -> Column:
        done = F.flatten(state["done"])
        return F.concat(done, end(state)) if end else done

    return F.aggregate(parts(items), F.struct(*fields(start), F.array().cast(
        f"array<array<{element}>>").alias("done")), part, whole)
