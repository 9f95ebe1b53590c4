"""What changed between two states of a table, and bringing a copy up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.dedup import exact_distinct
from ordersmith.schema import PRIMARY_KEY, STORED_SCHEMAS

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"


def row_changes(old: DataFrame, new: DataFrame, table: str, single: bool = False) -> DataFrame:
    """One row per changed row of a stored table, matched by id.

    ``change`` says how; ``changed_columns`` names an updated row's columns
    that differ, in alphabetical order, and is NULL otherwise.  The table's own
    columns follow, with the new values; a deleted row has only its id.  NULL
    equals NULL only, and text is compared exactly.  Repeated rows count once;
    ``single`` says that ``new`` holds none.
    """
    key, *others = columns = STORED_SCHEMAS[table].fieldNames()

    def side(df: DataFrame, name: str, single: bool = False) -> DataFrame:
        # Laid out by id, rows meet their copies and their other state in one shuffle.
        rows = df.select(*columns).repartition(key)
        return (rows if single else exact_distinct(rows, table)).select(
            F.col(key).alias(f"_{name}"), F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new", single), F.col("_old") == F.col("_new"), "full")
    differing = F.sort_array(F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others])))
    change = F.when(F.col("_old").isNull(), INSERTED).when(F.col("_new").isNull(), DELETED).when(
        F.size(differing) > 0, UPDATED)
    return both.withColumn("change", change).filter("change is not null").select(
        "change", F.when(F.col("change") == UPDATED, differing).alias("changed_columns"),
        F.coalesce("_new", "_old").alias(key), *[F.col(f"new.{c}").alias(c) for c in others])


def apply_row_changes(old: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """The new state of a table, from the old one and its :func:`row_changes`."""
    columns = STORED_SCHEMAS[table].fieldNames()
    kept = exact_distinct(old.select(*columns), table).join(
        changes.select(PRIMARY_KEY[table]), PRIMARY_KEY[table], "left_anti")
    return kept.unionByName(changes.filter(F.col("change") != DELETED).select(*columns))
