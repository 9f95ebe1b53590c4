"""Constraint checks: the rules the operational database enforced.

Every check returns ``violations(table_name, row_key, column_name, rule)``
with one row per distinct violation; ``row_key`` is the row's id (``seq`` for
a request log).  Checks that look at one row at a time make a single pass
over each table, turning the failed rules of a row into an array and
exploding it.  Checks across rows aggregate first and join the offending keys
back, so a key shared by a third of a table is still counted by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import label_in, money_overflows, text_key, too_long
from ordersmith.schema import (
    DOMAINS, LENGTH_LIMITS, PRIMARY_KEY, REFERENCES, REQUIRED, STORED_TABLES,
)
from ordersmith.sources.snapshot import Tables

VIOLATION_COLUMNS = ("table_name", "row_key", "column_name", "rule")
VIOLATION_SCHEMA = "table_name string, row_key bigint, column_name string, rule string"


def _row_rules(df: DataFrame, table: str, key: str, checks: list[tuple[str, str, Column]]
               ) -> DataFrame:
    """Rows of ``(table, key, column, rule)`` for every check that is true on a row."""
    flags = [
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, cond in checks
    ]
    return (
        df.select(F.col(key).cast("long").alias("row_key"),
                  F.explode(F.array_compact(F.array(*flags))).alias("_v"))
        .select(F.lit(table).alias("table_name"), "row_key", "_v.column_name", "_v.rule")
    )


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def not_null_checks(table: str) -> list[tuple[str, str, Column]]:
    columns = (PRIMARY_KEY[table],) + REQUIRED[table]
    return [(c, "not_null", F.col(c).isNull()) for c in columns]


def bound_checks(table: str) -> list[tuple[str, str, Column]]:
    checks = [(c, "too_long", too_long(c, n)) for c, n in LENGTH_LIMITS.get(table, {}).items()]
    if table == "admin_change":
        checks.append(("price", "out_of_range", money_overflows("price")))
    return checks


def domain_checks(table: str) -> list[tuple[str, str, Column]]:
    checks = [(c, "bad_value", ~label_in(c, labels))
              for c, labels in DOMAINS.get(table, {}).items()]
    if table == "order_line":
        checks.append(("quantity", "bad_quantity", ~(F.col("quantity") > 0)))
    return checks


def _per_row(tables: Tables, make_checks, names=STORED_TABLES) -> list[DataFrame]:
    parts = []
    for name in names:
        checks = make_checks(name)
        if checks:
            parts.append(_row_rules(tables.get(name), name, PRIMARY_KEY[name], checks))
    return parts


def check_not_null(tables: Tables) -> DataFrame:
    """NULL ids and NULL required columns."""
    return _union(_per_row(tables, not_null_checks), tables.spark).distinct()


def check_bounds(tables: Tables, admin_change: DataFrame | None = None) -> DataFrame:
    """Over-long text, and back-office prices that do not fit DECIMAL(10,2)."""
    parts = _per_row(tables, bound_checks)
    if admin_change is not None:
        parts.append(_row_rules(admin_change, "admin_change", "seq", bound_checks("admin_change")))
    return _union(parts, tables.spark).distinct()


def check_domains(tables: Tables) -> DataFrame:
    """Labels outside their lists (case and trailing spaces ignored) and quantities <= 0."""
    return _union(_per_row(tables, domain_checks), tables.spark).distinct()


def _shared(df: DataFrame, table: str, group: Column, column: str, rule: str,
            spare_first: bool = False) -> DataFrame:
    """Rows whose ``group`` value is shared with a row of another id.

    With ``spare_first`` the row with the lowest id of each group is left out,
    as the one copy that may stay.
    """
    key = PRIMARY_KEY[table]
    keyed = df.select(F.col(key).alias("row_key"), group.alias("_g")).filter(
        F.col("_g").isNotNull())
    # Two ids differ when the lowest and the highest do; counting them would hold every id.
    shared = (keyed.groupBy("_g").agg(F.min("row_key").alias("_first"),
                                      F.max("row_key").alias("_last"))
              .filter(F.col("_first") < F.col("_last")).select("_g", "_first"))
    hits = keyed.join(shared, "_g")
    if spare_first:
        hits = hits.filter(F.col("row_key") != F.col("_first"))
    return hits.select(
        F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"))


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEY[table]
    return (
        df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("rule"))
    )


def shared_emails(diner: DataFrame, spare_first: bool = False) -> DataFrame:
    return _shared(diner, "diner", text_key("email"), "email", "duplicate_email", spare_first)


def second_payments(payment: DataFrame, spare_first: bool = False) -> DataFrame:
    return _shared(payment, "payment", F.col("order_id"), "order_id", "second_payment",
                   spare_first)


def check_unique(tables: Tables) -> DataFrame:
    """Repeated ids, diners sharing an email, orders paid more than once."""
    parts = [duplicate_keys(tables.get(name), name) for name in STORED_TABLES]
    parts += [shared_emails(tables.diner), second_payments(tables.payment)]
    return _union(parts, tables.spark).distinct()


def orphans(tables: Tables, parents: Tables | None = None) -> list[DataFrame]:
    parents = parents or tables
    parts = []
    for ref in REFERENCES:
        child = tables.get(ref.child)
        parent_ids = parents.get(ref.parent).select(
            F.col(PRIMARY_KEY[ref.parent]).alias(ref.column))
        parts.append(
            child.filter(F.col(ref.column).isNotNull())
            .join(parent_ids, ref.column, "left_anti")
            .select(F.lit(ref.child).alias("table_name"),
                    F.col(PRIMARY_KEY[ref.child]).alias("row_key"),
                    F.lit(ref.column).alias("column_name"), F.lit("orphan").alias("rule"))
        )
    return parts


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Non-NULL references that match no parent id, on the five relationships."""
    return _union(orphans(tables), tables.spark).distinct()


def all_violations(tables: Tables, parents: Tables | None = None,
                   spare_first: bool = False) -> DataFrame:
    """Every rule over the six stored tables, in one plan.

    ``parents`` are the tables references are judged against (default
    ``tables``); ``spare_first`` leaves the lowest id of each group of diners
    sharing an email, or payments sharing an order, unflagged.
    """
    def row_checks(name):
        return not_null_checks(name) + bound_checks(name) + domain_checks(name)

    parts = _per_row(tables, row_checks)
    parts += [duplicate_keys(tables.get(name), name) for name in STORED_TABLES]
    parts += [shared_emails(tables.diner, spare_first),
              second_payments(tables.payment, spare_first)]
    parts += orphans(tables, parents)
    return _union(parts, tables.spark).distinct()
