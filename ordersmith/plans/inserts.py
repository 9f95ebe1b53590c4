"""Appending a batch of new rows to a stored table, with the table's rules.

A batch has no ids yet; each row carries a unique ``seq`` that orders the
batch.  Omitted defaulted columns are filled first, then every row is
checked against the table's declared rules, then accepted rows take
consecutive ids after the highest stored one, in ``seq`` order.

First failing rule names the rejection: ``not_null``, ``too_long``,
``bad_value``, ``bad_quantity``, ``orphan`` (a reference to no stored
parent), then the unique keys other than the id, checked against the stored
rows and the earlier accepted rows of the batch (``duplicate_email``,
``second_payment``).  Order lines go through the line-change job as inserts,
so the amounts are refreshed as the line trigger does.

By default rejected rows are returned and the rest are appended; with
``strict=True`` any rejected row raises and nothing changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import first_reason, text_key
from ordersmith.operators import integrity
from ordersmith.operators.ids import assign_ids, max_id
from ordersmith.operators.requests import apply_defaults, latest_arrival
from ordersmith.plans import line_changes
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.schema import PRIMARY_KEY, REFERENCES, STORED_SCHEMAS
from ordersmith.sources.snapshot import (
    Tables, materialized, new_work_folder, read_log, read_tables,
)

UNIQUE_KEYS = {"diner": ("email", "duplicate_email"), "payment": ("order_id", "second_payment")}


class RejectedRows(ValueError):
    """Raised in strict mode when a batch has rows that break a rule."""


def _row_reason(table: str) -> F.Column:
    checks = []
    for builder in (integrity.not_null_checks, integrity.bound_checks, integrity.domain_checks):
        for column, rule, cond in builder(table):
            if column != PRIMARY_KEY[table]:
                checks.append((cond, rule))
    return first_reason(*checks)


def _unique_key(table: str) -> F.Column | None:
    if table not in UNIQUE_KEYS:
        return None
    column = UNIQUE_KEYS[table][0]
    return text_key(column) if column == "email" else F.col(column)


def check_batch(tables: Tables, table: str, rows: DataFrame) -> DataFrame:
    """``seq, reason`` for every row of a batch (reason NULL when it may be inserted)."""
    judged = rows.withColumn("_reason", _row_reason(table))
    for ref in REFERENCES:
        if ref.child != table:
            continue
        parent = tables.get(ref.parent).select(
            F.col(PRIMARY_KEY[ref.parent]).alias(ref.column), F.lit(True).alias(f"_p_{ref.column}"))
        judged = judged.join(parent.distinct(), ref.column, "left").withColumn(
            "_reason", F.coalesce(F.col("_reason"), F.when(
                F.col(ref.column).isNotNull() & F.col(f"_p_{ref.column}").isNull(),
                F.lit("orphan"))))
    key = _unique_key(table)
    if key is None:
        return judged.select("seq", F.col("_reason").alias("reason"))
    rule = UNIQUE_KEYS[table][1]
    stored = (tables.get(table).select(key.alias("_key")).filter(F.col("_key").isNotNull())
              .distinct().withColumn("_taken", F.lit(True)))
    judged = judged.withColumn("_key", key).join(stored, "_key", "left").withColumn(
        "_reason", F.coalesce(F.col("_reason"),
                              F.when(F.col("_taken"), F.lit(rule))))
    firsts = (judged.filter(F.col("_reason").isNull() & F.col("_key").isNotNull())
              .groupBy("_key").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True)))
    return judged.join(firsts.select("seq", "_first"), "seq", "left").select(
        "seq", F.coalesce(
            F.col("_reason"),
            F.when(F.col("_key").isNotNull() & F.col("_first").isNull(), F.lit(rule)),
        ).alias("reason"))


def insert_rows(tables: Tables, table: str, rows: DataFrame, as_of: datetime,
                strict: bool = False) -> JobResult:
    """Append a batch to ``table``; returns outcomes (``seq, <id>, reason``) and rejects."""
    if table == "order_line":
        changes = rows.select(
            "seq", F.lit("insert").alias("op"), F.lit(None).cast("long").alias("order_detail_id"),
            "order_id", "item_id", "quantity", F.lit(None).cast("timestamp_ntz").alias("changed_at"))
        result = line_changes.apply_line_changes(tables, changes)
        rejected = rows.join(result.outcomes.filter(F.col("reason").isNotNull())
                             .select("seq", "reason"), "seq")
        if strict and rejected.limit(1).count():
            raise RejectedRows(f"{table}: rows break the table's rules")
        return JobResult(result.outcomes, rejected, result.tables, refresh=True)

    key = PRIMARY_KEY[table]
    batch = apply_defaults(rows, table, as_of)
    # An omitted column without a default is NULL, as in an INSERT naming fewer columns.
    for field in STORED_SCHEMAS[table].fields:
        if field.name != key and field.name not in batch.columns:
            batch = batch.withColumn(field.name, F.lit(None).cast(field.dataType))
    verdicts = check_batch(tables, table, batch).transform(materialized)
    rejected = rejected_requests(batch, verdicts)
    if strict and rejected.limit(1).count():
        raise RejectedRows(f"{table}: rows break the table's rules")
    ids = assign_ids(verdicts.filter(F.col("reason").isNull()).select("seq"), key,
                     max_id(tables.get(table), key) + 1)
    outcomes = verdicts.join(ids, "seq", "left").select("seq", key, "reason")
    new = batch.join(ids, "seq").select(*STORED_SCHEMAS[table].fieldNames())
    grown = tables.with_tables(**{table: tables.get(table).unionByName(new)})
    return JobResult(outcomes, rejected, grown)


def run_insert_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the sign-up log as one batch of diners; write outcomes, rejects and new tables."""
    requests = read_log(spark, data_dir, "signup_request")
    batch = requests.select("seq", "name", "email", "phone", "address", "password_hash")
    result = insert_rows(read_tables(spark, data_dir), "diner", batch,
                         latest_arrival(requests, "requested_at"))
    return write_result(spark, result, out_dir or new_work_folder(spark, "insert_rows"), "outcomes")


# Reference SQL (DuckDB).

INSERT_ROWS_SQL = """
WITH base AS (SELECT * FROM diner),
batch AS (SELECT * EXCLUDE (requested_at) FROM signup_request),
r AS (
  SELECT seq, lower(rtrim(email)) AS key,
         CASE WHEN name IS NULL OR email IS NULL OR password_hash IS NULL THEN 'not_null'
              WHEN length(rtrim(name)) > 100 OR length(rtrim(email)) > 150
                   OR length(rtrim(phone)) > 20 OR length(rtrim(address)) > 300
                   OR length(rtrim(password_hash)) > 256 THEN 'too_long'
              WHEN lower(rtrim(email)) IN (SELECT lower(rtrim(email)) FROM base WHERE email IS NOT NULL)
                THEN 'duplicate_email' END AS r1
  FROM batch),
w AS (SELECT min(seq) AS seq FROM r WHERE r1 IS NULL AND key IS NOT NULL GROUP BY key),
d AS (SELECT seq, coalesce(r1, CASE WHEN key IS NOT NULL AND seq NOT IN (SELECT seq FROM w)
                                    THEN 'duplicate_email' END) AS reason FROM r)
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(customer_id), 0) FROM base)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS customer_id,
       reason
FROM d
"""
