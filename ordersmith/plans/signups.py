"""Diner accounts: registering sign-ups and matching log-in attempts.

An email is compared on its key, the email in lower case without trailing
spaces.  Both jobs join a whole log to the diner table on that key in one
shuffle instead of probing per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import first_reason, text_key, too_long
from ordersmith.operators.ids import assign_ids, max_id
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.schema import LENGTH_LIMITS, STORED_SCHEMAS
from ordersmith.sources.snapshot import Tables, materialized, new_work_folder, read_log, read_tables

DINER_COLUMNS = STORED_SCHEMAS["diner"].fieldNames()
OUTCOME_COLUMNS = ("seq", "customer_id", "reason")


def own_fault() -> Column:
    """Why a sign-up request fails whatever other requests there are, or null."""
    limits = LENGTH_LIMITS["diner"]
    return first_reason(
        (F.col("name").isNull() | F.col("email").isNull() | F.col("password_hash").isNull(),
         "missing_value"),
        (too_long("name", limits["name"]) | too_long("email", limits["email"])
         | too_long("phone", limits["phone"]) | too_long("address", limits["address"])
         | too_long("password_hash", limits["password_hash"]), "too_long"),
    )


def decide_signups(diner: DataFrame, requests: DataFrame, start_id: int,
                   claimed: DataFrame | None = None) -> DataFrame:
    """``seq, customer_id, reason`` for each sign-up request, plus ``_key``.

    First reason wins: ``duplicate_email`` (the key is a stored diner's),
    ``missing_value``, ``too_long``.  Among the remaining requests the lowest
    ``seq`` per key is accepted and the rest are ``duplicate_email``; rejected
    requests claim no key.  ``claimed`` holds keys accepted earlier by the
    same stream, which only the last rule consults.  Accepted requests get
    consecutive ids from ``start_id`` in ``seq`` order.
    """
    stored = (diner.select(text_key("email").alias("_key")).filter(F.col("_key").isNotNull())
              .distinct().withColumn("_stored", F.lit(True)))
    req = requests.withColumn("_key", text_key("email")).join(stored, "_key", "left")
    reason = F.coalesce(first_reason((F.col("_stored"), "duplicate_email")), own_fault())
    req = req.withColumn("_reason", reason)
    valid = req.filter(F.col("_reason").isNull())
    if claimed is not None:
        valid = valid.join(claimed.select("_key"), "_key", "left_anti")
    winners = valid.groupBy("_key").agg(F.min("seq").alias("seq")).withColumn(
        "_won", F.lit(True))
    decided = req.join(winners.select("seq", "_won"), "seq", "left").withColumn(
        "reason", F.coalesce(F.col("_reason"),
                             F.when(F.col("_won").isNull(), F.lit("duplicate_email"))))
    accepted = assign_ids(decided.filter(F.col("reason").isNull()).select("seq"),
                          "customer_id", start_id)
    return decided.join(accepted, "seq", "left").select(*OUTCOME_COLUMNS, "_key")


def register_customers(tables: Tables, requests: DataFrame) -> JobResult:
    """Turn sign-up requests into new diners; reject known or repeated emails."""
    start = max_id(tables.diner, "customer_id") + 1
    outcomes = decide_signups(tables.diner, requests, start).drop("_key").transform(materialized)
    new = requests.join(outcomes.filter(F.col("customer_id").isNotNull()), "seq").select(
        *DINER_COLUMNS)
    return JobResult(
        outcomes=outcomes,
        rejected=rejected_requests(requests, outcomes),
        tables=tables.with_tables(diner=tables.diner.unionByName(new)),
    )


def run_register_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Write the new diner set, the outcomes and the rejected requests."""
    result = register_customers(read_tables(spark, data_dir),
                                read_log(spark, data_dir, "signup_request"))
    return write_result(spark, result, out_dir or new_work_folder(spark, "register_customers"),
                        "outcomes")


def match_logins(diner: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each attempt matched to every diner with its email key and exact hash.

    No hash appears in the output; an attempt that matches nothing gives no
    row.
    """
    profiles = diner.select(
        "customer_id", "name", "email", "phone", "address", "password_hash",
        text_key("email").alias("_key"))
    tries = attempts.select("seq", text_key("email").alias("_key"),
                            F.col("password_hash").alias("_hash"))
    return (
        tries.filter(F.col("_key").isNotNull() & F.col("_hash").isNotNull())
        .join(profiles, (tries._key == profiles._key) & (tries._hash == profiles.password_hash))
        .select("seq", "customer_id", "name", "email", "phone", "address")
    )


def run_match_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_logins(read_tables(spark, data_dir).diner,
                        read_log(spark, data_dir, "login_attempt"))


# Reference SQL (DuckDB).

REGISTER_CUSTOMERS_SQL = """
WITH k AS (SELECT DISTINCT lower(rtrim(email)) AS key FROM diner WHERE email IS NOT NULL),
r AS (
  SELECT s.seq, lower(rtrim(s.email)) AS key,
         CASE WHEN lower(rtrim(s.email)) IN (SELECT key FROM k) THEN 'duplicate_email'
              WHEN s.name IS NULL OR s.email IS NULL OR s.password_hash IS NULL THEN 'missing_value'
              WHEN length(rtrim(s.name)) > 100 OR length(rtrim(s.email)) > 150
                   OR length(rtrim(s.phone)) > 20 OR length(rtrim(s.address)) > 300
                   OR length(rtrim(s.password_hash)) > 256 THEN 'too_long' END AS r1
  FROM signup_request s),
w AS (SELECT min(seq) AS seq FROM r WHERE r1 IS NULL GROUP BY key),
d AS (
  SELECT r.seq, coalesce(r.r1, CASE WHEN r.seq NOT IN (SELECT seq FROM w) THEN 'duplicate_email' END) AS reason
  FROM r)
SELECT seq,
       CASE WHEN reason IS NULL THEN
         (SELECT coalesce(max(customer_id), 0) FROM diner)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS customer_id,
       reason
FROM d
"""

MATCH_LOGINS_SQL = """
SELECT a.seq, d.customer_id, d.name, d.email, d.phone, d.address
FROM login_attempt a JOIN diner d
  ON lower(rtrim(a.email)) = lower(rtrim(d.email)) AND a.password_hash = d.password_hash
"""
