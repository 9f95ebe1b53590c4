"""Recording payments from a log of payment requests.

A payment copies its order's stored total at the moment it is made; later
repricing never changes it.  An order takes at most one payment: a request
for an order that is already paid, or a later request for the same order in
the log, is a duplicate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import first_reason, label_in
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.ids import assign_ids, max_id
from ordersmith.operators.requests import apply_defaults, latest_arrival
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.schema import PAYMENT_METHODS, PAYMENT_STATUSES, STORED_SCHEMAS
from ordersmith.sources.snapshot import Tables, materialized, new_work_folder, read_log, read_tables

PAYMENT_COLUMNS = STORED_SCHEMAS["payment"].fieldNames()
OUTCOME_COLUMNS = ("seq", "payment_id", "amount", "reason")


def run_apply_defaults(spark: SparkSession, data_dir: str, as_of: datetime | None = None
                       ) -> DataFrame:
    """The payment request log as a payment batch with its omitted columns defaulted."""
    requests = read_log(spark, data_dir, "payment_request")
    as_of = as_of or latest_arrival(requests, "requested_at")
    return apply_defaults(requests, "payment", as_of).select(
        "seq", "order_id", "payment_method", "payment_status", "payment_date")


def own_fault() -> Column:
    """Why a payment request fails whatever its order and other requests are, or null."""
    method_ok = F.col("payment_method").isNull() | label_in("payment_method", PAYMENT_METHODS)
    return first_reason(
        (F.col("payment_status").isNull(), "missing_value"),
        (~method_ok | ~label_in("payment_status", PAYMENT_STATUSES), "bad_value"),
    )


def decide_payments(food_order: DataFrame, payment: DataFrame, requests: DataFrame,
                    start_id: int) -> DataFrame:
    """``seq, payment_id, amount, reason`` for each payment request.

    First reason wins: ``unknown_order``, ``missing_value`` (no status),
    ``bad_value`` (a label outside its list), ``missing_total`` (the order's
    stored total is NULL), ``duplicate_payment`` (already paid).  Among the
    rest the lowest ``seq`` per order is accepted, later ones are
    ``duplicate_payment``.  Of ``payment`` only ``order_id`` is read.
    """
    orders = distinct_rows(food_order, "food_order").select(
        "order_id", "total_amount", F.lit(True).alias("_known"))
    paid = (payment.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
            .withColumn("_paid", F.lit(True)))
    req = requests.join(orders, "order_id", "left").join(paid, "order_id", "left")
    reason = F.coalesce(
        first_reason((F.col("_known").isNull(), "unknown_order")), own_fault(),
        first_reason((F.col("total_amount").isNull(), "missing_total"),
                     (F.col("_paid"), "duplicate_payment")))
    req = req.withColumn("_reason", reason)
    winners = (req.filter(F.col("_reason").isNull()).groupBy("order_id")
               .agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_won")))
    decided = req.join(winners, "seq", "left").withColumn(
        "reason", F.coalesce(F.col("_reason"),
                             F.when(F.col("_won").isNull(), F.lit("duplicate_payment"))))
    ids = assign_ids(decided.filter(F.col("reason").isNull()).select("seq"), "payment_id", start_id)
    return decided.join(ids, "seq", "left").select(
        "seq", "payment_id",
        F.when(F.col("payment_id").isNotNull(), F.col("total_amount")).alias("amount"), "reason")


def new_payments(requests: DataFrame, outcomes: DataFrame, as_of: datetime) -> DataFrame:
    accepted = outcomes.filter(F.col("payment_id").isNotNull()).select("seq", "payment_id", "amount")
    batch = apply_defaults(requests, "payment", as_of)
    return batch.join(accepted, "seq").select(*PAYMENT_COLUMNS)


def record_payments(tables: Tables, requests: DataFrame, as_of: datetime) -> JobResult:
    """Decide every payment request and append the accepted payments."""
    start = max_id(tables.payment, "payment_id") + 1
    outcomes = decide_payments(tables.food_order, tables.payment, requests, start).transform(materialized)
    return JobResult(
        outcomes=outcomes,
        rejected=rejected_requests(requests, outcomes),
        tables=tables.with_tables(
            payment=tables.payment.unionByName(new_payments(requests, outcomes, as_of))),
    )


def run_record_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: datetime | None = None) -> DataFrame:
    """Write the new payment set, the outcomes and the rejected requests."""
    requests = read_log(spark, data_dir, "payment_request")
    as_of = as_of or latest_arrival(requests, "requested_at")
    result = record_payments(read_tables(spark, data_dir), requests, as_of)
    return write_result(spark, result, out_dir or new_work_folder(spark, "record_payments"),
                        "outcomes")


# Reference SQL (DuckDB).

APPLY_DEFAULTS_SQL = """
SELECT seq, order_id, payment_method, payment_status,
       (SELECT max(requested_at) FROM payment_request) AS payment_date
FROM payment_request
"""

RECORD_PAYMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM food_order),
r AS (
  SELECT q.seq, q.order_id, o.total_amount,
         CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN q.payment_status IS NULL THEN 'missing_value'
              WHEN (q.payment_method IS NOT NULL
                    AND lower(rtrim(q.payment_method)) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa'))
                   OR lower(rtrim(q.payment_status)) NOT IN ('pending', 'completed', 'failed')
                THEN 'bad_value'
              WHEN o.total_amount IS NULL THEN 'missing_total'
              WHEN q.order_id IN (SELECT order_id FROM payment WHERE order_id IS NOT NULL)
                THEN 'duplicate_payment' END AS r1
  FROM payment_request q LEFT JOIN o ON o.order_id = q.order_id),
w AS (SELECT min(seq) AS seq FROM r WHERE r1 IS NULL GROUP BY order_id),
d AS (SELECT r.*, coalesce(r1, CASE WHEN seq NOT IN (SELECT seq FROM w) THEN 'duplicate_payment' END) AS reason FROM r)
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(payment_id), 0) FROM payment)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS payment_id,
       CASE WHEN reason IS NULL THEN total_amount END AS amount,
       reason
FROM d
"""
