import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordersmith.operators.ids import assign_ids
from ordersmith.operators.pricing import refresh_amounts
from ordersmith.operators.requests import parse_order_lines
from ordersmith.plans import line_changes, ordering, payments, signups
from ordersmith.plans.reports import order_summary
from ordersmith.schema import LOG_TABLES, STORED_TABLES
from ordersmith.sources.snapshot import read_published

from conftest import assert_same_rows, duck
from seed import AS_OF, log, seed_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", [
    (ordering, "parse_order_lines"), (ordering, "assign_ids"), (payments, "apply_defaults"),
    (signups, "match_logins"),
])
def test_stateless_job_matches_sql(spark, request, folder, module, name):
    d = request.getfixturevalue(folder)
    job = getattr(module, f"run_{name}")
    assert assert_same_rows(job(spark, d), getattr(module, f"{name.upper()}_SQL"), d) > 0


@pytest.mark.parametrize("module,name", [
    (signups, "register_customers"), (ordering, "place_orders"), (payments, "record_payments"),
])
def test_request_job_matches_sql(spark, odd, tmp_path, module, name):
    got = getattr(module, f"run_{name}")(spark, odd, str(tmp_path))
    assert_same_rows(got, getattr(module, f"{name.upper()}_SQL"), odd)
    reasons = {r.reason for r in got.select("reason").distinct().collect()}
    assert None in reasons and len(reasons) > 2
    rejected = spark.read.parquet(str(tmp_path / "rejected.parquet"))
    assert rejected.count() == got.filter(F.col("reason").isNotNull()).count()
    assert read_published(spark, str(tmp_path / "tables")).diner.count() > 0


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    a = assign_ids(rows.repartition(13), "new_id", 100, bits=6).collect()
    b = assign_ids(rows.repartition(2).orderBy(F.rand(1)), "new_id", 100, bits=6).collect()
    want = {3 + 7 * i: 100 + i for i in range(5000)}
    assert {r.seq: r.new_id for r in a} == want == {r.seq: r.new_id for r in b}


def test_ids_of_widely_spaced_numbers(spark):
    step = 3_000_000_000_007  # every number has a bucket, and most a range, of its own
    rows = spark.range(-200, 300).select((F.col("id") * step).alias("seq"))
    got = {r.seq: r.new_id for r in assign_ids(rows.repartition(9), "new_id", 1).collect()}
    assert got == {(i - 200) * step: i + 1 for i in range(500)}


def test_parse_keeps_empty_tokens_and_cuts_to_shorter(spark):
    req = log(spark, "order_request", [
        (1, 1, "1,2,3", "1,1", AS_OF), (2, 1, "", "", AS_OF), (3, 1, None, "1", AS_OF),
        (4, 1, " +7 ,1e2,1.5", "-2, 0 ,99999999999", AS_OF), (5, 1, "1,,", "1,2,3", AS_OF)])
    got = {(r.seq, r.line_no): (r.item_id, r.quantity)
           for r in parse_order_lines(req).collect()}
    assert got == {(1, 1): (1, 1), (1, 2): (2, 1), (2, 1): (None, None),
                   (4, 1): (7, -2), (4, 2): (None, 0), (4, 3): (None, None),
                   (5, 1): (1, 1), (5, 2): (None, 2), (5, 3): (None, 3)}


def test_place_orders_edge_cases(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    req = log(spark, "order_request", [
        (10, 1, "12", "83333", AS_OF),          # fits: 99,999,600.00
        (11, 1, "12", "83334", AS_OF),          # line overflow
        (12, 1, "12,12", "50000,50000", AS_OF), # total overflow
        (13, 1, "1,2,x", "1,1", AS_OF),         # surplus bad token ignored: 650.00
        (14, 1, None, "1", AS_OF),              # no lines, 0.00
        (15, 9, "1", "1", AS_OF),
        (16, 1, "1,2", "1,0", AS_OF),
        (17, 1, "1,99", "1,1", AS_OF),
        (18, 1, "1", "1.5", AS_OF),
        (19, 2, "4,4", "1,2", AS_OF),           # repeated item stays two lines
    ])
    result = ordering.place_orders(t, req, AS_OF)
    out = {r.seq: (r.order_id, r.reason) for r in result.outcomes.collect()}
    assert out == {10: (3, None), 11: (None, "overflow"), 12: (None, "overflow"),
                   13: (4, None), 14: (5, None), 15: (None, "unknown_customer"),
                   16: (None, "bad_quantity"), 17: (None, "unknown_item"),
                   18: (None, "bad_token"), 19: (6, None)}
    final = result.final_tables()
    totals = {r.order_id: r.total_amount for r in final.food_order.collect()}
    assert totals == {1: D("980.00"), 2: D("770.00"), 3: D("99999600.00"), 4: D("650.00"),
                      5: D("0.00"), 6: D("120.00")}
    lines = {r.order_detail_id: (r.order_id, r.item_id) for r in final.order_line.collect()}
    assert lines[6] == (3, 12) and lines[7] == (4, 1) and lines[8] == (4, 2)
    assert lines[9] == (6, 4) and lines[10] == (6, 4) and len(lines) == 10
    summary = {r.order_id: r.item_count for r in order_summary(final).collect()}
    assert summary[5] == 0 and summary[6] == 2


def test_register_first_valid_request_wins(spark):
    t = seed_tables(spark)
    hashed = "f" * 64  # made-up hash for the test
    req = log(spark, "signup_request", [
        (1, None, "new@example.com", None, None, hashed, AS_OF),
        (2, "N", "new@example.com", None, None, hashed, AS_OF),
        (3, "N", "NEW@example.com  ", None, None, hashed, AS_OF),
        (4, "N", "ALI@example.com ", None, None, hashed, AS_OF),
        (5, "x" * 101, "long@example.com", None, None, hashed, AS_OF),
    ])
    out = {r.seq: (r.customer_id, r.reason)
           for r in signups.register_customers(t, req).outcomes.collect()}
    assert out == {1: (None, "missing_value"), 2: (3, None), 3: (None, "duplicate_email"),
                   4: (None, "duplicate_email"), 5: (None, "too_long")}


def test_logins_match_exact_hash_only(spark):
    t = seed_tables(spark)
    tries = log(spark, "login_attempt", [(1, "ali@example.com", "HASH123", AS_OF),
                                         (2, "ALI@example.com ", "HASH123", AS_OF),
                                         (3, "ali@example.com", "hash123", AS_OF),
                                         (4, "ali@example.com", None, AS_OF)])
    got = {(r.seq, r.customer_id) for r in signups.match_logins(t.diner, tries).collect()}
    assert got == {(1, 1), (2, 1)}


def test_payments_copy_stored_total(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    extra = t.food_order.unionByName(spark.createDataFrame(
        [(3, 1, AS_OF, "pending", D("5.00")), (4, 1, AS_OF, "pending", None)],
        t.food_order.schema))
    t = t.with_tables(food_order=extra)
    req = log(spark, "payment_request", [
        (1, 1, "Cash", "pending", AS_OF), (2, 99, "Cash", "pending", AS_OF),
        (3, 3, "Cheque", "pending", AS_OF), (4, 3, None, None, AS_OF),
        (5, 4, "Card", "pending", AS_OF), (6, 3, None, "PENDING ", AS_OF),
        (7, 3, "card", "completed", AS_OF)])
    result = payments.record_payments(t, req, AS_OF)
    out = {r.seq: (r.payment_id, r.amount, r.reason) for r in result.outcomes.collect()}
    assert out == {1: (None, None, "duplicate_payment"), 2: (None, None, "unknown_order"),
                   3: (None, None, "bad_value"), 4: (None, None, "missing_value"),
                   5: (None, None, "missing_total"), 6: (3, D("5.00"), None),
                   7: (None, None, "duplicate_payment")}
    new = result.tables.payment.filter("payment_id = 3").first()
    assert new.payment_date == AS_OF and new.payment_status == "PENDING "


@pytest.fixture(scope="module")
def hot(odd, tmp_path_factory):
    """The odd tables with one email in a third of the sign-ups, one diner naming
    a third of the order requests and one order named by a third of the
    payment requests and line changes."""
    folder = str(tmp_path_factory.mktemp("hot"))
    con = duck(odd)
    skewed = {
        "signup_request": "SELECT * REPLACE (CASE WHEN seq % 3 = 0 THEN "
                          "'hot@example.com' ELSE email END AS email) FROM signup_request",
        "order_request": "SELECT * REPLACE (CASE WHEN seq % 3 = 0 THEN "
                         "(SELECT min(customer_id) FROM diner) ELSE customer_id END "
                         "AS customer_id) FROM order_request",
        "payment_request": "SELECT * REPLACE (CASE WHEN seq % 3 = 0 THEN "
                           "(SELECT min(order_id) FROM food_order) ELSE order_id END "
                           "AS order_id) FROM payment_request",
        "line_change": "SELECT * REPLACE (CASE WHEN seq % 3 = 0 THEN "
                       "(SELECT min(order_id) FROM food_order) ELSE order_id END "
                       "AS order_id) FROM line_change",
    }
    for name in STORED_TABLES + LOG_TABLES:
        if os.path.exists(os.path.join(odd, f"{name}.parquet")):
            query = skewed.get(name, f"SELECT * FROM {name}")
            con.execute(f"COPY ({query}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


@pytest.mark.parametrize("module,name", [
    (signups, "register_customers"), (ordering, "place_orders"), (payments, "record_payments"),
    (line_changes, "apply_line_changes"),
])
def test_request_job_with_a_hot_key_matches_sql(spark, hot, tmp_path, module, name):
    got = getattr(module, f"run_{name}")(spark, hot, str(tmp_path))
    assert assert_same_rows(got, getattr(module, f"{name.upper()}_SQL"), hot) > 0
