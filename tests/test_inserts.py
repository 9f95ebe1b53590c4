from decimal import Decimal as D

import pytest

from ordersmith.plans import inserts
from ordersmith.plans.reports import order_summary
from ordersmith.sources.snapshot import read_published

from conftest import assert_same_rows
from seed import AS_OF, seed_tables


def test_omitted_status_defaults_but_explicit_null_is_rejected(spark):
    t = seed_tables(spark)
    omitted = spark.createDataFrame([(1, 1)], "seq long, customer_id long")
    result = inserts.insert_rows(t, "food_order", omitted, AS_OF)
    row = result.tables.food_order.filter("order_id = 3").first()
    assert row.status == "pending" and row.order_date == AS_OF and row.total_amount is None
    explicit = spark.createDataFrame([(1, 1, None), (2, 9, "pending")],
                                     "seq long, customer_id long, status string")
    out = {r.seq: (r.order_id, r.reason)
           for r in inserts.insert_rows(t, "food_order", explicit, AS_OF).outcomes.collect()}
    assert out == {1: (None, "not_null"), 2: (None, "orphan")}


def test_header_only_order_shows_zero_lines_and_no_payment(spark):
    t = seed_tables(spark)
    batch = spark.createDataFrame([(1, 2)], "seq long, customer_id long")
    t = inserts.insert_rows(t, "food_order", batch, AS_OF).tables
    summary = {r.order_id: r for r in order_summary(t).collect()}
    assert summary[3].item_count == 0 and summary[3].payment_method is None


def test_payment_labels_and_second_payments(spark):
    t = seed_tables(spark)
    t = inserts.insert_rows(t, "food_order", spark.createDataFrame(
        [(1, 1), (2, 2)], "seq long, customer_id long"), AS_OF).tables
    batch = spark.createDataFrame(
        [(1, 3, None, D("1.00")), (2, 4, "Cheque", D("1.00")), (3, 1, "Cash", D("1.00")),
         (4, 4, "card ", D("2.00")), (5, 4, "Card", D("3.00"))],
        "seq long, order_id long, payment_method string, amount decimal(10,2)")
    result = inserts.insert_rows(t, "payment", batch, AS_OF)
    out = {r.seq: (r.payment_id, r.reason) for r in result.outcomes.collect()}
    assert out == {1: (3, None), 2: (None, "bad_value"), 3: (None, "second_payment"),
                   4: (4, None), 5: (None, "second_payment")}
    new = result.tables.payment.filter("payment_id = 3").first()
    assert new.payment_status == "pending" and new.payment_date == AS_OF


def test_diner_emails_unique_against_table_and_batch(spark):
    t = seed_tables(spark)
    hashed = "b" * 64  # made-up hash for the test
    batch = spark.createDataFrame(
        [(1, "A", "ALI@example.com ", hashed), (2, "B", "b@example.com", hashed),
         (3, "C", "B@example.com", hashed), (4, "x" * 101, "c@example.com", hashed)],
        "seq long, name string, email string, password_hash string")
    out = {r.seq: (r.customer_id, r.reason)
           for r in inserts.insert_rows(t, "diner", batch, AS_OF).outcomes.collect()}
    assert out == {1: (None, "duplicate_email"), 2: (3, None), 3: (None, "duplicate_email"),
                   4: (None, "too_long")}


def test_lines_keep_the_good_row_or_raise_when_strict(spark):
    t = seed_tables(spark)
    batch = spark.createDataFrame([(1, 1, 2, 1), (2, 1, 2, 0)],
                                  "seq long, order_id long, item_id long, quantity int")
    result = inserts.insert_rows(t, "order_line", batch, AS_OF)
    out = {r.seq: (r.order_detail_id, r.reason) for r in result.outcomes.collect()}
    assert out == {1: (6, None), 2: (None, "bad_quantity")}
    totals = {r.order_id: r.total_amount for r in result.final_tables().food_order.collect()}
    assert totals[1] == D("1280.00")
    with pytest.raises(inserts.RejectedRows):
        inserts.insert_rows(t, "order_line", batch, AS_OF, strict=True)


def test_sign_up_batch_is_written_without_hashes_in_rejects(spark, odd, tmp_path):
    got = inserts.run_insert_rows(spark, odd, str(tmp_path))
    assert_same_rows(got, inserts.INSERT_ROWS_SQL, odd)
    accepted = {r.customer_id for r in got.collect() if r.customer_id is not None}
    diners = read_published(spark, str(tmp_path / "tables")).diner
    assert accepted and accepted <= {r.customer_id for r in diners.select("customer_id").collect()}
    rejected = spark.read.parquet(str(tmp_path / "rejected.parquet"))
    assert rejected.count() > 0 and "password_hash" not in rejected.columns
