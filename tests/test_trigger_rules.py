"""The line trigger's rules on the small seed database."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from ordersmith.operators.pricing import refresh_amounts
from ordersmith.plans import line_changes, ordering

from seed import AS_OF, log, seed_tables


def totals(t):
    return {r.order_id: r.total_amount for r in t.food_order.collect()}


def test_seed_totals_and_subtotals(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    assert totals(t) == {1: D("980.00"), 2: D("770.00")}
    subs = sorted(r.subtotal for r in t.order_line.collect())
    assert subs == sorted(D(x) for x in ("700", "160", "120", "650", "120"))


def test_price_change_waits_for_the_next_line_change(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    cheaper = t.with_tables(menu_item=t.menu_item.withColumn(
        "price", F.when(F.col("item_id") == 1, F.lit(D("400.00"))).otherwise(F.col("price"))
        .cast("decimal(10,2)")))
    assert totals(cheaper)[1] == D("980.00")
    change = log(spark, "line_change", [(1, "update", 5, 2, 9, 3, AS_OF)])
    after = line_changes.apply_line_changes(cheaper, change).final_tables()
    assert totals(after) == {1: D("1080.00"), 2: D("830.00")}
    assert {r.order_id: r.amount for r in after.payment.collect()}[1] == D("980.00")


def test_refresh_after_a_delete_is_idempotent(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    once = line_changes.apply_line_changes(
        t, log(spark, "line_change", [(1, "delete", 2, None, None, None, AS_OF)])).final_tables()
    twice = line_changes.apply_line_changes(once, log(spark, "line_change", [])).final_tables()
    assert totals(once)[1] == D("820.00") == totals(twice)[1]


def test_spaced_and_signed_tokens_place_an_order(spark):
    t = refresh_amounts(seed_tables(spark)).tables
    req = log(spark, "order_request", [(1, 1, "1, 3", "2,+1", AS_OF)])
    result = ordering.place_orders(t, req, AS_OF)
    assert [r.order_id for r in result.outcomes.collect()] == [3]
    final = result.final_tables()
    assert totals(final)[3] == D("820.00")
    assert sorted(r.order_detail_id for r in final.order_line.filter("order_id = 3").collect()) == [6, 7]
