"""Payouts to restaurants, and the versions of order lines."""

from decimal import Decimal as D

import pytest

from ordersmith.operators.lookback import with_position
from ordersmith.plans import line_changes, line_history, payouts
from ordersmith.schema import STORED_SCHEMAS

from conftest import assert_same_rows
from seed import AS_OF, log, seed_tables


@pytest.mark.parametrize("module,name", [
    (payouts, "restaurant_payouts"), (line_history, "order_line_history")])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, module, name):
    d = request.getfixturevalue(folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(module, f"run_{name}")(spark, d), sql, d) > 0


def test_cents_left_over_go_to_those_that_lost_most(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, STORED_SCHEMAS[name])

    tables = seed_tables(spark).with_tables(
        menu_item=table("menu_item", [(1, 1, "a", None, D(1)), (2, 2, "b", None, D(1)),
                                      (3, 3, "c", None, D(2)), (4, None, "d", None, D(5)),
                                      (5, 4, "e", None, D(0))]),
        order_line=table("order_line", [(1, 1, 1, 1, None), (2, 1, 2, 1, None), (2, 1, 2, 1, None),
                                        (3, 1, 4, 9, None), (4, 2, 1, 1, None), (5, 2, 3, 1, None),
                                        (6, 3, 5, 1, None)]),
        payment=table("payment", [(1, 1, None, "Completed ", D("0.05"), AS_OF),
                                  (2, 2, None, "completed", D("1.00"), None),
                                  (3, 2, None, "completed", D("-1.00"), AS_OF),
                                  (4, 3, None, "completed", D("7.00"), AS_OF),
                                  (5, None, None, "completed", D("8.00"), AS_OF),
                                  (6, 1, None, "pending", D("9.00"), AS_OF),
                                  (7, 1, None, "completed", None, AS_OF)]))
    got = {(r.payment_id, r.restaurant_id): r.share for r in payouts.restaurant_payouts(tables).collect()}
    # 1.00 as 1:2 is 33.3 and 66.7 cents; -1.00 is -33.3 and -66.7, rounded down to -34 and -67.
    assert got == {(1, 1): D("0.03"), (1, 2): D("0.02"), (2, 1): D("0.33"), (2, 3): D("0.67"),
                   (3, 1): D("-0.33"), (3, 3): D("-0.67"), (4, None): D(7), (5, None): D(8)}


def test_history_gives_the_lines_after_every_change(spark):
    tables = seed_tables(spark)
    changes = [(1, "update", 5, 1, 9, 3, AS_OF), (2, "insert", None, 2, 1, 1, AS_OF),
               (3, "update", 5, 1, 9, 3, AS_OF), (4, "delete", 2, None, None, None, AS_OF),
               (5, "update", 2, 1, 1, 1, AS_OF), (6, "delete", 5, None, None, None, AS_OF)]
    history = line_history.order_line_history(tables, log(spark, "line_change", changes)).collect()
    assert [(r.version, r.from_seq, r.to_seq) for r in sorted(history, key=lambda r: r.version)
            if r.order_detail_id == 5] == [(1, None, 1), (2, 1, 3), (3, 3, 6)]
    for seq in (2, 4, 6):
        after = line_changes.apply_line_changes(
            tables, log(spark, "line_change", changes[:seq])).tables.order_line.collect()
        assert {(r.order_detail_id, r.order_id, r.item_id, r.quantity) for r in history
                if (r.from_seq or 0) <= seq and (r.to_seq is None or r.to_seq > seq)} == {
            (r.order_detail_id, r.order_id, r.item_id, r.quantity) for r in after}


def test_positions_in_a_group_of_many_buckets(spark):
    rows = spark.range(-50, 1000).selectExpr("id * 3 as at", "id % 7 = 0 as rare")
    got = with_position(rows, ["rare"], "at", "place", bits=4).collect()
    for rare in (True, False):
        places = [r.place for r in sorted(got, key=lambda r: r["at"]) if r.rare == rare]
        assert places == list(range(1, len(places) + 1))
