"""Large tables are dealt by their number of rows, with the same results."""

import pytest

from ordersmith.operators import layout
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.pricing import refresh_amounts
from ordersmith.plans import admin, line_changes, payouts, resumable
from ordersmith.sources.snapshot import read_log, read_tables

from conftest import as_rows, assert_same_rows
from seed import AS_OF, log, seed_tables
from test_plans import plan_text


@pytest.fixture
def large(monkeypatch):
    """Takes tables of any size for large ones."""
    monkeypatch.setattr(layout, "LARGE_ROWS", 0)
    monkeypatch.setattr(layout, "PART_ROWS", 200)


def test_parts_grow_with_the_rows(spark, monkeypatch):
    assert layout.part_count(spark.range(4000)) is None
    monkeypatch.setattr(layout, "LARGE_ROWS", 100)
    monkeypatch.setattr(layout, "PART_ROWS", 200)
    assert layout.part_count(spark.range(4001)) == 21
    assert layout.part_count(spark.range(300)) == 8  # the session's own number


def test_line_changes_of_large_tables(spark, odd, tmp_path, large):
    tables = read_tables(spark, odd)
    parts = max(8, -(-tables.order_line.count() // 200))
    assert tables.rows("order_line").rdd.getNumPartitions() == parts
    got = resumable.run_restart_line_changes(spark, odd, str(tmp_path))
    assert_same_rows(got, line_changes.APPLY_LINE_CHANGES_SQL, odd)
    final = read_tables(spark, f"{resumable.finished_folder(spark, str(tmp_path))}/tables")
    again = refresh_amounts(seed_tables(spark).with_tables(**dict(final.items()))).tables
    assert as_rows(final.food_order.collect()) == as_rows(again.food_order.collect())


def test_back_office_log_on_large_tables(spark, odd, monkeypatch):
    def run():
        result = admin.apply_admin_changes(read_tables(spark, odd), read_log(spark, odd, "admin_change"))
        return [as_rows(df.collect()) for df in (
            result.outcomes, *(df for _, df in result.final_tables().items()))]

    plain = run()
    monkeypatch.setattr(layout, "LARGE_ROWS", 0)
    monkeypatch.setattr(layout, "PART_ROWS", 200)
    assert run() == plain


def test_back_office_log_groups_only_the_rows_it_names(spark, monkeypatch):
    searched = {}

    def search(df, table):
        searched[table] = df.count()
        return distinct_rows(df, table)

    monkeypatch.setattr(admin, "distinct_rows", search)
    t = seed_tables(spark)
    t = t.with_tables(payment=t.payment.filter("order_id <> 2"),
                      order_line=t.order_line.unionByName(t.order_line))
    changes = log(spark, "admin_change", [
        (1, "delete", "food_order", 2, None, None, None, None, None, None, AS_OF)])
    result = admin.apply_admin_changes(t, changes)
    assert [(r.outcome, r.removed_rows) for r in result.outcomes.collect()] == [("deleted", 3)]
    assert searched == {"food_order": 1, "order_line": 4}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payouts_of_large_tables(spark, request, folder, large):
    d = request.getfixturevalue(folder)
    assert "REPARTITION_BY_NUM" in plan_text(payouts.restaurant_payouts(read_tables(spark, d)))
    assert assert_same_rows(payouts.run_restaurant_payouts(spark, d),
                            payouts.RESTAURANT_PAYOUTS_SQL, d) > 0
