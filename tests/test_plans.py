"""Physical plans stay JVM-side and never funnel a table into one task."""

import contextlib
import io
import random
import re

import pytest

from ordersmith.operators.changes import row_changes
from ordersmith.operators.integrity import check_unique
from ordersmith.operators.requests import parse_order_lines
from ordersmith.plans import admin, analytics, line_changes, reports, snapshots
from ordersmith.schema import COPIED_TABLES
from ordersmith.sources.snapshot import read_tables

from seed import AS_OF, log, seed_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", [
    reports.order_summary, reports.refreshed_order_summary, reports.full_menu,
    analytics.payment_reconciliation, analytics.restaurant_sales,
    analytics.top_items_per_restaurant, analytics.daily_order_totals,
    analytics.diner_order_stats, snapshots.validate_snapshot,
])
def test_plan_has_no_python_and_no_cross_product(spark, sf001, build):
    text = plan_text(build(read_tables(spark, sf001)))
    for word in FORBIDDEN:
        assert word not in text, word
    assert "SinglePartition" not in text


def test_only_the_bounded_histogram_is_single_partition(spark, sf001):
    text = plan_text(analytics.item_popularity(read_tables(spark, sf001)))
    # the one single-partition exchange ranks the histogram of line counts
    assert len(re.findall(r"Exchange SinglePartition", text)) <= 1


@pytest.mark.parametrize("build", [
    reports.order_summary, reports.refreshed_order_summary, analytics.payment_reconciliation,
    analytics.stale_total_audit, analytics.unpaid_orders, analytics.diner_order_stats,
    analytics.daily_order_totals,
])
def test_reports_read_orders_and_lines_once(spark, sf001, build):
    text = plan_text(build(read_tables(spark, sf001)))
    for table in ("food_order", "order_line"):
        assert len(re.findall(rf"Location: .*{table}\.parquet", text)) == 1, table


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.order_summary(read_tables(spark, sf001)))
    line_scans = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
                  if "order_detail_id" in s]
    assert line_scans and all("quantity" not in s and "subtotal" not in s for s in line_scans)


def reference_parse(item_ids, quantities):
    """Pair two comma lists by position, converting each token or giving None."""
    if item_ids is None or quantities is None:
        return []
    pat = re.compile(r" *[+-]?[0-9]+ *")

    def conv(tok, bits):
        if not pat.fullmatch(tok):
            return None
        v = int(tok.strip())
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    items, qtys = item_ids.split(","), quantities.split(",")
    return [(k + 1, conv(i, 64), conv(q, 32)) for k, (i, q) in enumerate(zip(items, qtys))]


def test_parse_matches_brute_force_on_random_odd_tokens(spark):
    rng = random.Random(7)
    pieces = ["", " ", "+", "-", "x", ".", "e", "1", "0", "42", "9" * 10, "9" * 20, " 7 ", "+3",
              "-0", "١", "1.5", "\t1"]

    def token():
        return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 3)))

    def tokens():
        if rng.random() < 0.05:
            return None
        return ",".join(token() for _ in range(rng.randint(1, 6)))

    rows = [(seq, 1, tokens(), tokens(), AS_OF) for seq in range(1, 1501)]
    got = {(r.seq, r.line_no): (r.item_id, r.quantity)
           for r in parse_order_lines(log(spark, "order_request", rows)).collect()}
    want = {(seq, k): (i, q) for seq, _, a, b, _ in rows for k, i, q in reference_parse(a, b)}
    assert got == want


def test_shared_values_are_found_without_counting_ids(spark, sf001):
    assert "distinct" not in plan_text(check_unique(read_tables(spark, sf001))).lower()


def line_groupings(df) -> int:
    """How often a plan groups all lines by their id; looking for copies once takes two."""
    return len(re.findall(r"Keys \[1\]: \[order_detail_id#\d+L?\]", plan_text(df)))


def test_deleting_orders_looks_for_copied_lines_once(spark):
    t = seed_tables(spark)
    t = t.with_tables(payment=t.payment.filter("order_id <> 2"),
                      order_line=t.order_line.unionByName(t.order_line))
    requests = spark.createDataFrame([("food_order", 2)], "target string, key_id bigint")
    result = admin.cascade_deletes(t, requests)
    assert [tuple(r) for r in result.outcomes.collect()] == [("food_order", 2, "deleted", 3)]
    lines = result.final_tables().order_line
    assert line_groupings(lines) == 2
    assert sorted(r.order_detail_id for r in lines.collect()) == [1, 2, 3]


def test_line_changes_look_for_copied_lines_once(spark):
    t = seed_tables(spark)
    t = t.with_tables(order_line=t.order_line.unionByName(t.order_line))
    changes = log(spark, "line_change", [(1, "delete", 2, None, None, None, AS_OF)])
    lines = line_changes.apply_line_changes(t, changes).final_tables().order_line
    assert line_groupings(lines) == 4  # two of them group the log's updates
    assert sorted(r.order_detail_id for r in lines.collect()) == [1, 3, 4, 5]


def test_restaurant_sales_keep_no_order_ids_per_restaurant(spark):
    t = seed_tables(spark)
    sales = analytics.restaurant_sales(t.with_tables(order_line=t.order_line.unionByName(t.order_line)))
    assert "distinct" not in plan_text(sales).lower()
    assert {(r.restaurant_id, r.status, r.orders, r.lines, r.units, int(r.amount))
            for r in sales.collect()} == {(1, "completed", 1, 3, 7, 980), (2, "pending", 1, 2, 3, 770)}


def test_collapsed_tables_are_not_collapsed_again(spark):
    rows = snapshots.collapse(seed_tables(spark))
    stored = rows.with_tables(single=rows.single, order_line=seed_tables(spark).order_line)
    assert "Aggregate" not in plan_text(snapshots.collapse(stored).order_line)


def test_row_changes_move_each_state_once(spark):
    t = seed_tables(spark)
    changes = row_changes(t.order_line.unionByName(t.order_line),
                          t.order_line.filter("order_detail_id > 1"), "order_line")
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text(changes), re.M)) == 2
    assert [(r.order_detail_id, r.change) for r in changes.collect()] == [(1, "deleted")]


def test_summary_of_refreshed_tables_looks_for_no_copies(spark):
    t = seed_tables(spark)
    summary = reports.order_summary(t.with_tables(single=COPIED_TABLES, order_line=t.order_line))
    assert line_groupings(summary) == 0
    assert {(r.order_id, r.item_count) for r in summary.collect()} == {(1, 3), (2, 2)}
