from decimal import Decimal as D

import pytest

from ordersmith.plans import line_changes
from ordersmith.sources.snapshot import read_published

from conftest import assert_same_rows, duck

LIMIT = D("99999999.99")


def replay(folder):
    """Apply the change log one change at a time, as the database would."""
    con = duck(folder)
    lines = {r[0]: list(r[1:4]) for r in con.execute(
        "SELECT DISTINCT order_detail_id, order_id, item_id, quantity FROM order_line").fetchall()}
    stored = set(lines)
    orders = {r[0] for r in con.execute("SELECT order_id FROM food_order").fetchall()}
    prices = dict(con.execute("SELECT item_id, price FROM menu_item").fetchall())
    next_id = max(lines) + 1
    out = {}
    for seq, op, odid, oid, iid, qty in con.execute(
            "SELECT seq, op, order_detail_id, order_id, item_id, quantity FROM line_change "
            "ORDER BY seq").fetchall():
        op = op.rstrip(" ").lower() if op is not None else None
        reason = None
        if op not in ("insert", "update", "delete"):
            reason = "bad_op"
        elif op != "insert" and (odid is None or odid not in stored or odid not in lines):
            reason = "unknown_line"
        elif op != "delete":
            if oid is None or iid is None or qty is None:
                reason = "missing_value"
            elif qty <= 0:
                reason = "bad_quantity"
            elif oid not in orders:
                reason = "unknown_order"
            elif iid not in prices:
                reason = "unknown_item"
            elif prices[iid] is not None and abs(qty * prices[iid]) > LIMIT:
                reason = "overflow"
        if reason:
            out[seq] = (None, reason)
        elif op == "delete":
            del lines[odid]
            out[seq] = (odid, None)
        elif op == "update":
            lines[odid] = [oid, iid, qty]
            out[seq] = (odid, None)
        else:
            lines[next_id] = [oid, iid, qty]
            out[seq] = (next_id, None)
            next_id += 1
    return out, lines


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_set_based_changes_equal_one_by_one_replay(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    got = line_changes.run_apply_line_changes(spark, d, str(tmp_path))
    want_out, want_lines = replay(d)
    assert {r.seq: (r.order_detail_id, r.reason) for r in got.collect()} == want_out
    t = read_published(spark, str(tmp_path / "tables"))
    lines = {r.order_detail_id: [r.order_id, r.item_id, r.quantity] for r in t.order_line.collect()}
    assert lines == want_lines
    assert_same_rows(got, line_changes.APPLY_LINE_CHANGES_SQL, d)
    # one refresh: every total is the sum of the new subtotals
    bad = t.food_order.join(
        t.order_line.groupBy("order_id").sum("subtotal"), "order_id", "left").filter(
        "coalesce(`sum(subtotal)`, 0) <> total_amount").count()
    assert bad == 0
