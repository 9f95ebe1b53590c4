from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordersmith.plans import admin
from ordersmith.sources.snapshot import read_published

from conftest import assert_same_rows, duck

LIMIT = D("99999999.99")


def key(s):
    return s.rstrip(" ").lower() if s is not None else None


def too_long(s, n):
    return s is not None and len(s.rstrip(" ")) > n


def replay(folder):
    """Apply the back-office log one row at a time against in-memory tables."""
    con = duck(folder)
    rest = {r[0] for r in con.execute("SELECT restaurant_id FROM restaurant").fetchall()}
    items = dict(con.execute("SELECT item_id, restaurant_id FROM menu_item").fetchall())
    diners = {r[0] for r in con.execute("SELECT customer_id FROM diner").fetchall()}
    orders = dict(con.execute("SELECT DISTINCT order_id, customer_id FROM food_order").fetchall())
    lines = dict(con.execute(
        "SELECT DISTINCT order_detail_id, order_id, item_id FROM order_line").fetchall()
        and [(r[0], (r[1], r[2])) for r in con.execute(
            "SELECT DISTINCT order_detail_id, order_id, item_id FROM order_line").fetchall()])
    pays = dict(con.execute("SELECT payment_id, order_id FROM payment").fetchall())
    next_r = max(rest) + 1
    next_i = max(items) + 1
    out = {}
    log = con.execute("SELECT seq, action, target, key_id, restaurant_id, name, location, "
                      "contact_number, category, price FROM admin_change ORDER BY seq").fetchall()
    for seq, action, target, kid, rid, name, loc, contact, cat, price in log:
        a, t = key(action), key(target)
        if a == "add_restaurant":
            reason = ("missing_value" if name is None or loc is None else
                      "too_long" if too_long(name, 100) or too_long(loc, 200)
                      or too_long(contact, 20) else None)
            if reason:
                out[seq] = ("rejected", None, 0, reason)
            else:
                rest.add(next_r)
                out[seq] = ("accepted", next_r, 0, None)
                next_r += 1
        elif a == "add_item":
            reason = ("missing_value" if rid is None or name is None or price is None else
                      "too_long" if too_long(name, 100) or too_long(cat, 50) else
                      "out_of_range" if abs(price) > LIMIT else
                      "unknown_restaurant" if rid not in rest else None)
            if reason:
                out[seq] = ("rejected", None, 0, reason)
            else:
                items[next_i] = rid
                out[seq] = ("accepted", next_i, 0, None)
                next_i += 1
        elif a == "delete":
            if t not in ("restaurant", "menu_item", "diner", "food_order", "payment") or kid is None:
                out[seq] = ("rejected", None, 0, "bad_target")
                continue
            if t == "payment":
                if kid in pays:
                    del pays[kid]
                    out[seq] = ("deleted", None, 1, None)
                else:
                    out[seq] = ("not_found", None, 0, None)
            elif t == "food_order":
                if kid not in orders:
                    out[seq] = ("not_found", None, 0, None)
                elif kid in pays.values():
                    out[seq] = ("blocked", None, 0, None)
                else:
                    gone = [l for l, (o, _) in lines.items() if o == kid]
                    for l in gone:
                        del lines[l]
                    del orders[kid]
                    out[seq] = ("deleted", None, 1 + len(gone), None)
            elif t == "diner":
                if kid not in diners:
                    out[seq] = ("not_found", None, 0, None)
                elif kid in orders.values():
                    out[seq] = ("blocked", None, 0, None)
                else:
                    diners.discard(kid)
                    out[seq] = ("deleted", None, 1, None)
            elif t == "menu_item":
                if kid not in items:
                    out[seq] = ("not_found", None, 0, None)
                elif any(i == kid for _, i in lines.values()):
                    out[seq] = ("blocked", None, 0, None)
                else:
                    del items[kid]
                    out[seq] = ("deleted", None, 1, None)
            else:
                if kid not in rest:
                    out[seq] = ("not_found", None, 0, None)
                else:
                    mine = [i for i, r in items.items() if r == kid]
                    named = {i for _, i in lines.values()}
                    if any(i in named for i in mine):
                        out[seq] = ("blocked", None, 0, None)
                    else:
                        for i in mine:
                            del items[i]
                        rest.discard(kid)
                        out[seq] = ("deleted", None, 1 + len(mine), None)
        else:
            out[seq] = ("rejected", None, 0, "bad_action")
    return out, dict(rest=rest, items=set(items), diners=diners, orders=set(orders),
                     lines=set(lines), pays=set(pays))


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_admin_log_equals_row_by_row_replay(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    got = admin.run_apply_admin_changes(spark, d, str(tmp_path))
    want, state = replay(d)
    mine = {r.seq: (r.outcome, r.new_id, r.removed_rows, r.reason) for r in got.collect()}
    assert mine == want
    t = read_published(spark, str(tmp_path / "tables"))
    ids = lambda df: {r[0] for r in df.select(df.columns[0]).collect()}
    assert ids(t.restaurant) == state["rest"]
    assert ids(t.menu_item) == state["items"]
    assert ids(t.diner) == state["diners"]
    assert ids(t.food_order) == state["orders"]
    assert ids(t.order_line) == state["lines"]
    assert ids(t.payment) == state["pays"]


@pytest.mark.parametrize("name", ["add_restaurants", "add_menu_items", "delete_cascade",
                                  "delete_restrict"])
def test_admin_job_matches_sql(spark, odd, tmp_path, name):
    got = getattr(admin, f"run_{name}")(spark, odd, str(tmp_path))
    assert assert_same_rows(got, getattr(admin, f"{name.upper()}_SQL"), odd) > 0


def test_delete_cascade_removes_dependants(spark, odd, tmp_path):
    got = admin.run_delete_cascade(spark, odd, str(tmp_path))
    t = read_published(spark, str(tmp_path / "tables"))
    gone = [r.key_id for r in got.filter("target = 'restaurant' AND outcome = 'deleted'").collect()]
    if gone:
        assert t.menu_item.filter(F.col("restaurant_id").isin(gone)).count() == 0
    orders = [r.key_id for r in got.filter("target = 'food_order' AND outcome = 'deleted'").collect()]
    if orders:
        assert t.order_line.filter(F.col("order_id").isin(orders)).count() == 0


def test_earlier_deletes_unblock_later_ones(spark):
    from seed import AS_OF, log, seed_tables

    def row(seq, action, target=None, key_id=None, restaurant_id=None, name=None, price=None):
        return (seq, action, target, key_id, restaurant_id, name,
                "somewhere" if action.lower() == "add_restaurant" else None, None, None,
                D(price) if price is not None else None, AS_OF)

    changes = log(spark, "admin_change", [
        row(1, "delete", "food_order", 1),
        row(2, "delete", "payment", 1),
        row(3, "delete", "Food_Order ", 1),
        row(4, "delete", "food_order", 1),
        row(5, "delete", "restaurant", 1),
        row(6, "add_item", restaurant_id=1, name="late dish", price=5),
        row(7, "ADD_RESTAURANT", name="new place"),
        row(8, "add_item", restaurant_id=4, name="new dish", price=7),
        row(9, "delete", "menu_item", 13),
        row(10, "delete", "diner", 1),
        row(11, "delete", "diner", 2),
        row(12, "delete", "restaurant", 4),
        row(13, "delete", "menu_item", 6),
        row(14, "remove", "diner", 2),
        row(15, "delete", "dinner", 2),
        row(16, "delete", "payment", None),
    ])
    result = admin.apply_admin_changes(seed_tables(spark), changes)
    got = {r.seq: (r.outcome, r.new_id, r.removed_rows, r.reason)
           for r in result.outcomes.collect()}
    assert got == {
        1: ("blocked", None, 0, None), 2: ("deleted", None, 1, None),
        3: ("deleted", None, 4, None), 4: ("not_found", None, 0, None),
        5: ("deleted", None, 6, None), 6: ("rejected", None, 0, "unknown_restaurant"),
        7: ("accepted", 4, 0, None), 8: ("accepted", 13, 0, None),
        9: ("deleted", None, 1, None), 10: ("deleted", None, 1, None),
        11: ("blocked", None, 0, None), 12: ("deleted", None, 1, None),
        13: ("blocked", None, 0, None), 14: ("rejected", None, 0, "bad_action"),
        15: ("rejected", None, 0, "bad_target"), 16: ("rejected", None, 0, "bad_target"),
    }
    assert result.refresh
    t = result.final_tables()
    assert {r.restaurant_id for r in t.restaurant.collect()} == {2, 3}
    assert {r.item_id for r in t.menu_item.collect()} == {6, 7, 8, 9, 10, 11, 12}
    assert {r.order_detail_id for r in t.order_line.collect()} == {4, 5}


def test_delete_keys_follow_each_tables_rule(spark):
    from seed import seed_tables

    t = seed_tables(spark)
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "key_id long")
    out = {(r.target, r.key_id): (r.outcome, r.removed_rows)
           for r in admin.delete_keys(t, "restaurant", keys(3, 1, 7)).outcomes.collect()}
    assert out == {("restaurant", 3): ("deleted", 3), ("restaurant", 1): ("blocked", 0),
                   ("restaurant", 7): ("not_found", 0)}
    out = {r.key_id: r.outcome
           for r in admin.delete_keys(t, "menu_item", keys(1, 2)).outcomes.collect()}
    assert out == {1: "blocked", 2: "deleted"}
    assert admin.delete_keys(t, "food_order", keys(1)).outcomes.first().outcome == "blocked"
    assert admin.delete_keys(t, "diner", keys(1)).outcomes.first().outcome == "blocked"
