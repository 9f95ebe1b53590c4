"""Wide facts, baskets, double accounts, retention and the change feed."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordersmith.operators.changes import apply_row_changes, row_changes
from ordersmith.operators.lookback import with_previous
from ordersmith.plans import baskets, change_feed, diners, order_facts
from ordersmith.schema import STORED_SCHEMAS
from ordersmith.sources.snapshot import read_published, read_tables

from conftest import as_rows, assert_same_rows
from seed import AS_OF, log, seed_tables


@pytest.mark.parametrize("module,name", [
    (order_facts, "order_line_facts"), (baskets, "items_ordered_together"), (baskets, "double_orders"),
    (diners, "merge_duplicate_diners"), (diners, "diner_retention"),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, module, name):
    d = request.getfixturevalue(folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(module, f"run_{name}")(spark, d), sql, d) > 0


def table(spark, name, rows):
    return spark.createDataFrame(rows, STORED_SCHEMAS[name])


def test_one_month_of_facts_reads_one_folder(spark, tmp_path):
    t = seed_tables(spark)
    orders = [(1, 1, datetime(2025, 1, 31, 23, 59), "completed", None),
              (2, 2, datetime(2025, 2, 1), "pending", None), (3, 1, None, "pending", None)]
    lines = [(1, 1, 1, 2, None), (2, 2, 4, 1, None), (3, 3, 4, 1, None), (4, None, 99, 1, None)]
    t = t.with_tables(food_order=table(spark, "food_order", orders),
                      order_line=table(spark, "order_line", lines))
    order_facts.write_facts(order_facts.order_line_facts(t), str(tmp_path / "facts"))
    assert {p.name for p in (tmp_path / "facts").glob("order_month=*")} == {
        "order_month=2025-01-01", "order_month=2025-02-01", "order_month=__HIVE_DEFAULT_PARTITION__"}
    assert order_facts.read_facts(spark, str(tmp_path / "facts")).count() == 4
    # Deliberately spoilt: reading January must not touch the other months.
    for other in (tmp_path / "facts").glob("order_month=[!2]*/*.parquet"):
        other.write_bytes(b"no table")
    for other in (tmp_path / "facts").glob("order_month=2025-02-01/*.parquet"):
        other.write_bytes(b"no table")
    january = order_facts.read_facts(spark, str(tmp_path / "facts"), date(2025, 1, 1))
    assert [r.order_detail_id for r in january.collect()] == [1]
    assert "PartitionFilters: [isnotnull(order_month" in january._jdf.queryExecution().toString()


def test_companions_of_a_very_common_item(spark):
    rnd = random.Random(6)
    orders = {o: {1, *rnd.choices(range(2, 40), k=rnd.randint(0, 6))} if rnd.random() < 0.4
              else set(rnd.choices(range(2, 40), k=3)) for o in range(300)}
    lines = [(o, i) for o, items in orders.items() for i in [*items, *items]] + [(None, 1), (5, 77), (5, None)]
    t = seed_tables(spark).with_tables(
        menu_item=table(spark, "menu_item", [(i, 1, "dish", None, None) for i in range(1, 60)]),
        order_line=table(spark, "order_line", [(n, o, i, 1, None) for n, (o, i) in enumerate(lines)]))
    want = []
    for item in range(1, 60):
        own = [s for s in orders.values() if item in s]
        counts = Counter(other for s in own for other in s if other != item)
        for rank, (other, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            want.append((item, rank, other, n, n / len(own)))
    assert as_rows(baskets.items_ordered_together(t).collect()) == as_rows(want)


def test_repeated_orders_in_any_spelling(spark):
    at = [datetime(2026, 1, d) for d in range(1, 20)]
    requests = [(10, 1, "1,2", "2,1", at[5]), (11, 1, " 2, +1 ", "01,2", at[3]), (12, 1, "1,2,3", "2,1", at[6]),
                (13, 2, "1,2", "2,1", at[7]), (14, 1, "1", "2", at[8]), (15, 1, "1,1", "1,1", at[9]),
                (16, 1, "", "", at[9]), (17, 1, None, None, at[9]), (18, 1, None, None, at[9]),
                (19, 1, "1,1", "1,1", at[9]), (20, 7, "1", "1", at[9]), (21, 7, "1", "1", at[9])]
    got = baskets.double_orders(seed_tables(spark), log(spark, "order_request", requests)).collect()
    assert sorted((r.seq, r.earlier_seq, r.order_id - r.earlier_order_id) for r in got) == [
        (11, 10, 1), (12, 11, 1), (19, 15, 3)]
    assert {r.seq: (r.requested_at, r.earlier_requested_at) for r in got}[11] == (at[3], at[5])


def test_a_hot_group_looks_back_across_buckets(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice(["hot", "hot", None, "b", "c"]), s) for s in rnd.sample(range(5000), 800)]
    got = with_previous(spark.createDataFrame(rows, "g string, s long"), ["g"], "s", ["s"], bits=4)
    last, want = {}, set()
    for g, s in sorted(rows, key=lambda r: r[1]):
        want.add((g, s, last.get(g)))
        last[g] = s
    assert {(r.g, r.s, r.previous and r.previous.s) for r in got.collect()} == want


def test_merged_diners_lose_no_order(spark, odd, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    merged = diners.run_merge_duplicate_diners(spark, odd, first).collect()
    old, new = read_tables(spark, odd), read_published(spark, first)
    gone = {r.customer_id: r.kept_id for r in merged}
    assert new.diner.count() == old.diner.count() - len(gone)
    want = {(r.order_id, gone.get(r.customer_id, r.customer_id)) for r in old.food_order.collect()}
    assert sorted(map(str, want)) == sorted(str((r.order_id, r.customer_id)) for r in new.food_order.collect())
    assert diners.run_merge_duplicate_diners(spark, first, second).collect() == []


def test_months_of_a_few_diners(spark):
    def order(n, diner, *day):
        return (n, diner, datetime(*day) if day else None, "pending", None)

    orders = [order(1, 1, 2025, 1, 31), order(2, 1, 2025, 3, 1), order(3, 1, 2025, 3, 31),
              order(4, 2, 2025, 1, 1), order(5, 3, 2025, 12, 31), order(6, 3, 2026, 1, 1),
              order(7, None, 2025, 1, 1), order(8, 4), order(2, 1, 2025, 3, 1)]
    t = seed_tables(spark).with_tables(food_order=table(spark, "food_order", orders))
    january, december = date(2025, 1, 1), date(2025, 12, 1)
    assert {tuple(r) for r in diners.diner_retention(t).collect()} == {
        (january, 0, 2, 2, 1.0), (january, 2, 2, 1, 0.5), (december, 0, 1, 1, 1.0),
        (december, 1, 1, 1, 1.0)}


def test_changes_of_a_few_rows(spark):
    old = [(1, "A", None, None, None, "h"), (2, "B", "b", None, None, "h"), (3, "C", "c", "1", None, "h")]
    new = [(1, "A", None, None, None, "h"), (2, "b", "b", "9", None, "h"), (4, "D", None, None, None, "h")]
    got = row_changes(table(spark, "diner", old), table(spark, "diner", new), "diner").collect()
    assert sorted((r.customer_id, r.change, r.changed_columns, r.phone) for r in got) == [
        (2, "updated", ["name", "phone"], "9"), (3, "deleted", None, None), (4, "inserted", None, None)]


def test_the_feed_brings_old_tables_up_to_date(spark, odd, tmp_path):
    feed = change_feed.run_nightly_change_feed(spark, odd, str(tmp_path), AS_OF)
    old = read_tables(spark, odd)
    new = read_published(spark, f"{tmp_path}/night/4_apply_line_changes/tables")
    changes = {r.table_name for r in feed.filter(F.col("change") == "inserted").collect()}
    assert changes == set(change_feed.FOLLOWED)
    assert feed.count() == feed.select("table_name", "row_key").distinct().count()
    for name in change_feed.FOLLOWED:
        stored = spark.read.parquet(f"{tmp_path}/changes/{name}.parquet")
        followed = apply_row_changes(old.get(name), stored, name)
        assert as_rows(followed.collect()) == as_rows(new.get(name).distinct().collect()), name
