import pytest
from pyspark.sql import functions as F

from ordersmith.plans import snapshots
from ordersmith.sources.snapshot import SchemaMismatch, is_published, read_published, read_tables

from conftest import assert_same_rows, duck

CHECKS = ["check_not_null", "check_bounds", "check_domains", "check_unique",
          "check_foreign_keys"]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, odd, name):
    job = getattr(snapshots, f"run_{name}")
    sql = getattr(snapshots, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, odd), sql, odd) > 0


def test_validate_snapshot_writes_every_violation(spark, odd, tmp_path):
    got = snapshots.run_validate_snapshot(spark, odd, str(tmp_path))
    assert_same_rows(got, snapshots.VALIDATE_SNAPSHOT_SQL, odd)
    rules = {r.rule for r in got.select("rule").distinct().collect()}
    assert {"not_null", "too_long", "bad_value", "bad_quantity", "duplicate_key",
            "duplicate_email", "second_payment", "orphan"} <= rules


def test_load_snapshot_publishes_an_unchanged_set(spark, sf001, tmp_path):
    out = str(tmp_path / "set")
    counts = {r.table_name: r.row_count for r in snapshots.run_load_snapshot(spark, sf001, out).collect()}
    con = duck(sf001)
    for name, n in counts.items():
        assert n == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    assert is_published(spark, out)
    copy = read_published(spark, out)
    assert copy.food_order.count() == counts["food_order"]


def test_load_snapshot_refuses_a_mistyped_table(spark, sf001, tmp_path):
    bad = tmp_path / "bad"
    t = read_tables(spark, sf001)
    for name, df in t.items():
        if name == "order_line":
            df = df.withColumn("quantity", F.col("quantity").cast("double"))
        df.write.parquet(str(bad / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        snapshots.run_load_snapshot(spark, str(bad), str(tmp_path / "out"))
    assert not is_published(spark, str(tmp_path / "out"))


def test_quarantine_splits_every_row_once(spark, odd, tmp_path):
    q = snapshots.run_quarantine_snapshot(spark, odd, str(tmp_path))
    assert q.columns == ["table_name", "row_key", "reasons"]
    clean = read_published(spark, str(tmp_path / "clean"))
    con = duck(odd)
    bad = {}
    for r in q.collect():
        bad.setdefault(r.table_name, set()).add(r.row_key)
        assert list(r.reasons) == sorted(set(r.reasons))
    for name, df in clean.items():
        key = df.columns[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        kept = {r[0] for r in df.select(key).collect()}
        assert not kept & bad.get(name, set())
        assert len(kept) + len(bad.get(name, set())) == distinct
    # the lowest id of a group sharing an email stays clean unless another rule hits it
    firsts = con.execute("""
        SELECT min(customer_id) FROM diner WHERE email IS NOT NULL
        GROUP BY lower(rtrim(email)) HAVING count(*) > 1""").fetchall()
    reasons = {r.row_key: r.reasons for r in q.filter("table_name = 'diner'").collect()}
    assert all("duplicate_email" not in reasons.get(f[0], []) for f in firsts)


def test_bootstrap_counts_add_up_and_payments_copy_totals(spark, odd, tmp_path):
    counts = snapshots.run_bootstrap_database(spark, odd, str(tmp_path)).collect()
    con = duck(odd)
    for r in counts:
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {r.table_name})").fetchone()[0]
        assert r.loaded_rows + r.rejected_rows == distinct, r
    db = read_published(spark, str(tmp_path / "database"))
    assert snapshots.integrity.all_violations(db).count() == 0
    joined = db.payment.join(db.food_order, "order_id")
    assert joined.filter(F.col("amount") != F.col("total_amount")).count() == 0
    assert joined.count() == db.payment.count()
