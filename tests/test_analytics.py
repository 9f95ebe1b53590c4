import pytest

from ordersmith.plans import analytics

from conftest import assert_same_rows, duck

EXACT = [
    "payment_reconciliation", "stale_total_audit", "unpaid_orders", "restaurant_sales",
    "item_popularity", "top_items_per_restaurant", "diner_order_stats", "daily_order_totals",
    "category_sales", "payment_method_mix",
]


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, odd, name):
    job = getattr(analytics, f"run_{name}")
    sql = getattr(analytics, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, odd), sql, odd) > 0


@pytest.mark.parametrize("name,sql,key", [
    ("approx_distinct_diners_per_restaurant",
     analytics.EXACT_DISTINCT_DINERS_PER_RESTAURANT_SQL, "restaurant_id"),
    ("approx_daily_active_diners", analytics.EXACT_DAILY_ACTIVE_DINERS_SQL, "day"),
])
def test_sketches_within_five_percent(spark, sf01, name, sql, key):
    got = {r[0]: r[1] for r in getattr(analytics, f"run_{name}")(spark, sf01).collect()}
    want = {r[0]: r[1] for r in duck(sf01).execute(sql).fetchall()}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)
