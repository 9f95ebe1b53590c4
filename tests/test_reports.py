from decimal import Decimal

import pytest

from ordersmith.plans import amounts, reports
from ordersmith.sources.snapshot import read_tables

from conftest import assert_same_rows
from seed import seed_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_summary_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    n = assert_same_rows(reports.run_order_summary(spark, d), reports.ORDER_SUMMARY_SQL, d)
    assert n > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_order_summary_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(reports.run_refreshed_order_summary(spark, d),
                     reports.REFRESHED_ORDER_SUMMARY_SQL, d)


def test_full_menu_and_directory(spark, odd):
    assert_same_rows(reports.run_full_menu(spark, odd), reports.FULL_MENU_SQL, odd)
    df = reports.run_customer_directory(spark, odd)
    assert df.columns == ["customer_id", "name", "email"]
    assert_same_rows(df, reports.CUSTOMER_DIRECTORY_SQL, odd)


@pytest.mark.parametrize("name", ["price_lines", "order_totals"])
def test_amount_operators_match_sql(spark, odd, name):
    job = getattr(amounts, f"run_{name}")
    sql = getattr(amounts, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, odd), sql, odd)


def test_refresh_amounts_writes_and_is_idempotent(spark, odd, tmp_path):
    first = tmp_path / "first"
    got = amounts.run_refresh_amounts(spark, odd, str(first))
    assert_same_rows(got, amounts.REFRESH_AMOUNTS_SQL, odd)
    again = amounts.run_refresh_amounts(spark, str(first), str(tmp_path / "second"))
    a = {r.order_id: r.total_amount for r in got.collect()}
    b = {r.order_id: r.total_amount for r in again.collect()}
    assert a == b
    lines1 = read_tables(spark, str(first)).order_line.collect()
    lines2 = read_tables(spark, str(tmp_path / "second")).order_line.collect()
    assert sorted(lines1, key=lambda r: r.order_detail_id) == sorted(
        lines2, key=lambda r: r.order_detail_id)
    assert any(r.total_amount == Decimal("0.00") for r in got.collect())


def test_views_are_read_by_name(spark):
    tables = seed_tables(spark)
    for _ in range(2):
        reports.register_views(tables)
    assert spark.sql("SELECT * FROM order_summary").collect() == reports.order_summary(tables).collect()
    assert spark.sql("SELECT * FROM full_menu").columns == reports.full_menu(tables).columns
