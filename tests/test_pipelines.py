import pathlib
from collections import Counter
from decimal import Decimal as D

import pytest

from ordersmith.plans import line_changes, nightly, ordering, resumable
from ordersmith.sources.records import attempt_folder
from ordersmith.sources.snapshot import read_log, read_published, write_tables

from conftest import assert_same_rows
from seed import AS_OF, log, seed_tables


def test_rejection_report_matches_sql(spark, odd):
    got = nightly.run_rejection_report(spark, odd)
    assert_same_rows(got, nightly.REJECTION_REPORT_SQL, odd)
    jobs = {r.job for r in got.collect()}
    assert len(jobs) == 6


def _seed_folder(spark, folder):
    """The seed tables plus one night of made-up requests, written as a data folder."""
    write_tables(seed_tables(spark), folder)
    hashed = "a" * 64  # made-up hash for the test
    logs = {
        "signup_request": [(1, "New diner", "new@example.com", None, None, hashed, AS_OF)],
        "order_request": [(1, 3, "1,2", "1,1", AS_OF), (2, 4, "1", "1", AS_OF)],
        "payment_request": [(1, 3, "Card", "pending", AS_OF), (2, 2, "Cash", "pending", AS_OF)],
        "line_change": [(1, "insert", None, 3, 5, 2, AS_OF), (2, "delete", 4, None, None, None, AS_OF)],
        "admin_change": [],
        "login_attempt": [],
    }
    for name, rows in logs.items():
        log(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")


def test_nightly_batch_sees_each_earlier_step(spark, tmp_path):
    data = str(tmp_path / "data")
    _seed_folder(spark, data)
    out = str(tmp_path / "out")
    summary = {r.order_id: r for r in nightly.run_nightly_request_batch(spark, data, out).collect()}
    # the order of the diner registered tonight is placed; the unknown diner's is not
    assert 3 in summary and 4 not in summary
    new = summary[3]
    assert new.status == "pending" and new.order_date == AS_OF and new.customer_name == "New diner"
    # the line change added a line to order 3 after its payment copied the placed total
    assert new.item_count == 3 and new.total_amount == D("950.00")
    assert new.payment_method == "Card"
    t = read_published(spark, f"{out}/4_apply_line_changes/tables")
    assert t.payment.filter("order_id = 3").first().amount == D("650.00")
    assert summary[2].total_amount == D("120.00") and summary[2].item_count == 1


def _half_written(spark, out, stage, table):
    """What a stop in the middle of a stage leaves: some rows, and no record of it."""
    folder = attempt_folder(out, stage)
    table.limit(3).write.parquet(folder)
    (pathlib.Path(out) / "_records" / stage / "_temporary").mkdir(parents=True)


@pytest.mark.parametrize("restart, once, log_name", [
    (resumable.restart_place_orders, ordering.run_place_orders, "order_request"),
    (resumable.restart_line_changes, line_changes.run_apply_line_changes, "line_change")])
def test_a_restarted_job_equals_one_run(spark, odd, tmp_path, restart, once, log_name):
    one = once(spark, odd, str(tmp_path / "one"))
    out = str(tmp_path / "restart")
    requests = read_log(spark, odd, log_name)
    _half_written(spark, out, resumable.DECIDED, requests)
    with pytest.raises(resumable.Stopped):
        restart(spark, odd, out, stop_after=resumable.DECIDED)
    _half_written(spark, out, resumable.FINISHED, requests)
    assert resumable.finished_folder(spark, out) is None
    again = restart(spark, odd, out)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, one.collect()))
    folder = resumable.finished_folder(spark, out)
    a = read_published(spark, str(tmp_path / "one" / "tables"))
    b = read_published(spark, f"{folder}/tables")
    for name in ("food_order", "order_line"):
        assert Counter(map(tuple, a.get(name).collect())) == Counter(map(tuple, b.get(name).collect()))
    # A finished job is not run again, so its published tables are never rewritten.
    assert restart(spark, odd, out).count() == again.count()
    assert resumable.finished_folder(spark, out) == folder
