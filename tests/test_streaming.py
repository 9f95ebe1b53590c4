import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from ordersmith.operators.ids import assign_ids
from ordersmith.plans import line_changes, ordering, payments, signups
from ordersmith.schema import LOG_SCHEMAS
from ordersmith.sources.snapshot import read_log, read_published, read_tables, write_tables
from ordersmith.streaming import jobs
from ordersmith.streaming.memory import with_earlier
from seed import AS_OF, log, seed_tables


def split_log(spark, folder, name, out, pieces):
    """Write a log as ``pieces`` files in seq order, oldest first, as arriving files."""
    log = read_log(spark, folder, name)
    n = log.count()
    ranked = assign_ids(log, "_pos", 0)
    paths = []
    for k in range(pieces):
        part = ranked.filter((F.col("_pos") * pieces / n).cast("long") == k).drop("_pos")
        path = f"{out}/piece-{k}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    files = []
    for k, path in enumerate(paths):
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                target = f"{out}/incoming/{k:04d}.parquet"
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(f"{path}/{f}", target)
                os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
                files.append(target)
    return f"{out}/incoming", files


def _aside(f):
    return os.path.join(os.path.dirname(os.path.dirname(f)), "not-yet-" + os.path.basename(f))


def hold_back(files, keep):
    """Move all but the first ``keep`` files out of the stream folder, as if not arrived yet."""
    later = files[keep:]
    for f in later:
        os.rename(f, _aside(f))
    return later


def arrive(files):
    for f in files:
        os.rename(_aside(f), f)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_signups_equal_batch_and_resume(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "signup_request", str(tmp_path / "src"), 5)
    later = hold_back(files, 2)
    out = str(tmp_path / "out")
    jobs.stream_register_customers(spark, odd, out, source=source)
    arrive(later)
    got = jobs.stream_register_customers(spark, odd, out, source=source)
    batch = signups.run_register_customers(spark, odd, str(tmp_path / "batch"))
    assert rows(got) == rows(batch)
    assert spark.read.parquet(f"{out}/outcomes").select("batch").distinct().count() >= 2
    diner = jobs.read_parts(spark, f"{out}/diner")
    want = read_published(spark, str(tmp_path / "batch" / "tables")).diner
    assert rows(diner) == rows(want)


def test_stream_logins_equal_batch(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "login_attempt", str(tmp_path / "src"), 3)
    later = hold_back(files, 1)
    out = str(tmp_path / "out")
    jobs.stream_match_logins(spark, odd, out, source=source)
    arrive(later)
    got = jobs.stream_match_logins(spark, odd, out, source=source)
    assert rows(got) == rows(signups.run_match_logins(spark, odd))


def test_stream_orders_equal_batch_and_resume(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "order_request", str(tmp_path / "src"), 4)
    later = hold_back(files, 2)
    out = str(tmp_path / "out")
    as_of = read_log(spark, odd, "order_request").agg(F.max("requested_at")).first()[0]
    jobs.stream_place_orders(spark, odd, out, as_of=as_of, source=source)
    arrive(later)
    got = jobs.stream_place_orders(spark, odd, out, as_of=as_of, source=source)
    batch = ordering.run_place_orders(spark, odd, str(tmp_path / "batch"), as_of=as_of)
    assert rows(got) == rows(batch)
    want = read_published(spark, str(tmp_path / "batch" / "tables"))
    for name in ("food_order", "order_line"):
        assert rows(jobs.read_parts(spark, f"{out}/{name}")) == rows(want.get(name))


def test_restarted_order_stream_keeps_its_date_and_completes_its_base(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "order_request", str(tmp_path / "src"), 3)
    later = hold_back(files, 1)
    out = str(tmp_path / "out")
    # What a stop leaves while the stored rows are still being written.
    read_log(spark, odd, "order_request").limit(0).write.parquet(f"{out}/food_order/batch=-1")
    first, second = datetime(2026, 1, 1), datetime(2026, 2, 2)
    jobs.stream_place_orders(spark, odd, out, as_of=first, source=source)
    arrive(later)
    jobs.stream_place_orders(spark, odd, out, as_of=second, source=source)
    orders = spark.read.parquet(f"{out}/food_order")
    assert {r[0] for r in orders.filter("batch >= 0").select("order_date").distinct().collect()} \
        == {first}
    assert orders.filter("batch = -1").count() > 0


def test_stream_payments_equal_batch(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "payment_request", str(tmp_path / "src"), 4)
    out = str(tmp_path / "out")
    as_of = read_log(spark, odd, "payment_request").agg(F.max("requested_at")).first()[0]
    got = jobs.stream_record_payments(spark, odd, out, as_of=as_of, source=source)
    batch = payments.run_record_payments(spark, odd, str(tmp_path / "batch"), as_of=as_of)
    assert rows(got) == rows(batch)
    want = read_published(spark, str(tmp_path / "batch" / "tables")).payment
    assert rows(jobs.read_parts(spark, f"{out}/payment")) == rows(want)


def test_stream_line_changes_equal_batch(spark, odd, tmp_path):
    source, files = split_log(spark, odd, "line_change", str(tmp_path / "src"), 3)
    later = hold_back(files, 1)
    out = str(tmp_path / "out")
    jobs.stream_line_changes(spark, odd, out, source=source)
    arrive(later)
    got = jobs.stream_line_changes(spark, odd, out, source=source)
    batch = line_changes.run_apply_line_changes(spark, odd, str(tmp_path / "batch"))
    assert rows(got) == rows(batch)
    mine = read_published(spark, jobs.latest_line_tables(spark, out))
    want = read_published(spark, str(tmp_path / "batch" / "tables"))
    for name in ("food_order", "order_line"):
        assert rows(mine.get(name)) == rows(want.get(name))


def test_stream_reads_a_stored_log_file(spark, sf001):
    got = jobs.run_stream_register_customers(spark, sf001)
    assert got.count() == read_log(spark, sf001, "signup_request").count()


def arriving(spark, tmp_path, name, parts):
    """A stream folder with one file per list of rows, oldest first."""
    incoming = tmp_path / "incoming"
    os.makedirs(incoming)
    for k, part_rows in enumerate(parts):
        log(spark, name, part_rows).coalesce(1).write.parquet(str(tmp_path / f"p{k}"))
        part = next(f for f in os.listdir(tmp_path / f"p{k}") if f.endswith(".parquet"))
        os.rename(tmp_path / f"p{k}" / part, incoming / f"{k:04d}.parquet")
        os.utime(incoming / f"{k:04d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    return str(incoming)


def test_line_stream_appends_and_can_be_read_after_every_micro_batch(spark, tmp_path):
    data = str(tmp_path / "data")
    write_tables(seed_tables(spark), data, copy_all=True)
    tables = read_tables(spark, data)
    # Line 5 moves to order 1, changes again, goes, and is named once more; two lines are new.
    parts = [[(1, "update", 5, 1, 9, 3, AS_OF), (2, "insert", None, 2, 1, 1, AS_OF)],
             [(3, "update", 5, 2, 1, 4, AS_OF), (4, "update", 5, 2, 1, 0, AS_OF)],
             [(5, "delete", 5, None, None, None, AS_OF), (6, "update", 5, 2, 1, 1, AS_OF)],
             [(7, "update", 5, 2, 1, 1, AS_OF), (8, "insert", 1, 1, 12, 1, AS_OF),
              (9, "update", 6, 1, 1, 1, AS_OF)]]
    out = str(tmp_path / "out")
    got = jobs.stream_line_changes(spark, data, out, source=arriving(
        spark, tmp_path, "line_change", parts))
    for k in range(len(parts)):
        changes = log(spark, "line_change", sum(parts[:k + 1], []))
        batch = line_changes.apply_line_changes(tables, changes)
        want, mine = batch.final_tables(), jobs.current_line_tables(tables, out, k)
        for name in ("food_order", "order_line"):
            assert rows(mine.get(name)) == rows(want.get(name)), (k, name)
    assert rows(got) == rows(batch.outcomes)
    versions = spark.read.parquet(f"{out}/line_version").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in versions} == {0: 2, 1: 1, 2: 1, 3: 1}


def test_keys_of_earlier_micro_batches_are_known(spark, tmp_path):
    def ask(seq, order, status="pending"):
        return seq, order, "Cash", status, AS_OF

    stream = spark.readStream.schema(LOG_SCHEMAS["payment_request"]).option(
        "maxFilesPerTrigger", 1).parquet(arriving(spark, tmp_path, "payment_request", [
            [ask(1, 7), ask(2**60 + 1, None), ask(3, 8, None)], [ask(4, 7), ask(5, 8)],
            [ask(6, 7), ask(7, 8), ask(8, None)]]))
    marked = with_earlier(stream, F.col("order_id"), F.when(
        F.col("payment_status").isNotNull(), F.col("seq").cast("string")), F.col("seq"))
    out = str(tmp_path / "marked")
    marked.writeStream.option("checkpointLocation", str(tmp_path / "progress")).trigger(
        availableNow=True).start(out, format="parquet").awaitTermination()
    found = spark.read.parquet(out)
    assert {r.seq: r.earlier for r in found.collect()} == {
        1: None, 2**60 + 1: None, 3: None, 4: "1", 5: None, 6: "4", 7: "5", 8: None}
    assert {r.requested_at for r in found.collect()} == {AS_OF}


def test_stored_log_in_several_files_is_decided_in_seq_order(spark, tmp_path):
    data = str(tmp_path / "data")
    tables = seed_tables(spark)
    write_tables(tables.with_tables(
        payment=tables.payment.limit(0),
        food_order=tables.food_order.withColumn("total_amount", F.lit(9).cast("decimal(10,2)")),
    ), data, copy_all=True)
    ask = [(seq, order, "Cash", "pending", AS_OF) for seq, order in ((1, 1), (2, 2), (3, 1), (4, 2))]
    # The files' times run against seq: the later requests were written first.
    os.rename(arriving(spark, tmp_path, "payment_request", [ask[2:], ask[:2]]),
              f"{data}/payment_request.parquet")
    got = jobs.run_stream_record_payments(spark, data)
    assert {r.seq: r.reason for r in got.collect()} == {
        1: None, 2: None, 3: "duplicate_payment", 4: "duplicate_payment"}


def test_state_is_kept_for_groups_of_keys(spark, tmp_path):
    parts = [[(seq, seq, "Cash", "pending", AS_OF) for seq in range(start, start + 20_000)]
             for start in (0, 10_000)]
    stream = spark.readStream.schema(LOG_SCHEMAS["payment_request"]).option(
        "maxFilesPerTrigger", 1).parquet(arriving(spark, tmp_path, "payment_request", parts))
    query = with_earlier(stream, F.col("order_id"), F.lit("asked"), F.lit(0)).writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(
        str(tmp_path / "marked"), format="parquet")
    query.awaitTermination()
    found = spark.read.parquet(str(tmp_path / "marked"))
    assert found.filter("earlier = 'asked'").count() == 10_000
    # 30,000 keys, far fewer states: Python is called once for each state.
    states = query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    assert 0 < states <= 10_000
