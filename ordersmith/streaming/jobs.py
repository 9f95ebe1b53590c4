"""Request jobs over logs read as streams.

Each job reads its request log with Structured Streaming and decides every
micro-batch with the batch job's rules, against the tables as the earlier
micro-batches left them.  ``foreachBatch`` gives each micro-batch an id that
Spark logs in the query's checkpoint before the batch runs, so:

* every output of micro-batch ``b`` goes to a ``batch=b`` folder, written
  with overwrite: a micro-batch re-run after a failure replaces its own
  partial output instead of adding to it;
* no micro-batch reads the requests of earlier ones: next ids are a one-row
  record of the batch before, and keys claimed and current lines are short
  facts in Spark's streaming state (``memory``);
* a restarted query resumes after the last committed micro-batch, so no
  request is decided twice or skipped.

Rows must arrive in ``seq`` order (later files hold later requests); the
arrival timestamps play no part.  A log stored beside the tables has arrived
as a whole, in files of no particular order, so it is one micro-batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordersmith.functions import text_key
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.ids import max_id
from ordersmith.operators.pricing import (
    LINE_COLUMNS, ORDER_COLUMNS, added_amounts, line_amounts, orders_with_amounts,
    orders_with_totals, refresh_amounts, reprice_lines,
)
from ordersmith.operators.requests import latest_arrival
from ordersmith.plans import line_changes, ordering, payments, signups
from ordersmith.plans.amounts import write_refreshed
from ordersmith.plans.common import rejected_requests
from ordersmith.schema import LOG_SCHEMAS, STORED_SCHEMAS
from ordersmith.sources.records import attempt_folder, read_record, write_record
from ordersmith.sources.snapshot import (
    Tables, conform, materialized, new_work_folder, read_log, read_tables, write_tables,
)
from ordersmith.streaming.memory import with_earlier

BASE = -1  # batch number of the stored rows a stream starts from


def stored_log_source(data_dir: str, name: str) -> str:
    """A path pattern for a log stored in a data folder, as one Parquet file or a folder of them.

    The file stream source watches folders or patterns, not single files; the
    one-character class makes the log's own path a pattern that matches
    only it.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def log_stream(spark: SparkSession, data_dir: str, name: str, source: str | None = None,
               files_per_batch: int = 1) -> DataFrame:
    """A request log read as a stream of micro-batches of ``files_per_batch`` files.

    Without a ``source`` it is the log stored in ``data_dir``.  Its files may
    hold later requests before earlier ones, and every micro-batch reads stored
    tables, so all files that are there make one micro-batch.
    """
    stream = spark.readStream.schema(LOG_SCHEMAS[name])
    if source is None:
        return stream.parquet(stored_log_source(data_dir, name))
    return stream.option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _parts(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _write_part(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _saved(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The micro-batch written and read back, so that its streaming state is computed once."""
    _write_part(batch, f"{out_dir}/requests", batch_id)
    return batch.sparkSession.read.parquet(f"{out_dir}/requests/batch={batch_id}")


def read_parts(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch parts of a stream output, without the batch column."""
    df = spark.read.parquet(path).drop("batch")
    return conform(df, schema, path) if schema is not None else df


def _start_from(stored: DataFrame, out_dir: str, name: str) -> None:
    """Write the stored rows a stream starts from, unless an earlier start completed this."""
    spark = stored.sparkSession
    if read_record(spark, out_dir, f"base_{name}") is None:
        _write_part(stored, f"{out_dir}/{name}", BASE)
        write_record(spark, out_dir, f"base_{name}")


def _fixed_as_of(spark: SparkSession, out_dir: str, as_of: datetime | None, data_dir: str,
                 log_name: str) -> datetime:
    """The date of a stream's new rows: chosen at its first start and kept by every later one."""
    known = read_record(spark, out_dir, "as_of")
    if known is None:
        chosen = as_of or latest_arrival(read_log(spark, data_dir, log_name), "requested_at")
        known = write_record(spark, out_dir, "as_of", value=chosen.isoformat())
    return datetime.fromisoformat(known["value"])


def _ids_after(spark: SparkSession, out_dir: str, batch_id: int, **starts: int) -> dict[str, int]:
    """The next free ids after a micro-batch; ``starts`` before the first one."""
    return starts if batch_id < 0 else read_record(spark, out_dir, f"ids_after_{batch_id}")


def _run(stream: DataFrame, handler, out_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Sign-ups -------------------------------------------------------------------

def stream_register_customers(spark: SparkSession, data_dir: str, out_dir: str,
                              source: str | None = None, files_per_batch: int = 1
                              ) -> DataFrame:
    """Register diners from the sign-up stream; the diner table grows per micro-batch."""
    stored = read_tables(spark, data_dir).diner
    start = max_id(stored, "customer_id") + 1
    _start_from(stored, out_dir, "diner")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _saved(batch, out_dir, batch_id)
        claimed = batch.filter(F.col("earlier").isNotNull()).select(text_key("email").alias("_key"))
        batch = batch.drop("earlier")
        next_id = _ids_after(spark, out_dir, batch_id - 1, diner=start)["diner"]
        outcomes = signups.decide_signups(stored, batch, next_id, claimed).drop("_key")
        _write_part(outcomes, f"{out_dir}/outcomes", batch_id)
        decided = spark.read.parquet(f"{out_dir}/outcomes/batch={batch_id}")
        write_record(spark, out_dir, f"ids_after_{batch_id}",
                     diner=next_id + decided.filter(F.col("customer_id").isNotNull()).count())
        _write_part(batch.join(decided.filter(F.col("customer_id").isNotNull()), "seq")
                    .select(*signups.DINER_COLUMNS), f"{out_dir}/diner", batch_id)
        _write_part(rejected_requests(batch, decided), f"{out_dir}/rejected", batch_id)

    requests = log_stream(spark, data_dir, "signup_request", source, files_per_batch)
    _run(with_earlier(requests, text_key("email"),
                      F.when(signups.own_fault().isNull(), F.lit("claimed")), F.lit(0)),
         handle, out_dir)
    return read_parts(spark, f"{out_dir}/outcomes").select(*signups.OUTCOME_COLUMNS)


# Log-ins --------------------------------------------------------------------

def stream_match_logins(spark: SparkSession, data_dir: str, out_dir: str,
                        source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Match each arriving attempt against the fixed diner table (stream-static join).

    The file sink records each committed micro-batch in its own log, so a
    restart neither drops nor repeats matches.
    """
    diner = read_tables(spark, data_dir).diner
    attempts = log_stream(spark, data_dir, "login_attempt", source, files_per_batch)
    query = (signups.match_logins(diner, attempts).writeStream.format("parquet")
             .option("path", f"{out_dir}/matches")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/matches")


# Orders ---------------------------------------------------------------------

def stream_place_orders(spark: SparkSession, data_dir: str, out_dir: str,
                        as_of: datetime | None = None, source: str | None = None,
                        files_per_batch: int = 1) -> DataFrame:
    """Place orders from the request stream; ids continue across micro-batches.

    Prices and diners stay fixed during the stream, so after the first
    micro-batch that accepts a request has refreshed the stored rows, a later
    refresh can only change the new orders: each micro-batch prices its own
    lines and totals its own orders, and the stored part is refreshed once.
    """
    tables = read_tables(spark, data_dir)
    as_of = _fixed_as_of(spark, out_dir, as_of, data_dir, "order_request")
    order_start, line_start = ordering.id_starts(tables)
    _start_from(tables.food_order, out_dir, "food_order")
    _start_from(tables.order_line, out_dir, "order_line")
    # Stored lines that already name an order still to come count towards its total.
    early_lines = materialized(distinct_rows(tables.order_line, "order_line").filter(
        F.col("order_id") >= order_start))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = _ids_after(spark, out_dir, batch_id - 1, order=order_start, line=line_start)
        next_order, next_line = ids["order"], ids["line"]
        refreshed = next_order > order_start
        ordering.decide_orders(tables.diner, tables.menu_item, batch, next_order,
                               next_line).write.mode("overwrite").parquet(
            f"{out_dir}/decided/batch={batch_id}")
        decided = spark.read.parquet(f"{out_dir}/decided/batch={batch_id}")
        placed, placed_lines = decided.filter(F.col("order_id").isNotNull()).agg(
            F.count(F.lit(1)), F.coalesce(F.sum("_lines"), F.lit(0))).first()
        write_record(spark, out_dir, f"ids_after_{batch_id}",
                     order=next_order + placed, line=next_line + placed_lines)
        _write_part(decided.select(*ordering.OUTCOME_COLUMNS), f"{out_dir}/outcomes", batch_id)
        _write_part(rejected_requests(batch, decided), f"{out_dir}/rejected", batch_id)
        result = ordering.apply_order_outcomes(tables.with_tables(
            food_order=tables.food_order.limit(0), order_line=tables.order_line.limit(0)),
            batch, decided, as_of)
        if not result.refresh:
            return
        if not refreshed:
            folder = f"{out_dir}/_base_refreshed"
            write_refreshed(tables, folder)
            stored = read_tables(spark, folder)
            _write_part(stored.food_order, f"{out_dir}/food_order", BASE)
            _write_part(stored.order_line, f"{out_dir}/order_line", BASE)
        new = result.tables
        _write_part(refresh_amounts(new).tables.order_line, f"{out_dir}/order_line", batch_id)
        named = early_lines.join(new.food_order.select("order_id"), "order_id", "left_semi")
        lines = reprice_lines(new.order_line.unionByName(named), tables.menu_item)
        orders = orders_with_totals(new.food_order, lines)
        _write_part(orders.select(*STORED_SCHEMAS["food_order"].fieldNames()),
                    f"{out_dir}/food_order", batch_id)

    _run(log_stream(spark, data_dir, "order_request", source, files_per_batch), handle, out_dir)
    return read_parts(spark, f"{out_dir}/outcomes").select(*ordering.OUTCOME_COLUMNS)


# Payments -------------------------------------------------------------------

def stream_record_payments(spark: SparkSession, data_dir: str, out_dir: str,
                           as_of: datetime | None = None, source: str | None = None,
                           files_per_batch: int = 1) -> DataFrame:
    """Record payments from the request stream; the payment table grows per micro-batch."""
    tables = read_tables(spark, data_dir)
    as_of = _fixed_as_of(spark, out_dir, as_of, data_dir, "payment_request")
    start = max_id(tables.payment, "payment_id") + 1
    _start_from(tables.payment, out_dir, "payment")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _saved(batch, out_dir, batch_id)
        paid = tables.payment.select("order_id").unionByName(
            batch.filter(F.col("earlier").isNotNull()).select("order_id"))
        batch = batch.drop("earlier")
        next_id = _ids_after(spark, out_dir, batch_id - 1, payment=start)["payment"]
        outcomes = payments.decide_payments(tables.food_order, paid, batch, next_id)
        _write_part(outcomes, f"{out_dir}/outcomes", batch_id)
        decided = spark.read.parquet(f"{out_dir}/outcomes/batch={batch_id}")
        write_record(spark, out_dir, f"ids_after_{batch_id}",
                     payment=next_id + decided.filter(F.col("payment_id").isNotNull()).count())
        _write_part(payments.new_payments(batch, decided, as_of), f"{out_dir}/payment", batch_id)
        _write_part(rejected_requests(batch, decided), f"{out_dir}/rejected", batch_id)

    requests = log_stream(spark, data_dir, "payment_request", source, files_per_batch)
    _run(with_earlier(requests, F.col("order_id"),
                      F.when(payments.own_fault().isNull(), F.lit("claimed")), F.lit(0)),
         handle, out_dir)
    return read_parts(spark, f"{out_dir}/outcomes").select(*payments.OUTCOME_COLUMNS)


# Line changes ---------------------------------------------------------------

def stream_line_changes(spark: SparkSession, data_dir: str, out_dir: str,
                        source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Apply line changes from the change stream; amounts are refreshed per micro-batch.

    Nothing stored is rewritten.  A micro-batch appends to ``line_version``
    the lines it changed, priced, and to ``order_amount`` what they add to or
    take from their orders' amounts; prices are fixed during the stream, so
    no other amount can change.  :func:`current_line_tables` reads the tables
    as they stand after any micro-batch.  Once a run has consumed what had
    arrived, it writes them once as a complete set (:func:`latest_line_tables`).
    """
    tables = read_tables(spark, data_dir)
    line_start = max_id(tables.order_line, "order_detail_id") + 1
    _start_from(line_amounts(reprice_lines(tables.order_line, tables.menu_item)),
                out_dir, "order_amount")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = _saved(batch, out_dir, batch_id)
        before = line_changes.lines_before(tables.order_line, changes)
        changes = changes.select(*LOG_SCHEMAS["line_change"].fieldNames())
        next_line = _ids_after(spark, out_dir, batch_id - 1, line=line_start)["line"]
        line_changes.decide_line_changes(tables, changes, next_line, before).write.mode(
            "overwrite").parquet(f"{out_dir}/decided/batch={batch_id}")
        decided = spark.read.parquet(f"{out_dir}/decided/batch={batch_id}")
        _write_part(decided.select(*line_changes.OUTCOME_COLUMNS), f"{out_dir}/outcomes",
                    batch_id)
        _write_part(rejected_requests(changes, decided), f"{out_dir}/rejected", batch_id)
        applied = decided.filter(F.col("reason").isNull())
        write_record(spark, out_dir, f"ids_after_{batch_id}",
                     line=next_line + applied.filter(F.col("_op") == "insert").count())

        old = before.join(applied, "order_detail_id", "left_semi")
        new = reprice_lines(line_changes.changed_lines(old, decided), tables.menu_item)
        gone = applied.filter(F.col("_op") == "delete").select("order_detail_id")
        _write_part(new.withColumn("gone", F.lit(False)).unionByName(
            gone.withColumn("gone", F.lit(True)), allowMissingColumns=True),
            f"{out_dir}/line_version", batch_id)
        written = spark.read.parquet(f"{out_dir}/line_version/batch={batch_id}")
        _write_part(line_amounts(written.filter(~F.col("gone"))).unionByName(
            line_amounts(reprice_lines(old, tables.menu_item), sign=-1)),
            f"{out_dir}/order_amount", batch_id)
        write_record(spark, out_dir, "last_batch", batch=batch_id)

    changes = log_stream(spark, data_dir, "line_change", source, files_per_batch)
    changes = line_changes.judge_alone(tables, changes)
    deletes = F.col("_op") == "delete"
    version = F.to_json(F.struct("order_id", "item_id", "quantity"))
    _run(with_earlier(changes, F.when(F.col("_op").isin("update", "delete"), F.col("order_detail_id")),
                      F.when(deletes, F.lit(line_changes.GONE)).when(F.col("_own").isNull(), version),
                      F.when(deletes, F.lit(2**63 - 1)).otherwise(F.col("seq"))), handle, out_dir)
    _publish_lines(spark, tables, out_dir)
    return read_parts(spark, f"{out_dir}/outcomes").select(*line_changes.OUTCOME_COLUMNS)


def current_line_tables(tables: Tables, out_dir: str, batch_id: int | None = None) -> Tables:
    """The tables after a line-change stream's micro-batch ``batch_id`` (default: the last one).

    ``tables`` are those the stream started from.  Of each changed line the
    latest version counts; an order's amount is the sum of all its parts.
    """
    spark = tables.spark
    amounts = spark.read.parquet(f"{out_dir}/order_amount")
    versions = _parts(spark, f"{out_dir}/line_version")
    lines = tables.order_line
    if batch_id is None:
        batch_id = (read_record(spark, out_dir, "last_batch") or {"batch": BASE})["batch"]
    if versions is not None:
        latest = versions.filter(F.col("batch") <= batch_id).groupBy("order_detail_id").agg(
            F.max_by(F.struct("order_id", "item_id", "quantity", "subtotal", "gone"), "batch")
            .alias("now")).select("order_detail_id", "now.*")
        lines = lines.join(latest, "order_detail_id", "left_anti")
    lines = reprice_lines(lines, tables.menu_item).select(*LINE_COLUMNS)
    if versions is not None:
        lines = lines.unionByName(latest.filter(~F.col("gone")).select(*LINE_COLUMNS))
    orders = orders_with_amounts(
        tables.food_order, added_amounts(amounts.filter(F.col("batch") <= batch_id)))
    return tables.with_tables(order_line=lines, food_order=orders.select(*ORDER_COLUMNS))


def _publish_lines(spark: SparkSession, tables: Tables, out_dir: str) -> None:
    """Write the current tables as a complete set, unless that was done since the last change."""
    last = (read_record(spark, out_dir, "last_batch") or {"batch": BASE})["batch"]
    latest = read_record(spark, out_dir, "latest_tables")
    if latest is None or latest["batch"] != last:
        folder = write_tables(current_line_tables(tables, out_dir, last),
                              attempt_folder(out_dir, "tables"))
        write_record(spark, out_dir, "latest_tables", batch=last, folder=folder)


def latest_line_tables(spark: SparkSession, out_dir: str) -> str:
    """The folder of the last complete table set a line-change stream wrote."""
    return read_record(spark, out_dir, "latest_tables")["folder"]


def run_stream_register_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_register_customers(spark, data_dir, new_work_folder(spark, "stream_signups"))


def run_stream_match_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_match_logins(spark, data_dir, new_work_folder(spark, "stream_logins"))


def run_stream_place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_place_orders(spark, data_dir, new_work_folder(spark, "stream_orders"))


def run_stream_record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_record_payments(spark, data_dir, new_work_folder(spark, "stream_payments"))


def run_stream_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_line_changes(spark, data_dir, new_work_folder(spark, "stream_line_changes"))

