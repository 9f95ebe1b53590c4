"""Jobs over a whole snapshot of the six stored tables.

* ``load_snapshot`` re-reads an export under the declared schemas and writes
  it as one published set.
* The ``check_*`` jobs and ``validate_snapshot`` report constraint violations.
* ``quarantine_snapshot`` splits the tables into clean and quarantined rows.
* ``bootstrap_database`` builds a consistent database from the clean rows,
  loading tables in dependency order and deriving every amount.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators import integrity
from ordersmith.operators.dedup import exact_distinct
from ordersmith.operators.pricing import (
    LINE_COLUMNS, ORDER_COLUMNS, line_amounts, reprice, with_amounts,
)
from ordersmith.schema import COPIED_TABLES, PRIMARY_KEY, STORED_SCHEMAS, STORED_TABLES
from ordersmith.sources.snapshot import (
    Tables, materialized, new_work_folder, publish, read_log, read_table, read_tables, table_path,
    write_table, write_tables,
)


# Loading ----------------------------------------------------------------------

def load_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy the six tables, unchanged, into a new published set; count their rows.

    Every table is read under its declared schema first, so a missing or
    mistyped column fails the job before anything is written.
    """
    tables = read_tables(spark, data_dir)
    write_tables(tables, out_dir, copy_all=True)
    written = read_tables(spark, out_dir)
    counts = [
        written.get(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def run_load_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    return load_snapshot(spark, data_dir, out_dir or new_work_folder(spark, "load_snapshot"))


# Checks -----------------------------------------------------------------------

def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_not_null(read_tables(spark, data_dir))


def run_check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_bounds(read_tables(spark, data_dir),
                                  read_log(spark, data_dir, "admin_change"))


def run_check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_domains(read_tables(spark, data_dir))


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(read_tables(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(read_tables(spark, data_dir))


def validate_snapshot(tables: Tables) -> DataFrame:
    """Every violation of every rule in the six stored tables."""
    return integrity.all_violations(tables)


def run_validate_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Write the violations table and return it."""
    out = out_dir or new_work_folder(spark, "validate_snapshot")
    validate_snapshot(read_tables(spark, data_dir)).write.mode("overwrite").parquet(
        table_path(out, "violations"))
    return spark.read.parquet(table_path(out, "violations"))


# Quarantine -------------------------------------------------------------------

def collapse(tables: Tables) -> Tables:
    """The tables with exact repeated rows collapsed to one copy."""
    return Tables(**{name: df if name in tables.single else exact_distinct(df, name)
                     for name, df in tables.items()}, single=COPIED_TABLES)


def quarantine_reasons(tables: Tables) -> DataFrame:
    """``table_name, row_key, reasons``: every collapsed row that breaks a rule.

    A group of diners sharing an email, or of payments sharing an order,
    keeps its lowest id clean; references are judged against the tables as
    read.
    """
    rows = collapse(tables)
    violations = integrity.all_violations(rows, parents=tables, spare_first=True)
    return violations.groupBy("table_name", "row_key").agg(
        F.sort_array(F.collect_set("rule")).alias("reasons"))


def clean_rows(tables: Tables, quarantined: DataFrame) -> Tables:
    """The collapsed tables without their quarantined rows."""
    rows = collapse(tables)
    out = {}
    for name, df in rows.items():
        key = PRIMARY_KEY[name]
        bad = quarantined.filter(F.col("table_name") == name).select(F.col("row_key").alias(key))
        out[name] = df.join(bad, key, "left_anti").select(*STORED_SCHEMAS[name].fieldNames())
    return Tables(**out)


def quarantine_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean tables as a set and the quarantined rows with their reasons."""
    tables = read_tables(spark, data_dir)
    write_table(quarantine_reasons(tables), out_dir, "quarantine")
    quarantined = spark.read.parquet(table_path(out_dir, "quarantine"))
    write_tables(clean_rows(tables, quarantined), f"{out_dir}/clean")
    return quarantined


def run_quarantine_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    return quarantine_snapshot(spark, data_dir, out_dir or new_work_folder(spark, "quarantine"))


# Bootstrap --------------------------------------------------------------------

def _keep_known(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    return df.join(parent.select(F.col(parent_key).alias(column)), column, "left_semi")


def bootstrap_database(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the clean rows in dependency order, derive every amount, count per table.

    A row is rejected when it is quarantined, when a row it references was
    rejected, or when its order's total does not fit.  Each table is written
    as soon as it is loaded and read back by the tables that reference it, so
    every step starts from stored data instead of recomputing the steps
    before it.  Copies are collapsed and stored once, for all checks to read.
    The loaded set is published after all six tables.
    """
    tables = collapse(read_tables(spark, data_dir))
    tables = tables.with_tables(single=COPIED_TABLES, **{
        name: materialized(tables.get(name)) for name in COPIED_TABLES})
    write_table(quarantine_reasons(tables), out_dir, "quarantine")
    quarantined = spark.read.parquet(table_path(out_dir, "quarantine"))
    clean = clean_rows(tables, quarantined)
    database = f"{out_dir}/database"
    work = f"{out_dir}/_work"

    def load(name: str, df: DataFrame, folder: str = database) -> DataFrame:
        write_table(df, folder, name)
        return read_table(spark, folder, name) if folder == database else spark.read.parquet(
            table_path(folder, name))

    restaurant = load("restaurant", clean.restaurant)
    menu_item = load("menu_item", _keep_known(clean.menu_item, "restaurant_id", restaurant,
                                              "restaurant_id"))
    diner = load("diner", clean.diner)
    orders = load("orders", _keep_known(clean.food_order, "customer_id", diner, "customer_id"),
                  work)
    # Rows that share an id are quarantined, so neither lines nor orders hold copies here.
    lines = reprice(_keep_known(clean.order_line, "item_id", menu_item, "item_id"), menu_item)
    # Lines of unknown orders are quarantined, so only the few rejected orders are looked up.
    lost = load("rejected_orders", tables.food_order.select("order_id").join(
        orders, "order_id", "left_anti"), work)
    priced = load("priced_lines", lines.join(lost, "order_id", "left_anti"), work)
    totaled = with_amounts(orders, line_amounts(priced))
    food_order = load("food_order", totaled.filter(~F.col("overflow")).select(*ORDER_COLUMNS))
    fitting = food_order.select("order_id", "total_amount")
    overflowed = load("overflowed", orders.select("order_id").join(
        fitting, "order_id", "left_anti"), work)
    load("order_line", priced.join(overflowed, "order_id", "left_anti").select(*LINE_COLUMNS))
    # Payments copy their order's derived total, as a payment does when made.
    load("payment", _keep_known(clean.payment, "order_id", fitting, "order_id").drop("amount")
         .join(fitting.withColumnRenamed("total_amount", "amount"), "order_id")
         .select(*STORED_SCHEMAS["payment"].fieldNames()))
    publish(spark, database, list(STORED_TABLES))

    written = read_tables(spark, database)
    overflowed = overflowed.withColumnRenamed("order_id", "row_key")
    rejected = []
    for name in STORED_TABLES:
        key = PRIMARY_KEY[name]
        gone = tables.get(name).select(F.col(key).alias("row_key")).join(
            written.get(name).select(F.col(key).alias("row_key")), "row_key", "left_anti")
        reasons = quarantined.filter(F.col("table_name") == name).select("row_key", "reasons")
        fallback = F.array(F.lit("rejected_reference"))
        if name == "food_order":
            gone = gone.join(overflowed.withColumn("_overflow", F.lit(True)), "row_key", "left")
            fallback = F.when(F.col("_overflow"), F.array(F.lit("overflow"))).otherwise(fallback)
        rejected.append(gone.join(reasons, "row_key", "left").select(
            F.lit(name).alias("table_name"), "row_key",
            F.coalesce("reasons", fallback).alias("reasons")))
    write_table(reduce(DataFrame.unionByName, rejected), out_dir, "rejected")
    rejected = spark.read.parquet(table_path(out_dir, "rejected"))

    tally = [written.get(name).select(F.lit(name).alias("table_name"),
                                      F.lit(1).alias("loaded"), F.lit(0).alias("rej"))
             for name in STORED_TABLES]
    tally.append(rejected.select("table_name", F.lit(0).alias("loaded"), F.lit(1).alias("rej")))
    tally.append(spark.createDataFrame([(name, 0, 0) for name in STORED_TABLES],
                                       "table_name string, loaded int, rej int"))
    return reduce(DataFrame.unionByName, tally).groupBy("table_name").agg(
        F.sum("loaded").cast("long").alias("loaded_rows"),
        F.sum("rej").cast("long").alias("rejected_rows"))


def run_bootstrap_database(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    return bootstrap_database(spark, data_dir, out_dir or new_work_folder(spark, "bootstrap"))


# Reference SQL (DuckDB) for the checks.

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'restaurant' AS table_name, restaurant_id AS row_key, c AS column_name, 'not_null' AS rule
  FROM (SELECT restaurant_id, CASE WHEN restaurant_id IS NULL THEN ['restaurant_id'] ELSE [] END
          || CASE WHEN name IS NULL THEN ['name'] ELSE [] END
          || CASE WHEN location IS NULL THEN ['location'] ELSE [] END AS cs FROM restaurant),
       unnest(cs) AS u(c)
  UNION ALL
  SELECT 'menu_item', item_id, c, 'not_null'
  FROM (SELECT item_id, CASE WHEN item_id IS NULL THEN ['item_id'] ELSE [] END
          || CASE WHEN restaurant_id IS NULL THEN ['restaurant_id'] ELSE [] END
          || CASE WHEN name IS NULL THEN ['name'] ELSE [] END
          || CASE WHEN price IS NULL THEN ['price'] ELSE [] END AS cs FROM menu_item),
       unnest(cs) AS u(c)
  UNION ALL
  SELECT 'diner', customer_id, c, 'not_null'
  FROM (SELECT customer_id, CASE WHEN customer_id IS NULL THEN ['customer_id'] ELSE [] END
          || CASE WHEN name IS NULL THEN ['name'] ELSE [] END
          || CASE WHEN email IS NULL THEN ['email'] ELSE [] END
          || CASE WHEN password_hash IS NULL THEN ['password_hash'] ELSE [] END AS cs FROM diner),
       unnest(cs) AS u(c)
  UNION ALL
  SELECT 'food_order', order_id, c, 'not_null'
  FROM (SELECT order_id, CASE WHEN order_id IS NULL THEN ['order_id'] ELSE [] END
          || CASE WHEN customer_id IS NULL THEN ['customer_id'] ELSE [] END
          || CASE WHEN status IS NULL THEN ['status'] ELSE [] END AS cs FROM food_order),
       unnest(cs) AS u(c)
  UNION ALL
  SELECT 'order_line', order_detail_id, c, 'not_null'
  FROM (SELECT order_detail_id, CASE WHEN order_detail_id IS NULL THEN ['order_detail_id'] ELSE [] END
          || CASE WHEN order_id IS NULL THEN ['order_id'] ELSE [] END
          || CASE WHEN item_id IS NULL THEN ['item_id'] ELSE [] END
          || CASE WHEN quantity IS NULL THEN ['quantity'] ELSE [] END AS cs FROM order_line),
       unnest(cs) AS u(c)
  UNION ALL
  SELECT 'payment', payment_id, c, 'not_null'
  FROM (SELECT payment_id, CASE WHEN payment_id IS NULL THEN ['payment_id'] ELSE [] END
          || CASE WHEN order_id IS NULL THEN ['order_id'] ELSE [] END
          || CASE WHEN payment_status IS NULL THEN ['payment_status'] ELSE [] END
          || CASE WHEN amount IS NULL THEN ['amount'] ELSE [] END AS cs FROM payment),
       unnest(cs) AS u(c)
)
"""

_TOO_LONG = """
  SELECT 'restaurant' AS table_name, restaurant_id AS row_key, 'name' AS column_name, 'too_long' AS rule FROM restaurant WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'restaurant', restaurant_id, 'location', 'too_long' FROM restaurant WHERE length(rtrim(location)) > 200
  UNION ALL SELECT 'restaurant', restaurant_id, 'contact_number', 'too_long' FROM restaurant WHERE length(rtrim(contact_number)) > 20
  UNION ALL SELECT 'diner', customer_id, 'name', 'too_long' FROM diner WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'diner', customer_id, 'email', 'too_long' FROM diner WHERE length(rtrim(email)) > 150
  UNION ALL SELECT 'diner', customer_id, 'phone', 'too_long' FROM diner WHERE length(rtrim(phone)) > 20
  UNION ALL SELECT 'diner', customer_id, 'address', 'too_long' FROM diner WHERE length(rtrim(address)) > 300
  UNION ALL SELECT 'diner', customer_id, 'password_hash', 'too_long' FROM diner WHERE length(rtrim(password_hash)) > 256
  UNION ALL SELECT 'menu_item', item_id, 'name', 'too_long' FROM menu_item WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'menu_item', item_id, 'category', 'too_long' FROM menu_item WHERE length(rtrim(category)) > 50
  UNION ALL SELECT 'food_order', order_id, 'status', 'too_long' FROM food_order WHERE length(rtrim(status)) > 50
  UNION ALL SELECT 'payment', payment_id, 'payment_method', 'too_long' FROM payment WHERE length(rtrim(payment_method)) > 50
  UNION ALL SELECT 'payment', payment_id, 'payment_status', 'too_long' FROM payment WHERE length(rtrim(payment_status)) > 50
"""

CHECK_BOUNDS_SQL = f"""
SELECT DISTINCT * FROM ({_TOO_LONG}
  UNION ALL SELECT 'admin_change', seq, 'name', 'too_long' FROM admin_change WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'admin_change', seq, 'location', 'too_long' FROM admin_change WHERE length(rtrim(location)) > 200
  UNION ALL SELECT 'admin_change', seq, 'contact_number', 'too_long' FROM admin_change WHERE length(rtrim(contact_number)) > 20
  UNION ALL SELECT 'admin_change', seq, 'category', 'too_long' FROM admin_change WHERE length(rtrim(category)) > 50
  UNION ALL SELECT 'admin_change', seq, 'price', 'out_of_range' FROM admin_change WHERE abs(price) > 99999999.99
)
"""

_DOMAINS = """
  SELECT 'food_order' AS table_name, order_id AS row_key, 'status' AS column_name, 'bad_value' AS rule FROM food_order
    WHERE lower(rtrim(status)) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
  UNION ALL SELECT 'payment', payment_id, 'payment_method', 'bad_value' FROM payment
    WHERE lower(rtrim(payment_method)) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
  UNION ALL SELECT 'payment', payment_id, 'payment_status', 'bad_value' FROM payment
    WHERE lower(rtrim(payment_status)) NOT IN ('pending', 'completed', 'failed')
  UNION ALL SELECT 'order_line', order_detail_id, 'quantity', 'bad_quantity' FROM order_line WHERE quantity <= 0
"""

CHECK_DOMAINS_SQL = f"SELECT DISTINCT * FROM ({_DOMAINS})"

_UNIQUE = """
  SELECT 'restaurant' AS table_name, restaurant_id AS row_key, 'restaurant_id' AS column_name, 'duplicate_key' AS rule
    FROM restaurant WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) > 1
  UNION ALL SELECT 'menu_item', item_id, 'item_id', 'duplicate_key'
    FROM menu_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
  UNION ALL SELECT 'diner', customer_id, 'customer_id', 'duplicate_key'
    FROM diner WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'food_order', order_id, 'order_id', 'duplicate_key'
    FROM food_order WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_line', order_detail_id, 'order_detail_id', 'duplicate_key'
    FROM order_line WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id HAVING count(*) > 1
  UNION ALL SELECT 'payment', payment_id, 'payment_id', 'duplicate_key'
    FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
  UNION ALL SELECT 'diner', d.customer_id, 'email', 'duplicate_email' FROM diner d
    WHERE EXISTS (SELECT 1 FROM diner e WHERE lower(rtrim(e.email)) = lower(rtrim(d.email))
                  AND e.customer_id <> d.customer_id)
  UNION ALL SELECT 'payment', p.payment_id, 'order_id', 'second_payment' FROM payment p
    WHERE EXISTS (SELECT 1 FROM payment q WHERE q.order_id = p.order_id
                  AND q.payment_id <> p.payment_id)
"""

CHECK_UNIQUE_SQL = f"SELECT DISTINCT * FROM ({_UNIQUE})"

_ORPHANS = """
  SELECT 'menu_item' AS table_name, item_id AS row_key, 'restaurant_id' AS column_name, 'orphan' AS rule FROM menu_item
    WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurant WHERE restaurant_id IS NOT NULL)
  UNION ALL SELECT 'food_order', order_id, 'customer_id', 'orphan' FROM food_order
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM diner WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_line', order_detail_id, 'order_id', 'orphan' FROM order_line
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_order WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_line', order_detail_id, 'item_id', 'orphan' FROM order_line
    WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu_item WHERE item_id IS NOT NULL)
  UNION ALL SELECT 'payment', payment_id, 'order_id', 'orphan' FROM payment
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_order WHERE order_id IS NOT NULL)
"""

CHECK_FOREIGN_KEYS_SQL = f"SELECT DISTINCT * FROM ({_ORPHANS})"

VALIDATE_SNAPSHOT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT * FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL {_TOO_LONG}
  UNION ALL {_DOMAINS}
  UNION ALL {_UNIQUE}
  UNION ALL {_ORPHANS}
)
"""
