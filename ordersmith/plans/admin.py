"""The back-office log: adding restaurants and menu items, deleting rows.

``add_restaurants``, ``add_menu_items``, ``delete_cascade`` and
``delete_restrict`` judge their requests together against the tables as read.

``apply_admin_changes`` applies the whole log in strict ``seq`` order, each
row seeing the effects of all earlier rows.  It is still computed as a set:
whether a delete succeeds depends only on a few times per key, each one an
aggregate over the log and the tables.

* A key exists from its ``born`` time (before the log for stored rows, its
  add for new ones) until it is deleted or removed with its parent.
* It is blocked until ``block_until``, the time the last row referencing it
  goes away (never, if one stays).
* Its delete succeeds at the first delete request after both, while it still
  exists; earlier requests are blocked or find nothing, later ones find
  nothing.

Deletions flow along the references: payments unblock orders, orders remove
their lines and so unblock items and diners, items unblock restaurants, and
a deleted restaurant takes its items with it.  Each step is a join and a
``min``/``max`` aggregate, so no key, however hot, is handled by one task,
and no row passes through the Spark driver.  Each per-key timeline is reused by
several later steps, so it is written once to the cluster's shared work
folder and read back, instead of being recomputed by every step that reads
it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import first_reason, money_overflows, text_key, too_long
from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.ids import assign_ids, max_id
from ordersmith.plans.common import JobResult, rejected_requests, write_result
from ordersmith.schema import COPIED_TABLES, LENGTH_LIMITS, MONEY, PRIMARY_KEY
from ordersmith.sources.snapshot import Tables, materialized, new_work_folder, read_log, read_tables

BEFORE_LOG = -(2 ** 63)   # the time of stored rows: before every seq
NEVER = 2 ** 63 - 1       # a time after every seq
CASCADE_TARGETS = ("restaurant", "food_order")
RESTRICT_TARGETS = ("diner", "menu_item", "payment")


def _action() -> Column:
    return text_key("action")


def _restaurant_reason() -> Column:
    limits = LENGTH_LIMITS["restaurant"]
    return first_reason(
        (F.col("name").isNull() | F.col("location").isNull(), "missing_value"),
        (too_long("name", limits["name"]) | too_long("location", limits["location"])
         | too_long("contact_number", limits["contact_number"]), "too_long"),
    )


def _item_value_checks() -> list[tuple[Column, str]]:
    limits = LENGTH_LIMITS["menu_item"]
    return [
        (F.col("restaurant_id").isNull() | F.col("name").isNull() | F.col("price").isNull(),
         "missing_value"),
        (too_long("name", limits["name"]) | too_long("category", limits["category"]), "too_long"),
        (money_overflows("price"), "out_of_range"),
    ]


def _new_restaurants(accepted: DataFrame) -> DataFrame:
    return accepted.select("restaurant_id", "name", "location", "contact_number")


def _new_items(accepted: DataFrame) -> DataFrame:
    return accepted.select("item_id", "restaurant_id", "name", "category",
                           F.col("price").cast(MONEY).alias("price"))


# Adds judged against the tables as read -------------------------------------

def add_restaurants(tables: Tables, log: DataFrame) -> JobResult:
    """Append valid ``add_restaurant`` requests with ids after the highest stored one."""
    req = log.filter(_action() == "add_restaurant").withColumn("reason", _restaurant_reason())
    ids = assign_ids(req.filter(F.col("reason").isNull()).select("seq"), "restaurant_id",
                     max_id(tables.restaurant, "restaurant_id") + 1)
    outcomes = req.drop("restaurant_id").join(ids, "seq", "left").transform(materialized)
    new = _new_restaurants(outcomes.filter(F.col("reason").isNull()))
    return JobResult(
        outcomes=outcomes.select("seq", "restaurant_id", "reason"),
        rejected=rejected_requests(log, outcomes),
        tables=tables.with_tables(restaurant=tables.restaurant.unionByName(new)),
    )


def add_menu_items(tables: Tables, log: DataFrame) -> JobResult:
    """Append valid ``add_item`` requests for known restaurants, with new item ids."""
    known = tables.restaurant.select("restaurant_id", F.lit(True).alias("_known"))
    req = (log.filter(_action() == "add_item").join(known, "restaurant_id", "left")
           .withColumn("reason", first_reason(
               *_item_value_checks(), (F.col("_known").isNull(), "unknown_restaurant"))))
    ids = assign_ids(req.filter(F.col("reason").isNull()).select("seq"), "item_id",
                     max_id(tables.menu_item, "item_id") + 1)
    outcomes = req.join(ids, "seq", "left").transform(materialized)
    new = _new_items(outcomes.filter(F.col("reason").isNull()))
    return JobResult(
        outcomes=outcomes.select("seq", "item_id", "reason"),
        rejected=rejected_requests(log, outcomes),
        tables=tables.with_tables(menu_item=tables.menu_item.unionByName(new)),
    )


# Deletes judged against the tables as read ----------------------------------

def delete_requests(log: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """Distinct ``(target, key_id)`` of the log's delete requests for ``targets``."""
    return (
        log.filter((_action() == "delete") & text_key("target").isin(*targets)
                   & F.col("key_id").isNotNull())
        .select(text_key("target").alias("target"), "key_id").distinct()
    )


def _judge(requests: DataFrame, target: str, ids: DataFrame, blockers: DataFrame | None,
           dependants: DataFrame | None) -> DataFrame:
    """Outcome of the deletes of one target: not_found, blocked or deleted.

    Only rows that name a requested key are grouped, however large the tables
    are; they may hold copies.
    """
    req = requests.filter(F.col("target") == target)
    asked = req.select("key_id")

    def named(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumnRenamed(column, "key_id").join(asked, "key_id", "left_semi")

    req = req.join(named(ids, ids.columns[0]).select("key_id", F.lit(True).alias("_exists"))
                   .distinct(), "key_id", "left")
    if blockers is not None:
        req = req.join(named(blockers, blockers.columns[0]).select("key_id").distinct()
                       .withColumn("_blocked", F.lit(True)), "key_id", "left")
    else:
        req = req.withColumn("_blocked", F.lit(None).cast("boolean"))
    if dependants is not None:
        counts = named(dependants, "_parent").groupBy("key_id").agg(
            F.countDistinct("_child").alias("_deps"))
        req = req.join(counts, "key_id", "left")
    else:
        req = req.withColumn("_deps", F.lit(0).cast("long"))
    outcome = (F.when(F.col("_exists").isNull(), "not_found")
               .when(F.col("_blocked").isNotNull(), "blocked").otherwise("deleted"))
    return req.select(
        "target", "key_id", outcome.alias("outcome"),
        F.when(outcome == "deleted", F.lit(1) + F.coalesce("_deps", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("removed_rows"))


def _deleted_keys(outcomes: DataFrame, target: str, key: str) -> DataFrame:
    return outcomes.filter((F.col("target") == target) & (F.col("outcome") == "deleted")).select(
        F.col("key_id").alias(key))


def delete_cascade(tables: Tables, log: DataFrame) -> JobResult:
    """Delete restaurants with their items, and orders with their lines, unless referenced."""
    return cascade_deletes(tables, delete_requests(log, CASCADE_TARGETS))


def cascade_deletes(tables: Tables, req: DataFrame) -> JobResult:
    """Judge ``(target, key_id)`` deletes of restaurants and orders together and apply them."""
    lines, orders = tables.rows("order_line"), tables.rows("food_order")
    ordered_items = tables.order_line.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    busy_restaurants = tables.menu_item.join(ordered_items, "item_id", "left_semi").select(
        "restaurant_id")
    outcomes = _judge(req, "restaurant", tables.restaurant, busy_restaurants,
                      tables.menu_item.select(F.col("restaurant_id").alias("_parent"),
                                              F.col("item_id").alias("_child"))).unionByName(
        _judge(req, "food_order", tables.food_order, tables.payment.select("order_id"),
               tables.order_line.select(F.col("order_id").alias("_parent"),
                            F.col("order_detail_id").alias("_child")))).transform(materialized)
    gone_restaurants = _deleted_keys(outcomes, "restaurant", "restaurant_id")
    gone_orders = _deleted_keys(outcomes, "food_order", "order_id")
    new = tables.with_tables(
        single=COPIED_TABLES,
        restaurant=tables.restaurant.join(gone_restaurants, "restaurant_id", "left_anti"),
        menu_item=tables.menu_item.join(gone_restaurants, "restaurant_id", "left_anti"),
        food_order=orders.join(gone_orders, "order_id", "left_anti"),
        order_line=lines.join(gone_orders, "order_id", "left_anti"),
    )
    lines_removed = outcomes.filter(
        (F.col("target") == "food_order") & (F.col("removed_rows") > 1)).limit(1).count() > 0
    return JobResult(outcomes, req.limit(0).withColumn("reason", F.lit(None).cast("string")),
                     new, refresh=lines_removed)


def delete_restrict(tables: Tables, log: DataFrame) -> JobResult:
    """Delete diners, menu items and payments that nothing references."""
    return restrict_deletes(tables, delete_requests(log, RESTRICT_TARGETS))


def restrict_deletes(tables: Tables, req: DataFrame) -> JobResult:
    """Judge ``(target, key_id)`` deletes of diners, items and payments together and apply them."""
    outcomes = reduce(DataFrame.unionByName, [
        _judge(req, "diner", tables.diner, tables.food_order.select("customer_id"), None),
        _judge(req, "menu_item", tables.menu_item, tables.order_line.select("item_id"), None),
        _judge(req, "payment", tables.payment, None, None),
    ]).transform(materialized)
    new = tables.with_tables(**{
        name: tables.get(name).join(_deleted_keys(outcomes, name, PRIMARY_KEY[name]),
                                    PRIMARY_KEY[name], "left_anti")
        for name in RESTRICT_TARGETS
    })
    return JobResult(outcomes, req.limit(0).withColumn("reason", F.lit(None).cast("string")),
                     new)


def delete_keys(tables: Tables, table: str, keys: DataFrame) -> JobResult:
    """Delete the rows of ``table`` whose ids are in ``keys.key_id``, by the table's rule.

    Restaurants and orders cascade to their items and lines; diners, items
    and payments are deleted only when nothing references them.  Outcomes
    are ``target, key_id, outcome, removed_rows``.
    """
    req = keys.filter(F.col("key_id").isNotNull()).select(
        F.lit(table).alias("target"), F.col("key_id").cast("long").alias("key_id")).distinct()
    if table in CASCADE_TARGETS:
        return cascade_deletes(tables, req)
    if table in RESTRICT_TARGETS:
        return restrict_deletes(tables, req)
    raise ValueError(f"unknown table {table}")


# The whole log in arrival order ---------------------------------------------

def _first_delete(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key, the seq of its successful delete.

    ``keys`` has ``key_id, born, block_until, killed_at``; a delete at ``seq``
    is possible when ``born < seq``, ``block_until < seq`` and the key was
    not removed with its parent before (``killed_at`` NULL or later).
    """
    eligible = requests.join(keys, "key_id").filter(
        (F.col("seq") > F.col("born")) & (F.col("seq") > F.col("block_until"))
        & (F.col("killed_at").isNull() | (F.col("seq") < F.col("killed_at"))))
    return eligible.groupBy("key_id").agg(F.min("seq").alias("deleted_at"))


def _resolve(requests: DataFrame, keys: DataFrame, deleted: DataFrame) -> DataFrame:
    """Outcome of each delete request of one target."""
    r = requests.join(keys, "key_id", "left").join(deleted, "key_id", "left")
    s = F.col("seq")
    outcome = (
        F.when(F.col("born").isNull() | (s < F.col("born")), "not_found")
        .when(F.col("killed_at").isNotNull() & (s > F.col("killed_at")), "not_found")
        .when(F.col("deleted_at").isNotNull() & (s > F.col("deleted_at")), "not_found")
        .when(s < F.col("block_until"), "blocked")
        .otherwise("deleted")
    )
    return r.select("seq", "key_id", outcome.alias("outcome"))


def _last_removal(children: DataFrame, removal: DataFrame) -> DataFrame:
    """Per parent, the time its last child goes away (NEVER if one stays).

    ``children`` has ``_parent, _child_key``; ``removal`` maps ``_child_key`` to
    the time the child is removed.
    """
    return (
        children.filter(F.col("_parent").isNotNull())
        .join(removal, "_child_key", "left")
        .groupBy("_parent")
        .agg(F.max(F.coalesce("_removed_at", F.lit(NEVER))).alias("block_until"))
        .withColumnRenamed("_parent", "key_id")
    )


def _keys(ids: DataFrame, born: Column, block: DataFrame | None = None,
          killed: DataFrame | None = None) -> DataFrame:
    k = ids.withColumn("born", born)
    if block is not None:
        k = k.join(block, "key_id", "left")
    else:
        k = k.withColumn("block_until", F.lit(None).cast("long"))
    k = k.withColumn("block_until", F.coalesce("block_until", F.lit(BEFORE_LOG)))
    if killed is None:
        k = k.withColumn("killed_at", F.lit(None).cast("long"))
    elif "killed_at" not in k.columns:
        k = k.join(killed, "key_id", "left")
    return k.select("key_id", "born", "block_until", "killed_at")


def apply_admin_changes(tables: Tables, log: DataFrame) -> JobResult:
    """Apply the back-office log row by row in ``seq`` order, as a set computation."""
    act, tgt = _action(), text_key("target")
    targets = CASCADE_TARGETS + RESTRICT_TARGETS
    rows = log.withColumn("_act", act).withColumn("_tgt", tgt)
    deletes = rows.filter(
        (F.col("_act") == "delete") & F.col("_tgt").isin(*targets) & F.col("key_id").isNotNull())

    def del_req(target):
        return deletes.filter(F.col("_tgt") == target).select("seq", "key_id")

    # Only keys that the log names are grouped; latest times need no search for copies.
    asked_orders = del_req("food_order").select(F.col("key_id").alias("order_id"))
    asked_diners = del_req("diner").select(F.col("key_id").alias("customer_id"))

    # Payments: never blocked.
    pay_keys = _keys(tables.payment.select(F.col("payment_id").alias("key_id")),
                     F.lit(BEFORE_LOG))
    pay_deleted = _first_delete(del_req("payment"), pay_keys).transform(materialized)

    # Orders: blocked until their last payment is deleted.
    order_block = _last_removal(
        tables.payment.join(asked_orders, "order_id", "left_semi").select(
            F.col("order_id").alias("_parent"), F.col("payment_id").alias("_child_key")),
        pay_deleted.select(F.col("key_id").alias("_child_key"),
                           F.col("deleted_at").alias("_removed_at")))
    order_keys = _keys(
        distinct_rows(tables.food_order.join(asked_orders, "order_id", "left_semi"), "food_order")
        .select(F.col("order_id").alias("key_id")), F.lit(BEFORE_LOG), order_block)
    order_deleted = _first_delete(del_req("food_order"), order_keys).transform(materialized)
    order_removal = order_deleted.select(F.col("key_id").alias("_child_key"),
                                         F.col("deleted_at").alias("_removed_at"))

    # Stored items: blocked until every line naming them left with its order.
    item_block = _last_removal(
        tables.order_line.select(F.col("item_id").alias("_parent"),
                                 F.col("order_id").alias("_child_key")),
        order_removal).transform(materialized)

    # Restaurants: blocked until their stored items are unblocked.
    restaurant_block = (
        tables.menu_item.select(F.col("item_id").alias("key_id"), "restaurant_id")
        .join(item_block, "key_id")
        .filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id").agg(F.max("block_until").alias("block_until"))
        .withColumnRenamed("restaurant_id", "key_id")
    )
    adds_r = rows.filter(F.col("_act") == "add_restaurant").withColumn(
        "reason", _restaurant_reason())
    new_r = assign_ids(adds_r.filter(F.col("reason").isNull()).select("seq"), "new_id",
                       max_id(tables.restaurant, "restaurant_id") + 1).transform(materialized)
    restaurant_ids = tables.restaurant.select(
        F.col("restaurant_id").alias("key_id"), F.lit(BEFORE_LOG).alias("born")).unionByName(
        new_r.select(F.col("new_id").alias("key_id"), F.col("seq").alias("born")))
    restaurant_keys = _keys(restaurant_ids, F.col("born"), restaurant_block).transform(materialized)
    restaurant_deleted = _first_delete(del_req("restaurant"), restaurant_keys).transform(materialized)
    restaurant_life = restaurant_keys.join(restaurant_deleted, "key_id", "left").select(
        F.col("key_id").alias("restaurant_id"), F.col("born").alias("_r_born"),
        F.col("deleted_at").alias("_r_deleted"))

    # Item adds: the restaurant must exist at that point.
    adds_i = rows.filter(F.col("_act") == "add_item").join(restaurant_life, "restaurant_id", "left")
    exists = (F.col("_r_born").isNotNull() & (F.col("_r_born") < F.col("seq"))
              & (F.col("_r_deleted").isNull() | (F.col("_r_deleted") > F.col("seq"))))
    adds_i = adds_i.withColumn("reason", first_reason(
        *_item_value_checks(), (~exists, "unknown_restaurant"))).transform(materialized)
    new_i = assign_ids(adds_i.filter(F.col("reason").isNull()).select("seq"), "new_id",
                       max_id(tables.menu_item, "item_id") + 1).transform(materialized)
    item_ids = tables.menu_item.select(
        F.col("item_id").alias("key_id"), F.lit(BEFORE_LOG).alias("born"), "restaurant_id"
    ).unionByName(
        new_i.join(adds_i.select("seq", "restaurant_id"), "seq").select(
            F.col("new_id").alias("key_id"), F.col("seq").alias("born"), "restaurant_id"))
    item_killed = item_ids.join(restaurant_life.select("restaurant_id", "_r_deleted"),
                                "restaurant_id", "left").select(
        "key_id", F.col("_r_deleted").alias("killed_at"))
    item_keys = _keys(item_ids.select("key_id", "born"), F.col("born"), item_block,
                      item_killed).transform(materialized)
    item_deleted = _first_delete(del_req("menu_item"), item_keys).transform(materialized)

    # Diners: blocked until their last order is deleted.
    diner_block = _last_removal(
        tables.food_order.join(asked_diners, "customer_id", "left_semi").select(
            F.col("customer_id").alias("_parent"), F.col("order_id").alias("_child_key")),
        order_removal)
    diner_keys = _keys(tables.diner.select(F.col("customer_id").alias("key_id")),
                       F.lit(BEFORE_LOG), diner_block)
    diner_deleted = _first_delete(del_req("diner"), diner_keys).transform(materialized)

    # Removed rows per successful delete.
    order_gone = order_deleted.select(F.col("key_id").alias("order_id"))
    gone_lines = distinct_rows(tables.order_line.join(order_gone, "order_id", "left_semi"),
                               "order_line").transform(materialized)
    line_counts = (gone_lines.groupBy("order_id").agg(F.count("order_detail_id").alias("_deps"))
                   .withColumnRenamed("order_id", "key_id"))
    swept_items = (
        item_ids.join(item_deleted.select("key_id", F.lit(True).alias("_gone")), "key_id", "left")
        .filter(F.col("_gone").isNull())
        .join(restaurant_deleted.select(F.col("key_id").alias("restaurant_id"), "deleted_at"),
              "restaurant_id")
        .filter(F.col("born") < F.col("deleted_at"))
        .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_deps"))
        .withColumnRenamed("restaurant_id", "key_id")
    )

    def resolved(target, keys, deleted, deps=None):
        r = _resolve(del_req(target), keys, deleted)
        if deps is not None:
            r = r.join(deps, "key_id", "left")
        else:
            r = r.withColumn("_deps", F.lit(0))
        return r.select("seq", "outcome", F.when(F.col("outcome") == "deleted",
                        F.lit(1) + F.coalesce("_deps", F.lit(0))).otherwise(F.lit(0))
                        .cast("long").alias("removed_rows"))

    delete_outcomes = reduce(DataFrame.unionByName, [
        resolved("payment", pay_keys, pay_deleted),
        resolved("food_order", order_keys, order_deleted, line_counts),
        resolved("menu_item", item_keys, item_deleted),
        resolved("restaurant", restaurant_keys, restaurant_deleted, swept_items),
        resolved("diner", diner_keys, diner_deleted),
    ]).select("seq", "outcome", F.lit(None).cast("long").alias("new_id"), "removed_rows",
              F.lit(None).cast("string").alias("reason"))

    def add_outcomes(adds, new):
        return adds.select("seq", "reason").join(new, "seq", "left").select(
            "seq", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias(
                "outcome"), "new_id", F.lit(0).cast("long").alias("removed_rows"), "reason")

    other = rows.filter(~F.col("_act").isin("add_restaurant", "add_item")
                        | F.col("_act").isNull()).join(
        deletes.select("seq"), "seq", "left_anti").select(
        "seq", F.lit("rejected").alias("outcome"), F.lit(None).cast("long").alias("new_id"),
        F.lit(0).cast("long").alias("removed_rows"),
        F.when(F.col("_act") == "delete", "bad_target").otherwise("bad_action").alias("reason"))
    outcomes = reduce(DataFrame.unionByName, [
        add_outcomes(adds_r, new_r), add_outcomes(adds_i, new_i), delete_outcomes,
        other]).transform(materialized)

    # Final tables.
    def gone(deleted, key):
        return deleted.select(F.col("key_id").alias(key))

    restaurant_gone = gone(restaurant_deleted, "restaurant_id")
    restaurants = tables.restaurant.unionByName(_new_restaurants(
        adds_r.drop("restaurant_id").join(new_r.withColumnRenamed("new_id", "restaurant_id"),
                                          "seq"))).join(restaurant_gone, "restaurant_id",
                                                        "left_anti")
    items = (
        tables.menu_item.unionByName(_new_items(
            adds_i.join(new_i.withColumnRenamed("new_id", "item_id"), "seq")))
        .join(gone(item_deleted, "item_id"), "item_id", "left_anti")
        .join(restaurant_gone, "restaurant_id", "left_anti")
    )
    new = tables.with_tables(
        single=COPIED_TABLES,
        restaurant=restaurants,
        menu_item=items,
        diner=tables.diner.join(gone(diner_deleted, "customer_id"), "customer_id", "left_anti"),
        food_order=tables.rows("food_order").join(order_gone, "order_id", "left_anti"),
        order_line=tables.rows("order_line").join(order_gone, "order_id", "left_anti"),
        payment=tables.payment.join(gone(pay_deleted, "payment_id"), "payment_id", "left_anti"),
    )
    lines_removed = gone_lines.limit(1).count() > 0
    rejected = rejected_requests(log, outcomes.filter(F.col("outcome") == "rejected"))
    return JobResult(outcomes, rejected, new, refresh=lines_removed)


# Jobs -----------------------------------------------------------------------

def _run(job, label, outcome_name):
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        result = job(read_tables(spark, data_dir), read_log(spark, data_dir, "admin_change"))
        return write_result(spark, result, out_dir or new_work_folder(spark, label), outcome_name)
    run.__name__ = f"run_{job.__name__}"
    run.__doc__ = f"{job.__doc__}\n\nWrites the outcomes, rejected rows and the new table set."
    return run


run_add_restaurants = _run(add_restaurants, "add_restaurants", "outcomes")
run_add_menu_items = _run(add_menu_items, "add_menu_items", "outcomes")
run_delete_cascade = _run(delete_cascade, "delete_cascade", "outcomes")
run_delete_restrict = _run(delete_restrict, "delete_restrict", "outcomes")
run_apply_admin_changes = _run(apply_admin_changes, "apply_admin_changes", "outcomes")


# Reference SQL (DuckDB).

ADD_RESTAURANTS_SQL = """
WITH r AS (
  SELECT seq,
         CASE WHEN name IS NULL OR location IS NULL THEN 'missing_value'
              WHEN length(rtrim(name)) > 100 OR length(rtrim(location)) > 200
                   OR length(rtrim(contact_number)) > 20 THEN 'too_long' END AS reason
  FROM admin_change WHERE lower(rtrim(action)) = 'add_restaurant')
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(restaurant_id), 0) FROM restaurant)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS restaurant_id,
       reason
FROM r
"""

ADD_MENU_ITEMS_SQL = """
WITH r AS (
  SELECT seq,
         CASE WHEN restaurant_id IS NULL OR name IS NULL OR price IS NULL THEN 'missing_value'
              WHEN length(rtrim(name)) > 100 OR length(rtrim(category)) > 50 THEN 'too_long'
              WHEN abs(price) > 99999999.99 THEN 'out_of_range'
              WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurant) THEN 'unknown_restaurant'
         END AS reason
  FROM admin_change WHERE lower(rtrim(action)) = 'add_item')
SELECT seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(item_id), 0) FROM menu_item)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS item_id,
       reason
FROM r
"""

_DELETE_REQUESTS = """
_req AS (
  SELECT DISTINCT lower(rtrim(target)) AS target, key_id FROM admin_change
  WHERE lower(rtrim(action)) = 'delete' AND key_id IS NOT NULL)
"""

DELETE_CASCADE_SQL = f"""
WITH {_DELETE_REQUESTS},
l AS (SELECT DISTINCT * FROM order_line)
SELECT target, key_id,
  CASE WHEN target = 'restaurant' THEN
         CASE WHEN key_id NOT IN (SELECT restaurant_id FROM restaurant) THEN 'not_found'
              WHEN EXISTS (SELECT 1 FROM menu_item m JOIN l ON l.item_id = m.item_id
                           WHERE m.restaurant_id = _req.key_id) THEN 'blocked'
              ELSE 'deleted' END
       ELSE
         CASE WHEN key_id NOT IN (SELECT order_id FROM food_order) THEN 'not_found'
              WHEN EXISTS (SELECT 1 FROM payment p WHERE p.order_id = _req.key_id) THEN 'blocked'
              ELSE 'deleted' END
  END AS outcome,
  CAST(CASE WHEN target = 'restaurant' THEN
         CASE WHEN key_id NOT IN (SELECT restaurant_id FROM restaurant)
                OR EXISTS (SELECT 1 FROM menu_item m JOIN l ON l.item_id = m.item_id
                           WHERE m.restaurant_id = _req.key_id) THEN 0
              ELSE 1 + (SELECT count(*) FROM menu_item m WHERE m.restaurant_id = _req.key_id) END
       ELSE
         CASE WHEN key_id NOT IN (SELECT order_id FROM food_order)
                OR EXISTS (SELECT 1 FROM payment p WHERE p.order_id = _req.key_id) THEN 0
              ELSE 1 + (SELECT count(*) FROM l WHERE l.order_id = _req.key_id) END
  END AS BIGINT) AS removed_rows
FROM _req WHERE target IN ('restaurant', 'food_order')
"""

DELETE_RESTRICT_SQL = f"""
WITH {_DELETE_REQUESTS},
j AS (
  SELECT target, key_id,
    CASE WHEN target = 'diner' THEN
           CASE WHEN key_id NOT IN (SELECT customer_id FROM diner) THEN 'not_found'
                WHEN key_id IN (SELECT customer_id FROM food_order WHERE customer_id IS NOT NULL)
                  THEN 'blocked' ELSE 'deleted' END
         WHEN target = 'menu_item' THEN
           CASE WHEN key_id NOT IN (SELECT item_id FROM menu_item) THEN 'not_found'
                WHEN key_id IN (SELECT item_id FROM order_line WHERE item_id IS NOT NULL)
                  THEN 'blocked' ELSE 'deleted' END
         ELSE
           CASE WHEN key_id NOT IN (SELECT payment_id FROM payment) THEN 'not_found'
                ELSE 'deleted' END
    END AS outcome
  FROM _req WHERE target IN ('diner', 'menu_item', 'payment'))
SELECT target, key_id, outcome, CAST(CASE WHEN outcome = 'deleted' THEN 1 ELSE 0 END AS BIGINT) AS removed_rows
FROM j
"""
