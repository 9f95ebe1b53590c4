"""A feed of the rows that one night's requests changed.

Copies of the database follow by reading the feed instead of every table: it
names each inserted, updated and deleted row, and beside it lie the new values.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.changes import row_changes
from ordersmith.plans.nightly import nightly_request_batch
from ordersmith.schema import COPIED_TABLES, PRIMARY_KEY
from ordersmith.sources.snapshot import (
    Tables, new_work_folder, read_published, read_tables, table_path, write_table,
)

# The tables that the nightly requests write to.
FOLLOWED = ("diner", "food_order", "order_line", "payment")


def write_change_feed(old: Tables, new: Tables, folder: str,
                      names: tuple[str, ...] = FOLLOWED) -> DataFrame:
    """Write each table's changes with their new values to ``folder``; return the whole feed.

    The feed has table_name, row_key, change and changed_columns.
    """
    feed = []
    for name in names:
        write_table(row_changes(old.get(name), new.get(name), name, name in new.single),
                    folder, name)
        feed.append(old.spark.read.parquet(table_path(folder, name)).select(
            F.lit(name).alias("table_name"), F.col(PRIMARY_KEY[name]).alias("row_key"), "change",
            "changed_columns"))
    return reduce(DataFrame.unionByName, feed)


def run_nightly_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_of: datetime | None = None) -> DataFrame:
    """Run the nightly batch and publish what it changed, under ``changes``."""
    out = out_dir or new_work_folder(spark, "change_feed")
    nightly_request_batch(spark, data_dir, f"{out}/night", as_of)
    new = replace(read_published(spark, f"{out}/night/4_apply_line_changes/tables"),
                  single=COPIED_TABLES)
    return write_change_feed(read_tables(spark, data_dir), new, f"{out}/changes")
