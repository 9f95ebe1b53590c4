"""Reading and writing the six stored tables and the request logs.

A table set lives in one folder, one Parquet dataset per table named
``<table>.parquet``.  A set written by this package is *published* by a small
manifest written after all of its tables; readers that need a consistent set
use :func:`read_published`, which refuses a folder without a manifest.

The manifest names the path of every table.  A job that changes only some
tables writes those and lets the manifest point at the unchanged ones where
they already are, so a set costs only the tables that changed; stored
snapshots are immutable, so a referenced table never changes under it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ordersmith.operators.dedup import distinct_rows
from ordersmith.operators.layout import dealt, part_count
from ordersmith.schema import (
    COPIED_TABLES, LOG_SCHEMAS, PRIMARY_KEY, STORED_SCHEMAS, STORED_TABLES,
)

MANIFEST = "_manifest"


class SchemaMismatch(ValueError):
    """A table's columns differ from the declared names or types."""


@dataclass(frozen=True)
class Tables:
    """The six stored tables of one database state.

    ``paths`` records, for tables still exactly as read, where they are
    stored (one or more folders per table); replacing a table drops its
    entry.  ``single`` names the tables known to hold one copy of every row,
    so that no later step looks for copies again.  ``parts`` says into how many
    parts orders and lines are dealt, None where Spark chooses.
    """

    restaurant: DataFrame
    menu_item: DataFrame
    diner: DataFrame
    food_order: DataFrame
    order_line: DataFrame
    payment: DataFrame
    paths: tuple = ()
    single: frozenset[str] = frozenset()
    parts: Callable[[], int | None] = lambda: None

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, single: frozenset[str] = frozenset(), **changes: DataFrame) -> "Tables":
        """The set with some tables replaced; ``single`` names those without copies."""
        kept = tuple((n, p) for n, p in self.paths if n not in changes)
        known = self.single - changes.keys() | single
        return replace(self, paths=kept, single=known, **changes)

    def rows(self, name: str) -> DataFrame:
        """One copy of every row of a table."""
        df = self.get(name)
        if name in self.single or name not in COPIED_TABLES:
            return df
        parts = self.parts()
        return distinct_rows(df if parts is None else dealt(df, parts, PRIMARY_KEY[name]), name)

    def stored_path(self, name: str) -> tuple[str, ...] | None:
        return dict(self.paths).get(name)

    def items(self):
        return [(name, getattr(self, name)) for name in STORED_TABLES]

    @property
    def spark(self) -> SparkSession:
        return self.restaurant.sparkSession


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    return found.simpleString() == declared.simpleString()


def conform(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in order; fail on a missing or mistyped one.

    Nothing is cast or filled: a mismatch is an error, because silently
    converting an export hides the fault that produced it.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif not _same_type(found[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table or request log under its declared schema."""
    declared = STORED_SCHEMAS.get(name) or LOG_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(folder, name)), declared, name)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the six stored tables of a folder, each under its declared schema.

    A published set is read through its manifest, so tables it references
    elsewhere are found.
    """
    paths = manifest_paths(spark, folder) or {n: (table_path(folder, n),) for n in STORED_TABLES}
    tables = {n: read_paths(spark, paths.get(n, ()), n) for n in STORED_TABLES}
    return Tables(
        **tables, paths=tuple((n, paths.get(n, ())) for n in STORED_TABLES),
        parts=cache(lambda: part_count(tables["order_line"])),
    )


def read_paths(spark: SparkSession, paths, name: str) -> DataFrame:
    """One stored table from the folders that hold it (none: an empty table)."""
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMAS[name])
    return conform(spark.read.parquet(*paths), STORED_SCHEMAS[name], name)


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a request log under its declared schema."""
    return read_table(spark, folder, name)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_tables(tables: Tables, folder: str, copy_all: bool = False) -> str:
    """Write the set into ``folder``, then publish it with a manifest.

    Tables still stored unchanged elsewhere are referenced, not copied,
    unless ``copy_all``.  The manifest is written only after every table has
    been committed, so a reader sees the whole set or nothing.
    """
    spark = tables.spark
    paths = {}
    for name, df in tables.items():
        kept = None if copy_all else tables.stored_path(name)
        if kept is not None:
            paths[name] = kept
        else:
            paths[name] = write_table(df.select(*STORED_SCHEMAS[name].fieldNames()), folder, name)
    publish(spark, folder, list(STORED_TABLES), paths)
    return folder


def publish(spark: SparkSession, folder: str, names: list[str],
            paths: dict[str, str | tuple[str, ...]] | None = None) -> None:
    """Write the manifest naming where each table of the set is stored.

    A table may be stored in several folders (for example one per bucket),
    or in none when it is empty; a table without an entry is at its default
    place in ``folder``.
    """
    paths = paths or {}
    rows = []
    for name in names:
        where = paths.get(name, table_path(folder, name))
        where = (where,) if isinstance(where, str) else tuple(where)
        rows += [(name, p) for p in where] or [(name, None)]
    (spark.createDataFrame(rows, "table_name string, path string")
     .coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/{MANIFEST}"))


def manifest_paths(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]] | None:
    """Table folders of a published set, or None for a plain folder."""
    try:
        rows = spark.read.schema("table_name string, path string").json(
            f"{folder.rstrip('/')}/{MANIFEST}").collect()
    except AnalysisException:
        return None
    out: dict[str, tuple[str, ...]] = {}
    for r in rows:
        out[r.table_name] = out.get(r.table_name, ()) + ((r.path,) if r.path else ())
    return out or None


def is_published(spark: SparkSession, folder: str) -> bool:
    return manifest_paths(spark, folder) is not None


def read_published(spark: SparkSession, folder: str) -> Tables:
    """Read a table set written by :func:`write_tables`; refuse an unpublished one."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"{folder} holds no published table set")
    return read_tables(spark, folder)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Job outputs must live on storage every executor and a restarted driver
    can see, so the session's ``spark.checkpoint.dir`` is used and never a
    machine-local temporary folder.  Only a session that runs in a single
    process on one machine gets a temporary folder when it names none.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder under the work root and read back.

    This cuts the lineage like a reliable checkpoint, so later steps and
    recomputed tasks start from stored rows, but computes the plan only once
    (an eager checkpoint runs it a second time to write its files).
    """
    path = new_work_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
