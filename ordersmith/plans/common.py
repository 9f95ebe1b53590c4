"""Shared pieces of the request jobs: outcomes and their outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.pricing import refresh_amounts
from ordersmith.plans.amounts import write_refreshed
from ordersmith.schema import COPIED_TABLES
from ordersmith.sources.snapshot import (
    Tables, read_tables, table_path, write_table, write_tables,
)


@dataclass(frozen=True)
class JobResult:
    """What a request job decided, and the tables it leaves.

    ``outcomes`` has one row per request; ``rejected`` holds the rejected
    requests with a ``reason`` column; ``tables`` is the new database state
    before amounts are derived, and ``refresh`` says whether the line trigger
    must reprice every line and total every order before it is stored.
    """

    outcomes: DataFrame
    rejected: DataFrame
    tables: Tables
    refresh: bool = False

    def single(self) -> frozenset[str]:
        """The tables that hold one copy of every row once the result is written."""
        return COPIED_TABLES if self.refresh else self.tables.single

    def final_tables(self) -> Tables:
        """The new state with amounts derived when the job changed lines."""
        return refresh_amounts(self.tables).tables if self.refresh else self.tables


def rejected_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The requests whose outcome carries a reason, with that reason.

    Password hashes are left out: nobody who looks into rejects needs them.
    """
    reasons = outcomes.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return requests.drop("password_hash").join(reasons, "seq")


def write_result(spark: SparkSession, result: JobResult, out_dir: str,
                 outcome_name: str) -> DataFrame:
    """Write outcomes, rejected requests and the new table set; return the outcomes."""
    write_table(result.outcomes, out_dir, outcome_name)
    write_table(result.rejected, out_dir, "rejected")
    write_state(result, f"{out_dir}/tables")
    return spark.read.parquet(table_path(out_dir, outcome_name))


def write_state(result: JobResult, folder: str) -> Tables:
    """Write the job's new table set (refreshed if needed) and return it as read back."""
    if result.refresh:
        return write_refreshed(result.tables, folder)
    write_tables(result.tables, folder)
    return read_tables(result.tables.spark, folder)
