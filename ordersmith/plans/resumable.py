"""Resumable versions of order placement and line changes.

A whole log is decided in one set-based pass, so a job has two stages: the
verdicts, and the tables that follow from them.  Each stage is written to a
folder of its own attempt and recorded when it is complete.  A restarted run
reads the records, reuses completed stages and repeats the one that was cut
short, so every request is decided exactly once and the cost of a restart is
at most one stage.  When the last stage is recorded the job is finished, and
running it again only returns its result.

Readers find the finished tables with :func:`finished_folder`; a stop never
shows them a partly written table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordersmith.operators.ids import max_id
from ordersmith.operators.requests import latest_arrival
from ordersmith.plans import line_changes, ordering
from ordersmith.plans.common import JobResult, write_result
from ordersmith.sources.records import attempt_folder, read_record, write_record
from ordersmith.sources.snapshot import new_work_folder, read_log, read_tables, table_path

DECIDED, FINISHED = "decided", "finished"


class Stopped(Exception):
    """Raised when a run stops on purpose after a stage."""


def finished_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of a finished job's outputs, or None before it has finished."""
    record = read_record(spark, out_dir, FINISHED)
    return record["path"] if record else None


def _resume(spark: SparkSession, out_dir: str, outcome_name: str, facts: Callable[[], dict],
            decide: Callable[[dict], DataFrame], apply: Callable[[DataFrame, dict], JobResult],
            stop_after: str | None) -> DataFrame:
    """Run what is not recorded yet; ``facts`` are fixed by the first completed stage."""
    final = finished_folder(spark, out_dir)
    if final is None:
        decided = read_record(spark, out_dir, DECIDED)
        if decided is None:
            path, known = attempt_folder(out_dir, DECIDED), facts()
            decide(known).write.parquet(path)
            decided = write_record(spark, out_dir, DECIDED, path=path, **known)
        if stop_after == DECIDED:
            raise Stopped("stopped after the verdicts")
        final = attempt_folder(out_dir, FINISHED)
        write_result(spark, apply(spark.read.parquet(decided["path"]), decided), final,
                     outcome_name)
        write_record(spark, out_dir, FINISHED, path=final)
    return spark.read.parquet(table_path(final, outcome_name))


def restart_place_orders(spark: SparkSession, data_dir: str, out_dir: str,
                         as_of: datetime | None = None, stop_after: str | None = None
                         ) -> DataFrame:
    """Place orders; rerun with the same arguments to resume.

    The date of new orders is fixed by the run that decides them, so requests
    that arrive between two runs do not change it.
    """
    tables = read_tables(spark, data_dir)
    requests = read_log(spark, data_dir, "order_request")

    def facts() -> dict:
        return {"as_of": (as_of or latest_arrival(requests, "requested_at")).isoformat()}

    def decide(_: dict) -> DataFrame:
        return ordering.decide_orders(tables.diner, tables.menu_item, requests,
                                      *ordering.id_starts(tables))

    def apply(decided: DataFrame, known: dict) -> JobResult:
        return ordering.apply_order_outcomes(tables, requests, decided,
                                             datetime.fromisoformat(known["as_of"]))

    return _resume(spark, out_dir, "receipts", facts, decide, apply, stop_after)


def restart_line_changes(spark: SparkSession, data_dir: str, out_dir: str,
                         stop_after: str | None = None) -> DataFrame:
    """Apply line changes; rerun with the same arguments to resume."""
    tables = read_tables(spark, data_dir)
    changes = read_log(spark, data_dir, "line_change")

    def decide(_: dict) -> DataFrame:
        return line_changes.decide_line_changes(
            tables, changes, max_id(tables.order_line, "order_detail_id") + 1)

    return _resume(spark, out_dir, "outcomes", dict, decide,
                   lambda decided, _: line_changes.apply_decided(tables, changes, decided),
                   stop_after)


def run_restart_place_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    return restart_place_orders(spark, data_dir,
                                out_dir or new_work_folder(spark, "restart_place_orders"))


def run_restart_line_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    return restart_line_changes(spark, data_dir,
                                out_dir or new_work_folder(spark, "restart_line_changes"))
