"""Small facts a job must remember between runs, kept in its output folder.

A record is one row in one file.  Spark's commit moves that file into place
in a single step, so after a stop a record is there whole or not at all.  A
job writes its stage first, into a folder of its own, and the record that
names it afterwards: whatever a stopped run left half-written has no record
and is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def read_record(spark: SparkSession, out_dir: str, name: str) -> dict | None:
    """The values of a record, or None when it was never completed."""
    try:
        row = spark.read.schema("value string").json(f"{out_dir}/_records/{name}").first()
    except AnalysisException:
        return None
    return json.loads(row["value"]) if row else None


def write_record(spark: SparkSession, out_dir: str, name: str, **values) -> dict:
    (spark.createDataFrame([(json.dumps(values),)], "value string").coalesce(1)
     .write.mode("overwrite").json(f"{out_dir}/_records/{name}"))
    return values


def attempt_folder(out_dir: str, name: str) -> str:
    """A folder no other attempt at the same stage writes to."""
    return f"{out_dir}/{name}-{uuid.uuid4().hex[:12]}"
