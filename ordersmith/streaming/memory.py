"""What earlier micro-batches left behind, kept by key in Spark's streaming state.

A rule such as "the first request for an email wins" depends on requests of
earlier micro-batches.  Spark keeps one fact per key in its state store and
saves it with the query's progress, so a micro-batch reads the facts near its
own keys and never the requests of earlier ones.

Calling Python once per key costs far more than the work on a key.  So keys are
dealt over a fixed number of groups by a hash, and a group's facts are one
state: a large micro-batch makes that many calls, not one for every key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Rows pass through the state as text; this keeps all digits of their times.
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Fixed for good: a running stream's state is stored by these groups.
_GROUPS = 2 ** 10


def with_earlier(rows: DataFrame, key: Column, fact: Column, rank: Column) -> DataFrame:
    """Streamed ``rows`` plus ``earlier``, the fact that earlier micro-batches left for their key.

    A row leaves ``fact`` (text) for later micro-batches unless it is null.
    Of all facts left for a key the one with the highest ``rank`` stays, the
    older one on a tie.  Rows with a null key leave and get nothing.  Rows of
    a group pass through in parts, so a frequent key needs no more memory.
    """
    packed = rows.select(
        key.cast("string").alias("key"), F.to_json(F.struct("*"), _TIMES).alias("row"),
        fact.alias("fact"), rank.cast("long").alias("rank")).withColumn(
        "group", F.pmod(F.xxhash64(F.coalesce("key", "row")), F.lit(_GROUPS)))

    def remember(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState
                 ) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}
        left = {}
        for pdf in parts:
            keys = list(pdf["key"].array)
            yield pd.DataFrame({"row": pdf["row"].array, "earlier": pd.Series(
                [known[k][0] if k in known else None for k in keys], dtype=object)})
            for k, new, order in zip(keys, pdf["fact"].array, pdf["rank"].array):
                if new is not None and k is not None:
                    best = left.get(k) or known.get(k)
                    if best is None or order > best[1]:
                        left[k] = new, int(order)
        if left:
            state.update((json.dumps(known | left),))

    return (packed.groupBy("group")
            .applyInPandasWithState(remember, "row string, earlier string",
                                    "facts string", "append", GroupStateTimeout.NoTimeout)
            .select(F.from_json("row", rows.schema, _TIMES).alias("row"), "earlier")
            .select("row.*", "earlier"))
