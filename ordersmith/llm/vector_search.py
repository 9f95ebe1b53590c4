"""Exact nearest vectors by inner product, with postings per dimension.

Components are scaled to whole numbers, so scores are exact and do not depend
on the order of additions.  A query is a set of weighted terms, one for each
dimension, and a dimension's postings are the values of all vectors there.
Within a shard, the least and the greatest value of a dimension bound what it
can add to a score.  Once a query has k results, its dimensions fall into
essential ones, which are added up for all vectors, and those with the least
bounds, which together cannot lift a vector into the results; they are only
looked up for vectors that may still get there.  The best of all shards are
then ranked together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table
from ordersmith.operators.ranking import top_k_per_group
from ordersmith.sources.snapshot import materialized

RESULTS = 10
SCALE = 1024
SHARD_VECTORS = 16_384
SHARD_QUERIES = 4_096
# Vectors whose partial scores are added up together; results so far prune the next ones.
SLICE = 2_048
QUERIES_AT_ONCE = 512
# Part of the score to beat that the dimensions looked up later may add at most.
SHARE = 0.3
# How many of them are looked up between two checks which vectors are still in the running.
PROBES = 8
# Below any score, while a query has too few results.
NONE = -(1 << 62)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, the components of ``embedding`` as whole numbers of 1 / ``scale``.

    Rows whose embedding is null or holds a null, infinite or undefined
    component are left out, and so are rows without a ``vec_id``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class Shard:
    """The postings of a set of vectors, cut into slices.

    Sums are exact: they use doubles, which are faster, only where no sum can
    leave their whole numbers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray):
        limit = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
        self.kind = np.float64 if limit * vectors.shape[1] < 1 << 53 else np.int64
        self.slices = []
        for at in range(0, len(ids), SLICE):
            postings = np.ascontiguousarray(vectors[at:at + SLICE].T, self.kind)
            self.slices.append((ids[at:at + SLICE], postings, postings.min(axis=1),
                                postings.max(axis=1)))

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Per query, rows (id, score) of its k best vectors that do not carry its own id."""
        queries = queries.astype(self.kind)
        best = [np.zeros((0, 2), np.int64) for _ in queries]
        for ids, postings, low, high in self.slices:
            bounds = np.maximum(queries * low, queries * high)
            order = np.argsort(bounds, axis=1)
            least = np.array([b[-1, 1] if len(b) == k else NONE for b in best], self.kind)
            gain = np.take_along_axis(bounds, order, axis=1).cumsum(axis=1)
            # The dimensions with the least bounds, as long as vectors cannot get far by them.
            skipped = (gain < least[:, None] * SHARE).cumprod(axis=1).sum(axis=1)
            essential = np.ones_like(queries)
            np.put_along_axis(essential, order, np.arange(
                queries.shape[1]) >= skipped[:, None], axis=1)
            totals = (queries * essential) @ postings
            for q, total in enumerate(totals):
                left = np.flatnonzero(ids != query_ids[q])
                for end in range(skipped[q], 0, -PROBES):
                    left = left[total[left] + gain[q, end - 1] >= least[q]]
                    dims = order[q, max(0, end - PROBES):end]
                    total[left] += queries[q, dims] @ postings[np.ix_(dims, left)]
                left = left[total[left] >= least[q]]
                found = np.concatenate([best[q], np.stack(
                    [ids[left], total[left].astype(np.int64)], axis=1)])
                best[q] = found[np.lexsort((found[:, 0], -found[:, 1]))[:k]]
        return best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the greatest inner products.

    Both tables hold (vec_id, vector) as :func:`whole_vectors` gives them; equal
    scores are ranked by ``vec_id``.  Vectors with a query's own id are no
    results of it.  Where several queries share an id, the least vector counts.
    Scores are 64-bit whole numbers.
    """
    placed = materialized(vectors.withColumn("row", F.monotonically_increasing_id()))
    asked = materialized(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    shards = placed.count() // SHARD_VECTORS + 1
    parts = asked.count() // SHARD_QUERIES + 1

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = placed.select("vec_id", "vector", F.pmod("row", F.lit(shards)).cast("int").alias(
        "shard"), every(parts).alias("part"))
    sought = asked.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast(
        "int").alias("part"), every(shards).alias("shard"))

    def search(held: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), np.int64)]
        if len(held) and len(sought):
            width = max(held["vector"].map(len).max(), sought["vector"].map(len).max())
            ids, queries = sought["vec_id"].to_numpy(), matrix(sought["vector"], width)
            shard = Shard(held["vec_id"].to_numpy(), matrix(held["vector"], width), queries)
            for at in range(0, len(ids), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                for query_id, best in zip(ids[some], shard.top(ids[some], queries[some], k)):
                    found.append(np.insert(best, 0, query_id, axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    best = held.groupBy("shard", "part").cogroup(sought.groupBy("shard", "part")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    return top_k_per_group(best, "query_id", [F.desc("score"), F.asc("vec_id")], "vec_id", k,
                           "rank").select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all vectors for every vector whose id is divisible by 100."""
    vectors = whole_vectors(read_text_table(spark, sf_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


# Reference SQL (DuckDB).

NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, v.vec_id,
         list_sum(list_transform(list_zip(q.vector, v.vector), lambda p: p[1] * p[2]))::BIGINT AS score
  FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
