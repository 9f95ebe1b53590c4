"""Ranked word search and nearest vectors against SQL over whole tables and brute force."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from ordersmith.llm import lexical_search, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_sql(folder, sql):
    con = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_whole_tables_give_what_sql_gives(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert sorted(map(tuple, lexical_search.run_ranked_search(spark, folder).collect())) == by_sql(
        folder, lexical_search.RANKED_SEARCH_SQL)
    assert sorted(map(tuple, vector_search.run_nearest_vectors(
        spark, folder).collect())) == by_sql(folder, vector_search.NEAREST_VECTORS_SQL)


def ranked(docs, queries, k):
    """The same ranking, one document after another."""
    terms = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    held = [c for _, c in terms if c]
    total = sum(c.total() for c in held)
    wanted = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(WORD.findall((text or "").translate(LOWER)))
    for item, words in wanted.items():
        scores = []
        for i, counts in terms:
            m = 10 + 90 * counts.total() * len(held) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (
                2 * sum(w in c for c in held) + 1))) * (10 ** 9 * counts[w] // (
                    1000 * counts[w] + 8 * m)) for w in words if counts[w])
            scores += [(-score, i)] if score else []
        yield from ((item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_odd_documents_are_ranked_as_one_by_one(spark, monkeypatch):
    rnd = random.Random(5)
    words = ["Ash", "ash", "élan", "ÉLAN", " x", "中文", "b2b", "o'clock", "\U0001F600", "zz"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 30)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, " \n-"), (None, "ash"), (7, "ash zz"), (7, "ash zz"),
             (600, "ash " * 40_000), *((i, "b2b copy") for i in range(700, 760))]
    queries = [(1, "ASH, zz!"), (2, None), (3, ""), (4, "nowhere"), (5, "b2b b2b copy"),
               (6, " ".join(words)), (6, "copy"), (None, "ash")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int")
    asked = spark.createDataFrame([(*q, 2) for q in queries], "item_id long, text string, rank int")
    index = lexical_search.materialized(lexical_search.build_index(rows.repartition(3)))
    want = sorted(ranked(docs, queries, 4))
    assert sorted(map(tuple, lexical_search.ranked_search(index, asked, 4).collect())) == want
    monkeypatch.setattr(lexical_search, "QUERY_ENTRIES", 3)  # several groups of queries
    assert sorted(map(tuple, lexical_search.ranked_search(index, asked, 4).collect())) == want


def test_search_without_documents_or_queries_finds_nothing(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    none = lexical_search.materialized(lexical_search.build_index(rows.limit(0)))
    some = lexical_search.materialized(lexical_search.build_index(rows))
    assert lexical_search.ranked_search(none, asked).collect() == []
    assert lexical_search.ranked_search(some, asked.limit(0)).collect() == []
    vectors = vector_search.whole_vectors(spark.createDataFrame(
        [(1, [0.5])], "vec_id long, embedding array<float>"))
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).collect() == []
    assert vector_search.nearest_vectors(vectors, vectors).collect() == []


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_nearest_vectors_of_odd_rows(spark, monkeypatch, size):
    """Also with values whose sums doubles can't hold, copies, and several shards and blocks."""
    rnd = np.random.default_rng(3)
    rows = [(i, (size * rnd.normal(size=12)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(400, 430)]
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("-inf")]),
             (504, []), (505, [2.0 * size]), (None, [1.0])]
    for name, value in {"SHARD_VECTORS": 100, "SHARD_QUERIES": 15, "SLICE": 32}.items():
        monkeypatch.setattr(vector_search, name, value)
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, "
                                  "score int").repartition(3)
    vectors = vector_search.whole_vectors(table)
    got = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 9 = 0"), 5).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in whole:
        if q % 9 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i)
                          for i, v in whole.items() if i != q)[:5]
            want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
