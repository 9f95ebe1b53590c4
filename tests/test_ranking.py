"""Ranks and top-k stay exact when one group holds a third of all rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from ordersmith.operators.ranking import rank_by_count, top_k_per_group


def skewed_counts(n: int = 3000, seed: int = 7) -> list[tuple]:
    """(group, item, count) rows: group 0 holds a third of them, counts repeat often."""
    rnd = random.Random(seed)
    out = []
    for item in range(n):
        group = 0 if item < n // 3 else rnd.randrange(1, 40)
        out.append((group, item, rnd.randrange(0, 12)))
    return out


def test_top_k_per_group_with_a_hot_group(spark):
    rows = skewed_counts()
    df = spark.createDataFrame(rows, "g long, item long, n long").repartition(5)
    k = 5
    got = top_k_per_group(df, "g", [F.col("n").desc(), F.col("item")], "item", k, "r", salts=16)
    got = sorted((r.g, r.r, r.item, r.n) for r in got.collect())

    pdf = pd.DataFrame(rows, columns=["g", "item", "n"]).sort_values(
        ["g", "n", "item"], ascending=[True, False, True])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    want = sorted(tuple(int(v) for v in t)
                  for t in pdf[pdf.r <= k][["g", "r", "item", "n"]].itertuples(index=False))
    assert got == want
    assert sum(1 for t in got if t[0] == 0) == k


def test_rank_by_count_matches_rank_over_all_rows(spark):
    rows = skewed_counts()
    df = spark.createDataFrame(rows, "g long, item long, n long").repartition(5)
    got = {r.item: r.rk for r in rank_by_count(df, "n", "rk").collect()}

    pdf = pd.DataFrame(rows, columns=["g", "item", "n"])
    pdf["rk"] = pdf["n"].rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(pdf["item"], pdf["rk"]))
