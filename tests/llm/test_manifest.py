"""Witnesses and roots against a tree that is built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordersmith.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def path(tree, place):
    for level in tree[:-1]:
        other = place ^ 1
        yield (("<" if place & 1 else ">") + level[other]) if other < len(level) else ""
        place //= 2


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_witnesses_and_roots_of_uneven_groups(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "LEVELS", bits)
    monkeypatch.setattr(manifest, "BLOCK", 1 << bits)
    rnd = random.Random(bits)
    sizes = {None: 1, "": 2, "a": 21, "Z": 8, "é": 5}
    rows = [(g, rnd.choice([None, rnd.randrange(9), i]), digest(g or "", str(i // 2)), -1)
            for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, digest string, root int")
    got = manifest.with_witnesses(table.repartition(4), "lang", "doc_id").withColumn(
        "folded", manifest.folded("digest", "witness")).collect()
    groups = {}
    for g, i, d, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(g, []).append((i, d))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([d for _, d in groups[g]]) for g in names]
    top = levels([t[-1][0] for t in trees])
    want = [(g or "", str(i), d, tree[-1][0], top[-1][0], [*path(tree, at), *path(top, n)])
            for n, (g, tree) in enumerate(zip(names, trees)) for at, (i, d) in enumerate(groups[g])]
    assert sorted((r.lang or "", str(r.doc_id), r.digest, r.subroot, r.root, r.witness)
                  for r in got) == sorted(want)
    assert all(r.folded == r.root for r in got)


def test_any_changed_value_breaks_the_proof(spark):
    columns = ("doc_id", "text")
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, ""), (4, "-"), (4, "-")],
                                 "doc_id long, text string").withColumn("root", F.lit("own"))
    leaves = rows.drop("root").withColumns({
        "lang": F.lit("x"), "digest": manifest.row_digest({c: F.col(c) for c in columns}),
        "changed": manifest.row_digest({"doc_id": F.col("doc_id"),
                                        "text": F.concat(F.coalesce("text", F.lit("")), F.lit(" "))})})
    proved = manifest.with_witnesses(leaves, "lang", "doc_id")
    assert proved.filter(manifest.folded("digest", "witness") == F.col("root")).count() == 5
    assert proved.filter(manifest.folded("changed", "witness") == F.col("root")).count() == 0
    assert proved.select("digest").distinct().count() == 4


def test_an_empty_dataset_has_no_rows_to_prove(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert manifest.with_witnesses(rows, "lang", "doc_id").collect() == []
