"""Ranked search for whole words over a length-stratified index.

Documents are indexed in blocks.  Inside a block they stand in order of
length, so documents whose lengths weigh the same in the score, a stratum,
stand together, and a term's postings fall into one run per stratum.  The
score of a term depends on the stratum and the number of occurrences only and
is worked out once for each such pair.  A query adds up the best its terms can
give in every stratum, visits the strata from the highest such bound down, and
stops where no document can still enter its results.  The best of all blocks
are then ranked together.

All arithmetic but the terms' weights is in whole numbers, so results do not
depend on how the documents are dealt into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table, text_slices
from ordersmith.operators.ranking import top_k_per_group
from ordersmith.sources.snapshot import materialized

RESULTS = 10
BLOCK_BYTES = 16_000_000
# Entries (query, term) that one search task holds next to a block.
QUERY_ENTRIES = 1_000_000
# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lowered.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).replace(
    bytes(range(65, 91)), bytes(range(97, 123)))
INDEX = "block long, term string, places array<long>, counts array<long>"


def terms_of(texts: list[bytes]) -> pa.ListArray:
    """The terms of UTF-8 texts in order, with repeats; none for an empty text."""
    plain = pa.array([t.translate(TERM_BYTES).strip() for t in texts], pa.binary())
    return pc.ascii_split_whitespace(plain.cast(pa.string()))


def index_block(block: int, ids: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """One row per term with its documents' places and the occurrences in each.

    Places count the block's documents from the shortest.  The row without a
    term lists the documents themselves, as ids and lengths in terms.
    """
    found = terms_of(texts)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy())
    coded = found.flatten().dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    real = np.asarray(pc.binary_length(names))[codes] > 0 if len(codes) else np.zeros(0, bool)
    owner, codes = owner[real], codes[real].astype(np.int64)
    lengths = np.bincount(owner, minlength=len(texts))
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    pairs, counts = np.unique(codes * len(texts) + place[owner], return_counts=True)
    term, at = np.divmod(pairs, max(len(texts), 1))
    used, starts = np.unique(term, return_index=True)
    ends = pa.array(np.concatenate([[0], len(texts) + np.append(starts, len(pairs))]), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(used) + 1, block)),
        pa.concat_arrays([pa.nulls(1, pa.string()), names.take(pa.array(used))]),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([ids[order], at]))),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([lengths[order], counts]))),
    ], names=["block", "term", "places", "counts"])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all terms of (doc_id, text), as :func:`index_block` lists them.

    Every row is a document of its own, also where rows repeat.  Null texts
    have no terms.  Rows without a ``doc_id`` could not be named in a result
    and are left out.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in text_slices(texts, BLOCK_BYTES):
                yield index_block(block, ids[part], texts[part])
                block += 1

    return docs.filter("doc_id is not null").select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(index, INDEX)


def query_terms(queries: DataFrame) -> DataFrame:
    """The different (item_id, term) of (item_id, text)."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series(terms_of(texts.tolist()).to_pylist())

    return queries.filter("item_id is not null").select(
        F.col("item_id").cast("long"),
        F.explode(split(F.coalesce("text", F.lit("")).cast("binary"))).alias("term")).filter(
        "term != ''").distinct()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class BlockSearch:
    """The postings of the searched terms in one block, in runs of one term and stratum."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, rows: pd.DataFrame,
                 documents: int, terms: int):
        self.ids = ids
        norm = 10 + 90 * lengths * documents // max(terms, 1)
        strata, stratum = np.unique(norm, return_inverse=True)
        self.strata = len(strata)
        term = np.repeat(np.arange(len(rows)), rows["places"].map(len))
        self.place = np.concatenate(rows["places"].tolist())
        counts = np.concatenate(rows["counts"].tolist())
        kinds, kind = np.unique(stratum[self.place] * (1 << 32) + counts, return_inverse=True)
        norm, times = strata[kinds >> 32], kinds & ((1 << 32) - 1)
        gain = (1_000_000_000 * times) // (1000 * times + 8 * norm)
        self.points = gain[kind] * rows["weight"].to_numpy()[term]
        run = term * self.strata + stratum[self.place]
        self.starts = np.flatnonzero(np.diff(run, prepend=-1))
        self.ends = np.append(self.starts[1:], len(run))
        self.best = np.maximum.reduceat(self.points, self.starts)
        self.stratum = run[self.starts] % self.strata
        self.first = np.searchsorted(run[self.starts] // self.strata, np.arange(len(rows) + 1))

    def top(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for a set of terms (rows of the block)."""
        runs = ranges(self.first[terms], self.first[terms + 1])
        bounds = np.zeros(self.strata, np.int64)
        np.add.at(bounds, self.stratum[runs], self.best[runs])
        order = np.argsort(-bounds, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, done, step = 1, 0, 8
        while done < self.strata and bounds[order[done]] >= least:
            chosen = np.zeros(self.strata, bool)
            chosen[order[done:done + step]] = True
            visited = runs[chosen[self.stratum[runs]]]
            posts = ranges(self.starts[visited], self.ends[visited])
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.place[posts], self.points[posts])
            good = np.flatnonzero(total >= least)
            ids, scores = np.append(ids, self.ids[good]), np.append(scores, total[good])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                least = scores[-1]
            done, step = done + step, step * 2
        return ids, scores


def ranked_search(index: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """item_id, rank, doc_id, score: the ``k`` best documents of a written index per query.

    Rare terms weigh more, repeats add less and less, and long documents count
    less.  Equal scores are ranked by ``doc_id``; only documents with a score
    above 0 are listed, so a query without a known term has no results.
    Repeated rows of one ``item_id`` are one query with the terms of all.
    """
    listed = index.filter("term is null").select(F.explode("counts").alias("n"))
    size = listed.filter("n > 0").agg(F.count("*").alias("documents"),
                                      F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    documents, terms = size["documents"], size["terms"]
    entries = materialized(query_terms(queries))
    count = entries.count()
    parts = count // QUERY_ENTRIES + 1
    searched = entries.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))).groupBy(
        "term", "part").agg(F.collect_list("item_id").alias("items"))
    postings = index.filter("term is not null")
    words = searched.select("term").distinct()
    df = postings.join(F.broadcast(words) if parts == 1 else words, "term").groupBy("term").agg(
        F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).cast("long")
    searched = materialized(searched.join(df, "term").withColumn("weight", weight).drop("df"))
    held = postings.join(F.broadcast(searched) if parts == 1 else searched, "term").drop("term")
    heads = index.filter("term is null").select(
        "block", "places", "counts", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows["items"].isna()
        lists, rows = rows[head].iloc[0], rows[~head]
        out = {"item_id": [], "doc_id": [], "score": []}
        if len(rows):
            block = BlockSearch(lists["places"], lists["counts"], rows, documents, terms)
            items = np.concatenate(rows["items"].tolist())
            row = np.repeat(np.arange(len(rows)), rows["items"].map(len))
            order = np.argsort(items, kind="stable")
            names, starts = np.unique(items[order], return_index=True)
            for item, own in zip(names, np.split(row[order], starts[1:])):
                ids, scores = block.top(own, k)
                out["item_id"].append(np.full(len(ids), item))
                out["doc_id"].append(ids)
                out["score"].append(scores)
        return pd.DataFrame({c: np.concatenate([np.zeros(0, np.int64), *v])
                             for c, v in out.items()})

    found = held.unionByName(heads, allowMissingColumns=True).withColumn(
        "weight", F.coalesce("weight", F.lit(0))).groupBy("block", "part").applyInPandas(
        search, "item_id long, doc_id long, score long")
    return top_k_per_group(found, "item_id", [F.desc("score"), F.asc("doc_id")], "doc_id", k,
                           "rank").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = materialized(build_index(read_text_table(spark, sf_dir)))
    return ranked_search(index, read_text_table(spark, sf_dir, "benchmark"))


# Reference SQL (DuckDB).

RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
norm AS (SELECT doc_id, 10 + (90 * n * docs) // terms AS m FROM lengths, whole),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM tf, whole GROUP BY term, docs),
items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM items JOIN tf USING (term) JOIN weights USING (term) JOIN norm USING (doc_id)
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
