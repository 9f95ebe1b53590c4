"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components.

1. Every document gets its set of word shingles, a digest of that set and the
   minima of ``BANDS * ROWS`` universal hash functions over it.
2. Documents with equal sets form a class; one representative goes on.
3. Representatives that agree on a whole band of minima share a bucket.  Each
   is paired with the smallest of its bucket, which is linear in the bucket's
   size, and confirmed pairs are joined into components.
   A pair is compared by its signatures first and confirmed on the full
   shingle sets of both texts.
4. What is left are buckets whose members still lie in different components.
   There the members outside the largest component are compared with all
   others on their full sets, in blocks of bounded size, so no link is lost.
   Each gives at most one link per component, never all pairs.

With 32 bands of 4 minima a pair at similarity 0.75
shares no bucket with a probability of five in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.llm.documents import read_text_table, text_slices
from ordersmith.llm.shingles import mix, shingle_sets
from ordersmith.sources.snapshot import materialized

BANDS, ROWS = 32, 4
WIDTH = 5
PERCENT = 75
# Five standard deviations below the threshold, for 128 minima.
LEAST_AGREEMENT = 0.55
BLOCK = 500

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
FACTORS, SHIFTS = _SEEDS[0::2] | np.uint64(1), _SEEDS[1::2]
HASH_BLOCK = 1 << 16


def minima(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set, the minima of the universal hashes (multiply, add, keep the high 32 bits)."""
    out = np.full((len(sizes), len(FACTORS)), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[full])
    first = 0
    while first < len(full):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BLOCK, side="right")))
        part = sets[base:ends[last - 1]]
        starts = np.append(0, ends[first:last - 1] - base)
        for k, (a, b) in enumerate(zip(FACTORS, SHIFTS)):
            hashed = ((part * a + b) >> np.uint64(32)).astype(np.uint32)
            out[full[first:last], k] = np.minimum.reduceat(hashed, starts)
        first = last
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band, different for equal minima of different bands."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * FACTORS[0] + rows[:, :, k])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_digest (null for an empty set) and minima of each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].tolist()
            for part in text_slices(texts):
                sets, sizes = shingle_sets(texts[part], WIDTH)
                found = minima(sets, sizes)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].iloc[part].to_numpy(),
                    "text_key": pdf["text_key"].iloc[part].to_numpy(),
                    "n_shingles": sizes,
                    "set_digest": [hashlib.blake2b(sets[e - n:e], digest_size=16).digest()
                                   if n else None for e, n in zip(ends, sizes)],
                    "minima": [row.tobytes() for row in found],
                })

    return docs.mapInPandas(run, "doc_id long, text_key long, n_shingles long, "
                                 "set_digest binary, minima binary")


def text_key() -> Column:
    """Tells rows with the same ``doc_id`` apart by their text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _texts(reps: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """rep and text of the first document of every class in ``reps`` (rep)."""
    wanted = classes.select("rep", "first.*").join(reps, "rep", "left_semi")
    return docs.join(wanted, ["doc_id", "text_key"]).select("rep", "text").distinct()


def buckets(classes: DataFrame) -> DataFrame:
    """One row (rep, key) per class and band."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = np.frombuffer(b"".join(pdf["minima"]), np.uint32).reshape(len(pdf), -1)
            yield pd.DataFrame({"rep": np.repeat(pdf["rep"].to_numpy(), BANDS),
                                "key": band_keys(found).ravel()})

    return classes.select("rep", "minima").mapInPandas(run, "rep long, key long")


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough to be worth a full comparison."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            left = np.frombuffer(b"".join(pdf["left"]), np.uint32).reshape(len(pdf), -1)
            right = np.frombuffer(b"".join(pdf["right"]), np.uint32).reshape(len(pdf), -1)
            yield pdf.loc[(left == right).mean(axis=1) >= LEAST_AGREEMENT, ["a", "b"]]

    left = classes.select(F.col("rep").alias("a"), F.col("minima").alias("left"))
    right = classes.select(F.col("rep").alias("b"), F.col("minima").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(run, "a long, b long")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity threshold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            both = [t for pair in zip(pdf["left"], pdf["right"]) for t in pair]
            keep = []
            for part in text_slices(list(map("".join, zip(both[0::2], both[1::2])))):
                sets, sizes = shingle_sets(both[2 * part.start:2 * part.stop], WIDTH)
                ends = np.cumsum(sizes)
                for i in range(0, len(sizes), 2):
                    left, right = (sets[ends[j] - sizes[j]:ends[j]] for j in (i, i + 1))
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                    keep.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield pdf.loc[keep, ["a", "b"]]

    left, right = (_texts(pairs.select(F.col(side).alias("rep")), classes, docs).select(
        F.col("rep").alias(side), F.col("text").alias(name))
        for side, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").mapInPandas(run, "a long, b long")


def _links_to_others(asked: list[str], others: list[str], asked_in: np.ndarray,
                     others_in: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each asked text, one similar text in every component but its own.

    A sorted list of all other texts' shingles counts the members shared with
    all of them at once.
    """
    queries, query_sizes = shingle_sets(asked, WIDTH)
    sets, sizes = shingle_sets(others, WIDTH)
    order = np.argsort(sets, kind="stable")
    keys, owner = sets[order], np.repeat(np.arange(len(others)), sizes)[order]
    stops = np.cumsum(query_sizes)
    for i, (stop, size) in enumerate(zip(stops, query_sizes)):
        mine = queries[stop - size:stop]
        first, last = np.searchsorted(keys, mine), np.searchsorted(keys, mine, side="right")
        runs = last - first
        at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owner[at], minlength=len(others))
        near = np.flatnonzero((100 * shared >= PERCENT * (size + sizes - shared))
                              & (others_in != asked_in[i]))
        for j in np.unique(others_in[near], return_index=True)[1]:
            yield i, int(near[j])


def _across_components(members: DataFrame, components: DataFrame, classes: DataFrame,
                       docs: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a bucket but not yet a component."""
    placed = members.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("component"))
    parts = placed.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("who"))
    mixed = parts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
        F.bit_xor("who").alias("who"), F.count("*").alias("parts")).filter("parts > 1")
    # Documents that share several bands meet in several buckets; one is enough.
    mixed = mixed.groupBy("who", "n").agg(F.min(F.struct("key", "main")).alias("one")).select(
        "one.key", F.col("one.main.component").alias("main"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("one.main.n")) / BLOCK).cast("int").alias("asked_blocks"))
    rows = materialized(placed.join(mixed, "key"))
    own, asked_own = (F.pmod(F.xxhash64("rep"), F.col(c)).cast("int")
                      for c in ("blocks", "asked_blocks"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = rows.filter("component <> main").select(
        "key", "rep", "component", F.lit(True).alias("asked"), asked_own.alias("i"),
        every("blocks").alias("j"))
    others = rows.select("key", "rep", "component", F.lit(False).alias("asked"),
                         every("asked_blocks").alias("i"), own.alias("j"))
    texts = _texts(rows.select("rep"), classes, docs)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        one, other = pdf[pdf["asked"]], pdf[~pdf["asked"]]
        ids, other_ids = one["rep"].to_numpy(), other["rep"].to_numpy()
        found = _links_to_others(one["text"].tolist(), other["text"].tolist(),
                                 one["component"].to_numpy(), other["component"].to_numpy())
        return pd.DataFrame([(ids[i], other_ids[j]) for i, j in found], columns=["a", "b"])

    return (asked.union(others).join(texts, "rep")
            .groupBy("key", "i", "j").applyInPandas(run, "a long, b long"))


def place_rows(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_components` with the ``text_key`` of every row."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       text_key().alias("text_key"))
    signed = materialized(signatures(rows))
    # Classes are numbered, as different texts may share a doc_id.
    classes = materialized(
        signed.filter("doc_id is not null and set_digest is not null").groupBy("set_digest").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("minima").alias("minima"))
        .withColumn("rep", F.monotonically_increasing_id()))

    found = buckets(classes)
    shared = found.groupBy("key").agg(F.min("rep").alias("least"),
                                      F.max("rep").alias("most")).filter("least < most")
    members = materialized(found.join(shared, "key").select("key", "rep", "least"))

    pairs = members.filter("rep <> least").select(
        F.col("rep").alias("a"), F.col("least").alias("b")).distinct()
    likely = materialized(_agreeing(pairs, classes))
    components = connected_components(_confirmed(likely, classes, rows))
    more = materialized(_across_components(members, components, classes, rows))
    if not more.isEmpty():
        components = connected_components(components.union(more))

    linked = components.join(classes.select(F.col("rep").alias("node"), "first"), "node")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    placed = classes.select("set_digest", "rep", "first").join(
        components.join(heads, "component").select(F.col("node").alias("rep"), "head"),
        "rep", "left").select("set_digest", F.coalesce("head", "first").alias("head"))
    own = F.struct("doc_id", "text_key")
    head = F.when(F.col("doc_id").isNotNull(), F.col("head"))
    return signed.select("doc_id", "text_key", "n_shingles", "set_digest").join(
        placed, "set_digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.coalesce(head["doc_id"], "doc_id").alias("component_id"),
        F.coalesce(head == own, F.lit(True)).alias("kept"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard
    similarity of at least 0.75; a component is everything reachable by
    links, named by its smallest ``doc_id``, whose document is the one kept.
    Texts that are null or have no word are linked with nothing.  Rows that
    repeat a ``doc_id`` are placed by their own text, so components without a
    link may have the same name; rows that repeat the text as well are kept
    or not together.  A row without a ``doc_id`` is linked with nothing; its
    component is null and it is kept.  Other columns are ignored; an empty
    table gives an empty result.
    """
    return place_rows(docs).drop("text_key")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate documents over the whole document table."""
    return near_duplicate_components(read_text_table(spark, sf_dir))
