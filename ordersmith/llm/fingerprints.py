"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, phrases into longer phrases, and so on.  Where to
cut is decided by deterministic coin tossing: every symbol is compared with
its left neighbour, and the lowest bit in which they differ gives it a small
label.  After a few rounds neighbouring labels still differ but have few
values, and a phrase starts at each local maximum.  Every decision depends on
a few symbols around it only, so equal passages are cut alike and get equal
phrase names inside, wherever they stand.

The fingerprint samples the names of all phrases of one level: the smallest
name in each of 64 classes.  The share of equal samples estimates how much of
two texts is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table, text_slices
from ordersmith.llm.shingles import BASE, STEP, mix

LEVELS = 3
ROUNDS = 4
SAMPLES = 64
EMPTY = 0xFFFF
BUCKETS_PER_PARTITION = 4


def _phrases(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases made of ``names``, and their owners."""
    new = np.ones(len(owner), bool)
    new[1:] = owner[1:] != owner[:-1]
    # Runs of one symbol become one symbol, so that neighbours always differ.
    changed = new.copy()
    changed[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(changed)
    length = np.diff(np.append(at, len(names)))
    names, owner, new = names[at], owner[at], new[at]
    names = np.where(length > 1, mix(names + length.astype(np.uint64) * STEP), names)

    labels = names
    for _ in range(ROUNDS):
        left = np.roll(labels, 1)
        left[new] = ~labels[new]
        differ = labels ^ left
        low = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.uint64)
        labels = low << np.uint64(1) | labels >> low & np.uint64(1)
    before, after = np.roll(labels, 1), np.roll(labels, -1)
    starts = (labels > before) & (labels >= after) | new
    starts[1:] &= ~starts[:-1] | new[1:]
    first = np.flatnonzero(starts)
    place = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE), dtype=np.uint64)
    return mix(np.add.reduceat(mix(names + STEP) * powers[place], first)), owner[first]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 samples for each text; all are ``EMPTY`` for an empty text."""
    out = np.full((len(texts), SAMPLES), EMPTY, dtype=np.uint16)
    for part in text_slices(texts, 1_000_000):
        chosen = texts[part]
        names = np.frombuffer("".join(chosen).encode("utf-32-le"), "<u4").astype(np.uint64)
        owner = np.repeat(np.arange(len(chosen)), [len(t) for t in chosen])
        if not len(names):
            continue
        for _ in range(LEVELS):
            names, owner = _phrases(names, owner)
        cell = owner * SAMPLES + (names >> np.uint64(58)).astype(np.int64)
        value = (names >> np.uint64(20)).astype(np.uint32)
        least = np.full(len(chosen) * SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
        np.minimum.at(least, cell, value)
        used = least != 0xFFFFFFFF
        # The low bits of a minimum are spread evenly, the high ones are small.
        kept = np.where(used, np.minimum(least & 0xFFFF, EMPTY - 1), EMPTY)
        out[part] = kept.astype(np.uint16).reshape(-1, SAMPLES)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal samples among those used by either text; 1 for two empty texts."""
    used = (left != EMPTY) | (right != EMPTY)
    equal = (left == right) & used
    return np.where(used.any(axis=1), equal.sum(axis=1) / np.maximum(used.sum(axis=1), 1), 1.0)


def half_swapped(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, guest, doc_id, text) sorted so that each row's successor follows it.

    The order is descending ``doc_id``, rows without one last, ties by text
    hash; the first row follows the last.  Documents are dealt into buckets
    of neighbouring ids, and the first row of each bucket is also sent to the
    end of the bucket before it as a guest, so every text is shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / (parts * BUCKETS_PER_PARTITION) for i in range(1, parts * BUCKETS_PER_PARTITION)]
    bounds = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)), 10_000)).first()[0]
    bounds = sorted(set(bounds or []))
    # Ids up to the first bound lie in bucket 0; rows without an id lie before it.
    bucket = F.when(F.col("doc_id").isNull(), -1).otherwise(
        F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b < F.col("doc_id"))))
    rows = rows.withColumn("bucket", bucket).withColumn("tie", F.xxhash64("text"))
    # One row per bucket.
    heads = rows.groupBy("bucket").agg(F.max(F.struct("doc_id", "tie")).alias("head")).orderBy(
        F.desc("bucket")).collect()
    guests = [(h["bucket"], *h["head"], heads[i - 1]["bucket"]) for i, h in enumerate(heads)]
    named = spark.createDataFrame(guests, "bucket int, head_id long, tie long, guest_of int")
    marked = rows.join(F.broadcast(named), ["bucket", "tie"], "left").withColumn(
        "guest_of", F.when(F.col("doc_id").eqNullSafe(F.col("head_id")), F.col("guest_of")))
    places = F.array(F.struct("bucket", F.lit(False).alias("guest")),
                     F.struct(F.col("guest_of").alias("bucket"), F.lit(True).alias("guest")))
    return (marked.select("doc_id", "text", "tie", F.explode(F.filter(
                places, lambda p: p["bucket"].isNotNull())).alias("place"))
            .select("place.*", "doc_id", "tie", "text")
            .repartition(parts, "bucket")
            .sortWithinPartitions("bucket", "guest", F.desc_nulls_last("doc_id"), F.desc("tie")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last half swapped for the next one's.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint
    (hexadecimal), near_edited and near_next.  A null text counts as empty;
    repeated rows and rows without a ``doc_id`` are kept and take part in the
    order; a table's only row follows itself.  Other columns are ignored.
    """
    def judged(rows: list[tuple], after: str) -> pd.DataFrame:
        texts = [t for _, t in rows]
        nexts = texts[1:] + [after]
        edited = [half_swapped(t, n) for t, n in zip(texts, nexts)]
        own, changed = fingerprints([*texts, after]), fingerprints(edited)
        return pd.DataFrame({
            "doc_id": pd.array([i for i, _ in rows], dtype="Int64"),
            "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [x.tobytes().hex() for x in own[:-1]],
            "edited_fingerprint": [x.tobytes().hex() for x in changed],
            "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:])})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, bucket, size = [], None, 0
        for pdf in batches:
            ids = pdf["doc_id"].astype("Int64")
            for b, guest, doc_id, text in zip(pdf["bucket"], pdf["guest"], ids, pdf["text"]):
                if guest and b == bucket and waiting:
                    yield judged(waiting, text)
                    waiting, size = [], 0
                elif not guest:
                    if size > 2_000_000:
                        yield judged(waiting, text)
                        waiting, size = [], 0
                    waiting.append((doc_id, text))
                    bucket, size = b, size + len(text)

    return with_next(docs).select("bucket", "guest", "doc_id", "text").mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def run_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited texts."""
    return edited_fingerprints(read_text_table(spark, sf_dir))
