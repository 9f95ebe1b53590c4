"""Shards that all match the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash, and the row of rank r
among n gets the fractional rank (r - 1/2) / n.  Sorted by fractional rank the
sources interleave in proportion, so any contiguous cut holds the mixture.
The order is cut into shards whose row counts differ by one at most.

Both rankings number rows inside buckets of the sort value and add the
bucket's offset, so no source and no global sort meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table
from ordersmith.sources.snapshot import materialized

SHARDS = 24
SEED = 17


def _positions(rows: DataFrame, groups: list[str], bucket: Column, order: list[str],
               name: str) -> DataFrame:
    """Add ``name``: how many rows of the same group sort before each row.

    ``bucket`` must rise with ``order``.  The offset table has a row per group
    and bucket, so its size follows the number of buckets, not of rows.
    """
    placed = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n")).select(
        *groups, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (placed.withColumn("_row", F.row_number().over(within))
            .join(offsets, [*groups, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_row") - 1)
            .drop("_bucket", "_offset", "_row"))


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                       buckets: int | None = None) -> DataFrame:
    """doc_id, source, size, text_crc32, shard and slot for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` the row's place in its
    shard, counted from 0 without gaps.  A null text counts as empty, a null
    source is a source of its own, and repeated rows are all placed.  With
    fewer rows than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialized(docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("_shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")))
    total = rows.count()
    # Both the buckets and the offset table then grow with the square root of the rows.
    buckets = buckets or int(total ** 0.5) // 8 + 1

    # The high bits of the signed hash rise with the hash itself.
    by_hash = F.floor((F.col("_shuffle") / 2.0 ** 64 + 0.5) * buckets)
    strata = ["_source"]
    ranked = _positions(rows, strata, by_hash, ["_shuffle", "doc_id"], "_rank")
    counts = rows.groupBy(*strata).agg(F.count("*").alias("_n"))
    fractional = materialized(ranked.join(counts, strata).withColumn(
        "_at", (F.col("_rank") + 0.5) / F.col("_n")))

    by_rank = F.floor(F.col("_at") * buckets)
    order = ["_at", "_source", "_shuffle", "doc_id"]
    placed = _positions(fractional, [], by_rank, order, "_position")
    # Position p lies in shard floor(p * shards / total), which starts at ceil(s * total / shards).
    shard = F.expr(f"cast(((_position * {shards}) div {max(total, 1)}) as int)")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_position") - start).select(
        "doc_id", "source", "size", "text_crc32", "shard", "slot")


def run_interleaved_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents in 24 shards of equal row counts and equal source mixture."""
    placed = interleaved_shards(read_text_table(spark, sf_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
