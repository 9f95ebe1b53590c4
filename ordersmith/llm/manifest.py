"""A manifest that proves which rows a dataset holds: a Merkle tree of all rows.

Every row has a digest.  Two consecutive digests are hashed to one, level by
level, first within a group of rows and then over the groups' results, until
one root is left.  A row's witness lists the digests that it is hashed with on
the way, so its membership is checked from the row, the witness and the root.

Witnesses grow while digests are appended.  A finished subtree that still
waits for its right neighbour is open; when the neighbour is finished too, the
witnesses of both sides get the other side's digest, and the two become one.
Blocks of consecutive rows do this in separate tasks.  The blocks' roots are
then appended in the same way, and what a root gains extends the witnesses of
all its rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith.llm.documents import read_text_table
from ordersmith.sources.snapshot import materialized

LEVELS = 12
BLOCK = 1 << LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class OpenSubtrees:
    """Finished subtrees without a right neighbour, and the witness of every row so far.

    An entry of a witness is ``<`` or ``>`` and the digest that stands before
    or after, or empty where a digest is hashed alone.
    """

    def __init__(self) -> None:
        self.open: list[tuple[int, str, int]] = []  # level, digest, first row
        self.witnesses: list[list[str]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._finish(0, leaf, len(self.witnesses) - 1)

    def _finish(self, level: int, right: str, first: int) -> None:
        while self.open and self.open[-1][0] == level:
            _, left, start = self.open.pop()
            for witness in self.witnesses[start:first]:
                witness.append(f">{right}")
            for witness in self.witnesses[first:]:
                witness.append(f"<{left}")
            level, right, first = level + 1, digest(left, right), start
        self.open.append((level, right, first))

    def close(self, top: int) -> str:
        """The digest at level ``top``; what has no neighbour by now is hashed alone."""
        while self.open[-1][0] < top:
            level, last, first = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append("")
            self._finish(level + 1, digest(last), first)
        return self.open[-1][1]


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_place``, counted from 0 by ``order`` in each group, and the group's ``_size``.

    Rows are sorted over all tasks at once, so a large group is spread over
    many; places within a task and the tasks' sizes give the numbers.  Null
    comes first.  Equal rows follow each other in any order.
    """
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    ordered = materialized(spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(
        "_tie").withColumn("_row", F.monotonically_increasing_id())).withColumn(
        "_task", F.shiftright("_row", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialized(ordered.groupBy(group, "_task").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_count")).select(
        F.col(group).alias("_group"), F.col("_task").alias("_run"), "_first",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
        F.sum("_count").over(whole).alias("_size")))
    return ordered.join(runs, (F.col("_task") == F.col("_run")) & F.col(group).eqNullSafe(
        F.col("_group"))).withColumn(
        "_place", F.col("_row") - F.col("_first") + F.col("_before")).drop(
        "_row", "_task", "_run", "_first", "_before", "_group")


def grow_trees(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with the ``root`` of their group and each node's ``witness``.

    ``nodes`` has ``digest``, and its place and size as :func:`numbered` gives
    them; these two are dropped, other columns are kept.
    """
    grown_schema = T.StructType([*nodes.schema.fields, T.StructField(
        "witness", T.ArrayType(T.StringType())), T.StructField("root", T.StringType())])

    def append_block(rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("_block").sort_by("_place")
        subtrees = OpenSubtrees()
        for leaf in rows["digest"].to_pylist():
            subtrees.append(leaf)
        size = rows["_size"][0].as_py()
        top = subtrees.close(LEVELS if size > BLOCK else (size - 1).bit_length())
        return rows.append_column("witness", pa.array(subtrees.witnesses, pa.list_(pa.string()))
                                  ).append_column("root", pa.array([top] * len(rows)))

    block = F.shiftright("_place", LEVELS)
    grown = materialized(nodes.withColumn("_block", block).groupBy(group, "_block").applyInArrow(
        append_block, grown_schema))
    if not grown.filter(F.col("_size") > BLOCK).isEmpty():
        blocks = grown.filter(F.col("_place") % BLOCK == 0).select(
            group, block.alias("_place"), F.ceil(F.col("_size") / BLOCK).alias("_size"),
            F.col("root").alias("digest"), block.alias("_child"))
        above = grow_trees(blocks, group).select(
            F.col(group).alias("_group"), F.col("_child").alias("_above"),
            F.col("witness").alias("_more"), F.col("root").alias("_top"))
        grown = grown.join(materialized(above), (block == F.col("_above")) & F.col(
            group).eqNullSafe(F.col("_group"))).withColumns({
                "witness": F.concat("witness", "_more"), "root": F.col("_top")}).drop(
            "_group", "_above", "_more", "_top")
    return grown.drop("_place", "_size")


def row_digest(columns: dict[str, Column]) -> Column:
    """The hash of a row's values, each with its length in bytes, so that no two rows look alike."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast(
        "binary"), 256)


def with_witnesses(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with subroot, root and witness: the proof that ``digest`` belongs to the dataset.

    Groups are trees of their own, ordered by ``order``, and then leaves of the
    last tree, ordered by ``group``; a null group is one as well.  Rows with
    equal order are ordered by digest.  Old columns with the three names are
    replaced, others are kept.
    """
    rows = rows.drop("subroot", "root", "witness")
    grown = grow_trees(numbered(rows, group, [order, "digest"]), group).withColumnRenamed(
        "root", "subroot")
    tops = grown.select(F.lit(0).alias("_all"), F.col(group).alias("_name"),
                        F.col("subroot").alias("digest")).distinct()
    above = materialized(grow_trees(numbered(tops, "_all", ["_name"]), "_all").select(
        "_name", F.col("witness").alias("_more"), "root"))
    return grown.join(above, F.col(group).eqNullSafe(F.col("_name"))).withColumn(
        "witness", F.concat("witness", "_more")).drop("_name", "_more")


def folded(leaf: str, witness: str) -> Column:
    """The root that follows from a row's digest and its witness."""
    def side(entry: Column, mark: str) -> Column:
        return F.when(entry.startswith(mark), F.substring(entry, 2, 64)).otherwise("")

    return F.aggregate(witness, F.col(leaf), lambda d, e: F.sha2(F.concat(
        side(e, "<"), d, side(e, ">")).cast("binary"), 256))


def run_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document, and show that changing a seventh of them is noticed.

    Documents are grouped by language.  Where 7 divides the checksum of the
    id, the proof is tried with a row whose ``n_chars`` is one too high.
    """
    docs = read_text_table(spark, sf_dir)
    values = {c: F.col(c) for c in COLUMNS}
    changed = row_digest(values | {"n_chars": F.col("n_chars") + 1})
    touched = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col(
        "n_chars").isNotNull()
    leaves = docs.select(F.col("doc_id").cast("long"), "lang", row_digest(values).alias("digest"),
                         F.when(touched, changed).alias("changed"))
    proof = F.array_join(F.transform("witness", lambda e: F.substring(e, 2, 64)), "")
    return with_witnesses(leaves, "lang", "doc_id").withColumn(
        "tried", F.coalesce("changed", "digest")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(proof.cast("binary"), 256).alias("proof_sha256"),
        folded("tried", "witness").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
