"""Chat training texts from logged conversations, without logged intermediate states.

Services often log a conversation again after every turn, so the log holds
the same exchange at many lengths.  Every conversation gets rolling hashes of
its turns, one for each prefix.  A conversation whose full hash is a shorter
prefix of another one adds nothing and is dropped; of equal conversations the
one with the smallest id stays.  Only what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.arrays import gathered
from ordersmith.llm.documents import read_text_table
from ordersmith.sources.snapshot import materialized

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and the 128-bit hash of each prefix of its turns, shortest first.

    Only hashes of the turns are shuffled, not their texts.
    """
    shown = F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}))
    ordered = turns.select("conv_id", F.struct("turn", shown.alias("hash")).alias("step")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_set("step")).alias("steps"))

    def roll(state: Column, step: Column) -> tuple[dict[str, Column], Column]:
        hashed = F.md5(F.concat(state["hash"], step["hash"]))
        return {"hash": hashed}, F.array(hashed)

    rolled = gathered(F.col("steps"), {"hash": F.lit("")}, "string", roll)
    return ordered.select("conv_id", rolled.alias("prefixes"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of another one, one per equal content."""
    hashed = materialized(prefix_hashes(turns))
    whole = hashed.groupBy(F.element_at("prefixes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"))
    # A common opening is a prefix of very many conversations; one row of it is enough.
    shorter = hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias(
        "hash")).distinct()
    return whole.join(shorter, "hash", "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and text for each maximal conversation of (conv_id, turn, role, text).

    Turns are written in order as ``<|im_start|>role``, a line break, the text
    and ``<|im_end|>``.  These markers inside a role or text are broken up by
    a space, so a text cannot forge a turn.  Exactly repeated rows count once;
    turns with one number are ordered by role and text.  A null role is
    written as ``unknown``, a null text as empty.  Rows without a ``conv_id``
    belong to no conversation and are left out; other columns are ignored.
    """
    known = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    chosen = known.join(maximal_conversations(known), "conv_id", "left_semi")

    def plain(c: str, missing: str):
        return F.regexp_replace(F.coalesce(c, F.lit(missing)), r"<\|(im_start|im_end)\|>", "< |$1|>")

    line = F.concat(F.lit(OPEN), plain("role", "unknown"), F.lit("\n"), plain("text", ""),
                    F.lit(f"{CLOSE}\n"))
    return chosen.groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text", line.alias("line"))))
        .alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("text"))


def run_chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render all logged conversations that are not an earlier state of another."""
    return render_conversations(read_text_table(spark, sf_dir, "conversations"))
