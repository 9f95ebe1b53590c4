"""Benchmark items that occur in documents, allowing some edits.

An item of m characters may differ from a passage by k = m * rate edits.  Cut
into k + 1 pieces, at least one piece must then occur unchanged, so an
automaton over all pieces finds every place worth a look in one pass over a
text.  There the whole item is compared by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table

ERROR_RATE = 0.05
BLOCK_CHARS = 4_000_000
WHITE = str.maketrans("\t\n\v\f\r", "     ")
# White space and invisible characters at either end of an item.
AROUND = r"^[\s\p{Z}\p{C}]+|[\s\p{Z}\p{C}]+\z"
# Letters and digits, but for scripts that put no space between words (Thai to
# Khmer, Chinese, Japanese, Korean).
JOINING = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7ff"
                     r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def comparable(text: str) -> str:
    """Lower case with plain spaces, every character at its old place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.translate(WHITE)


def inside_word(text: str, start: int, end: int) -> bool:
    """Whether the passage begins or ends in the middle of a word."""
    return any(0 < at < len(text) and JOINING.match(text, at - 1) and JOINING.match(text, at)
               for at in (start, end))


def best_end(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """(distance, end) of the passage of ``text`` closest to ``pattern``, if within ``limit``.

    Columns of the edit-distance table are kept as two bit vectors: where the
    distance rises and where it falls from one pattern character to the next.
    """
    size = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, distance = every, 0, size
    best = None
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | (every & ~(level | rises))
        down = rises & level
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        step = same | falls
        rises = down | (every & ~(step | up))
        falls = up & step
        if distance <= limit and (best is None or distance < best[0]):
            best = distance, at
    return best


class PieceSearch:
    """All pieces of a set of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], rate: float = ERROR_RATE):
        import ahocorasick
        self.items = [(item, comparable(text)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            parts = int(len(text) * rate) + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.rate = rate
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, distance, end) of the closest passage for each item found in ``text``."""
        text = comparable(text)
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int]] = {}
        for stop, (size, uses) in self.pieces.iter(text) if len(self.pieces) else ():
            for n, offset in uses:
                start = stop + 1 - size - offset
                if (n, start) in tried or found.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, start))
                pattern = self.items[n][1]
                limit = int(len(pattern) * self.rate)
                if not limit and inside_word(text, start, start + len(pattern)):
                    continue
                first = max(0, start - limit)
                hit = best_end(pattern, text[first:max(0, start + len(pattern) + limit)], limit)
                if hit and (n not in found or hit[0] < found[n][0]):
                    found[n] = hit[0], first + hit[1]
        for n, (distance, end) in sorted(found.items()):
            yield self.items[n][0], distance, end


def with_passages(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` with ``passages``: item_id, distance and end of each benchmark item found.

    Of an item found several times the closest passage is given.  Letter case
    and the kind of white space do not count as edits; everything else does.
    Items shorter than 1 / ``rate`` characters must occur exactly and as whole
    words.  White space around an item does not count.  Null and blank items
    and null texts match nothing; a repeated item is reported as often as it
    is listed.  Items are searched in blocks of bounded size, so any number of
    them fits.  An old column ``passages`` is replaced.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.regexp_replace("text", AROUND, "").alias("text")).filter(
        F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        found.append(_search([(r.item_id, r.text) for r in part.collect()], rate)("text"))
    return docs.withColumn("passages", F.concat(*found))


def _search(items: list[tuple[int, str]], rate: float):
    @F.pandas_udf("array<struct<item_id:long,distance:int,end:long>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceSearch(items, rate)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d, "end": e}
                              for i, d, e in pieces.matches(t or "")] for t in texts])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                       rate: float = ERROR_RATE) -> DataFrame:
    """One row (doc_id, item_id, distance, end) per document and benchmark item in it."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return with_passages(texts, benchmark, rate).select("doc_id", F.inline("passages"))


def run_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_passages(read_text_table(spark, sf_dir),
                              read_text_table(spark, sf_dir, "benchmark"))
