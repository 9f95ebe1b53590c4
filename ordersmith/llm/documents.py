"""Reading text tables and cutting them into pieces a worker can hold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

SLICE_CHARS = 4_000_000


def read_text_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of at most ``limit`` characters (a longer text is its own slice).

    Array work on a slice needs several times its characters in memory, so
    its size is bounded by characters and not by rows.
    """
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
