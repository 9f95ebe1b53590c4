"""Secrets in texts: known forms by pattern, random strings by character Markov models.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal runs.  Anything else that looks like a key is judged by two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers: a run of key characters is a secret when the logarithm
of the likelihood ratio exceeds a margin.  Both models are counted from
labelled samples.  Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.arrays import gathered, once, parts
from ordersmith.llm.documents import read_text_table

# Kind, pattern, group whose length counts, least length; kinds sort in this order.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z]{8,}"
# Position 0 stands for any character outside the alphabet.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MARGIN = 12.0
# How many characters the general frequencies count for after each character.
PRIOR = 20
SAMPLE_DOCUMENTS = 20_000
# What joins the words of ordinary identifiers, and how many words are joined to one.
SEPARATORS = "-_/=+"
NAME_WORDS = 30
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int,
           keep=None) -> Column:
    """Spans of all matches whose ``group`` has at least ``least`` characters.

    The text between matches and the matches themselves add up to positions.
    ``keep`` may judge the matched string as well.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"),
                         values.alias("value"))

    def add(state: Column, part: Column) -> tuple[dict[str, Column], Column]:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        good = F.length(part["value"]) >= least
        if keep is not None:
            good = good & keep(part["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        return {"at": end}, F.when(good, F.array(span)).otherwise(_no_spans())

    return F.when(text.rlike(pattern), gathered(pieces, {"at": F.lit(0)}, SPAN, add)).otherwise(
        _no_spans())


def _apart(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap a pattern match.

    One pass: a random string waits until the next span shows whether a match
    begins inside it.
    """
    none = F.lit(None).cast(SPAN)

    def some(waiting: Column) -> Column:
        return F.when(waiting.isNull(), _no_spans()).otherwise(F.array(waiting))

    def add(state: Column, span: Column) -> tuple[dict[str, Column], Column]:
        is_random, waiting = span["kind"] == RANDOM, state["waiting"]
        before = some(F.when(is_random | (waiting["end"] <= span["start"]), waiting))
        return {
            "reach": F.when(is_random, state["reach"]).otherwise(
                F.greatest(state["reach"], span["end"])),
            "waiting": F.when(is_random & (span["start"] >= state["reach"]), span).otherwise(none),
        }, F.when(is_random, before).otherwise(F.concat(before, F.array(span)))

    return gathered(spans, {"reach": F.lit(0), "waiting": none}, SPAN, add,
                    lambda s: some(s["waiting"]))


def _codes(value: Column) -> Column:
    """Places of a string's characters in the alphabet."""
    return F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(
        F.instr(F.lit(ALPHABET), c)))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from samples (value, is_random).

    Entry ``a * n + b`` is the log of how much likelier ``b`` follows ``a`` in
    random strings than in identifiers.  A character seldom seen before is
    followed by what is common in its kind of string.
    Null values count for nothing; without any samples all ratios are zero.
    """
    n = len(ALPHABET) + 1
    codes = samples.filter("value is not null and is_random is not null").groupBy(
        "value", "is_random").agg(F.count("*").alias("times")).select(
        "is_random", "times", _codes(F.col("value")).alias("codes"))
    pairs = codes.select("is_random", "times", F.explode(F.zip_with(
        "codes", F.slice("codes", 2, F.size("codes")), lambda a, b: a * n + b)).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.filter(
        "pair is not null").groupBy("is_random", "pair").agg(F.sum("times").alias("count")).collect()}

    def chances(label: bool) -> list[float]:
        rows = [[counts.get((label, a * n + b), 0) for b in range(n)] for a in range(n)]
        overall = [sum(column) + 1 for column in zip(*rows)]
        return [(c + PRIOR * o / sum(overall)) / (sum(row) + PRIOR)
                for row in rows for c, o in zip(row, overall)]

    return [math.log(r / i) for r, i in zip(chances(True), chances(False))]


def _identifiers(text: Column, pick: Column) -> Column:
    """Parts of ordinary identifiers made of all words of a text.

    Each run of some words is joined to a slug, path, constant or other name,
    in turn from ``pick`` on, and one rule line leads to a date.  A name is
    given word by word, each with the characters next to it: that holds the
    same pairs of characters, and most words are repeated and counted once.
    Words that touch digits may be parts of keys and are left out.
    """
    for _, pattern, *_ in KINDS:
        text = F.regexp_replace(text, pattern, " ")
    words = F.regexp_extract_all(text, F.lit(r"\b[A-Za-z]+\b"), F.lit(0))
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(pick, F.lit(18_000)).cast("int"))
    marks = F.array(*map(F.lit, SEPARATORS))

    def part(word: Column, place: Column) -> Column:
        way = F.pmod(F.floor(place / NAME_WORDS) + pick, F.lit(len(SEPARATORS) + 2))
        mark = F.get(marks, way)
        return F.when(mark.isNotNull(), F.concat(mark, word, mark)).when(
            way == len(SEPARATORS), F.concat(F.lit("_"), F.upper(word), F.lit("_"))).otherwise(
            # In a name without separators a capital begins the next word.
            F.concat(F.initcap(word), F.upper(F.substring(word, 1, 1))))

    mark = F.get(marks, F.pmod(pick, F.lit(len(SEPARATORS))))
    rule = F.concat(F.repeat(mark, 20), F.replace(day.cast("string"), F.lit("-"), mark), mark)
    return F.concat(F.array(rule), F.transform(words, part))


def label_samples(docs: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled strings from about ``limit`` documents: assigned secrets, and ordinary names.

    Ordinary are long words, and what the words of a text give when joined in
    the ways of paths, slugs and names in programs, so that every character a
    key may have is also known from ordinary strings.
    """
    total = docs.count()
    pick = F.crc32(F.col("doc_id").cast("string"))
    chosen = docs.filter(F.pmod(pick, F.lit(1 << 20)) < (1 << 20) * min(1.0, limit / max(total, 1)))
    _, assigned, group, least = KINDS[0]
    random = chosen.select(F.explode(F.regexp_extract_all(
        "text", F.lit(assigned), F.lit(group))).alias("value")).filter(F.length("value") >= least)
    words = chosen.select(F.explode(F.regexp_extract_all(
        "text", F.lit(WORD), F.lit(0))).alias("value"))
    names = chosen.select(F.explode(_identifiers(F.col("text"), pick)).alias("value"))
    return random.withColumn("is_random", F.lit(True)).union(
        words.union(names).withColumn("is_random", F.lit(False)))


def find_secrets(docs: DataFrame, ratios: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, rank, end, kind).

    ``base`` holds the pattern matches, ``spans`` these and the random strings
    that overlap none of them, both sorted by start, then kind.  Positions
    count characters from 0, the end is exclusive.  A null text has no spans.
    Columns of ``docs`` with these two names are replaced, others are kept.
    """
    n = len(ALPHABET) + 1
    # One folded constant instead of thousands of literals.
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def is_random(value: Column) -> Column:
        total = F.aggregate(_codes(value), F.struct(F.lit(-1).alias("last"),
                                                    F.lit(0.0).alias("sum")),
                            lambda s, c: F.struct(c.alias("last"), F.when(
                                s["last"] < 0, 0.0).otherwise(
                                s["sum"] + F.get(table, s["last"] * n + c)).alias("sum")))
        return total["sum"] > margin

    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, kind, rank, pattern, group, least)
                      for rank, (kind, pattern, group, least) in enumerate(KINDS)])
    likely = _spans(text, RANDOM, len(KINDS), CANDIDATE, 0, 20, is_random)
    return docs.withColumn("base", F.sort_array(base)).withColumn(
        "spans", _apart(F.sort_array(F.concat("base", likely))))


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def cut(state: Column, s: Column) -> tuple[dict[str, Column], Column]:
        gap = F.struct(state["at"].alias("start"), s["start"].alias("end"))
        return {"at": F.greatest(state["at"], s["end"])}, F.when(
            s["start"] >= state["at"], F.array(gap)).otherwise(F.array())

    gaps = gathered(F.col(spans), {"at": F.lit(0)}, "struct<start:int,end:int>", cut,
                    lambda s: F.array(F.struct(s["at"].alias("start"),
                                               F.length(text).alias("end"))))

    def strings(some: Column) -> Column:
        # Places count from the start of a text, so they are looked up in short sections.
        first, last = some[0]["start"], F.element_at(some, -1)["end"]
        return once(F.col(text).substr(first + 1, last - first), lambda section: F.transform(
            some, lambda g: section.substr(g["start"] - first + 1, g["end"] - g["start"])))

    cleaned = F.array_join(F.flatten(F.transform(parts(gaps), strings)), mark)
    return F.when(F.size(spans) > 0, cleaned).otherwise(F.col(text))


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents, with models trained on samples from them."""
    docs = read_text_table(spark, sf_dir).select("doc_id", "text")
    found = find_secrets(docs, train_ratios(label_samples(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("doc_id").cast("long"), *[count(k).alias(f"n_{k}") for k, *_ in KINDS],
        F.sha2(written("base").cast("binary"), 256).alias("base_sha256"),
        written("spans").alias("spans"))
