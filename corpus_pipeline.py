"""From raw documents to token ids for training.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on;
:func:`run` writes every result as Parquet and reads it again for the next
stage, so a stage that fails can be repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.decontamination import with_passages
from ordersmith.llm.documents import read_text_table
from ordersmith.llm.language_id import fit_language_models, identify_languages
from ordersmith.llm.near_duplicates import place_rows, text_key
from ordersmith.llm.pieces import encode_pieces
from ordersmith.llm.secret_scan import find_secrets, label_samples, redacted, train_ratios
from ordersmith.sources.snapshot import materialized


def beside(docs: DataFrame, *names: str) -> DataFrame:
    """The whole rows as one column, next to those a stage works on.

    Columns that a stage adds can't take the place of a corpus's own.
    """
    return docs.select(F.struct("*").alias("row"), *names)


def whole_rows(found: DataFrame, docs: DataFrame, **changed: str) -> DataFrame:
    """The columns of ``docs`` again, some of them from an expression."""
    return found.select(*[
        (F.expr(changed[c]) if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language; fill in missing language labels.

    Null and empty texts, and those without a letter, are in no language.
    Repeated rows all stay or all go.  Without any labelled text every text
    with a letter stays.
    """
    judged = identify_languages(beside(docs, "text"), fit_language_models(docs)).filter(
        "not rejected")
    return whole_rows(judged, docs, lang="coalesce(row.lang, lang_pred)")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows.

    Null and empty texts resemble nothing and stay.  So does every row without
    a ``doc_id``, as it could not be told from others.  Of rows that repeat
    both ``doc_id`` and text, one stays.
    """
    found = materialized(place_rows(docs))
    kept = found.filter("kept and doc_id is not null").groupBy("doc_id", "text_key").agg(
        F.count("*").alias("rows"))
    known = docs.filter("doc_id is not null")
    chosen = whole_rows(beside(known, "doc_id", text_key().alias("text_key")).join(
        kept, ["doc_id", "text_key"], "left_semi"), docs)
    if not kept.filter("rows > 1").isEmpty():
        chosen = chosen.dropDuplicates(["doc_id", "text"])
    return chosen.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    marked = with_passages(beside(docs, "text"), read_text_table(spark, sf_dir, "benchmark"))
    return whole_rows(marked.filter(F.size("passages") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped.

    ``n_chars`` is counted again; it is null for a null text.
    """
    ratios = train_ratios(label_samples(docs))
    cleaned = find_secrets(beside(docs, "text"), ratios).withColumn(
        "text", redacted("text", "spans"))
    return whole_rows(cleaned, docs, text="text", n_chars="cast(length(text) as bigint)")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to.

    A null text is encoded like an empty one: as the marks of begin and end.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of ``sf_dir``."""
    docs = read_text_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
