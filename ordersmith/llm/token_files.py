"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Every document is tokenized once.  Ids are replaced by their frequency rank
over the whole corpus, so that common tokens get small numbers, and each rank
is stored in one to four bytes.  The lengths sit apart from the data: one
control byte holds two bits for each of four ids.  A reader turns control
bytes into lengths with one table lookup and gathers all ids of a document
with numpy, without a loop over ids.

A file set is a folder with two Parquet tables.  ``ids`` has one row per
document in ascending ``doc_id`` order (part, position in the part, control
and data bytes); ``ranks`` maps ranks back to token ids.  Parquet is only the
container: it gives atomic task commits on any storage Spark can write.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ordersmith.llm.documents import read_text_table, text_slices
from ordersmith.sources.snapshot import materialized, new_work_folder

END_ID = 2
CACHED_CHUNKS = 600_000
CACHED_CHUNK_CHARS = 40
MARKED_CHUNKS = 64
SLICE_CHARS = 8_000_000
COUNTED_BYTES = 4_000_000
LOWER = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(f"[{LOWER}]+")

# The four two-bit length codes of each control byte: how many bytes follow an integer's first.
CODES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8)


class ChunkTokenizer:
    """A ``tokenizers`` vocabulary applied to space-separated chunks, with a cache.

    For vocabularies that lower-case text, normalise white space away and
    never build a token across it or across a letter and a punctuation mark,
    the ids of a text are the ids of its chunks in order, so a chunk seen
    before needs no work.

    New chunks are tokenized many at a time, with a special token between
    them that shows where each one's ids end.  Plain lower-case words need
    neither that token nor normalization if the vocabulary marks word ends.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {"": b""}
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next(
            (i, t.content) for i, t in added.items()
            if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word))
        marks = set(string.punctuation) - {"'", *"".join(t.content for t in added.values())}
        self.word_end = rf"([A-Za-zÀ-ÖØ-öø-ÿ])([{re.escape(''.join(sorted(marks)))}]+) "
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        normalizer = self.tokenizer.normalizer
        self.words = None
        if suffix and (normalizer is None or normalizer.normalize_str(LOWER) == LOWER):
            self.words = Tokenizer.from_file(path)
            self.words.normalizer = None
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _tokenize_words(self, words: list[str]) -> bool:
        """Cache the ids of plain words; False if their ends don't show in the ids."""
        groups = [" ".join(words[i:i + MARKED_CHUNKS]) for i in range(0, len(words), MARKED_CHUNKS)]
        ids = [np.array(e.ids, dtype="<u4")
               for e in self.words.encode_batch_fast(groups, add_special_tokens=False)]
        flat = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(words):
            return False
        data = flat.tobytes()
        start = 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.cache[word] = data[start:end]
            start = end
        return True

    def _tokenize(self, chunks: list[str]) -> None:
        if self.words is not None:
            words = [c for c in chunks if PLAIN_WORD.fullmatch(c)]
            if self._tokenize_words(words):
                chunks = [c for c in chunks if c not in self.cache]
        plain = [c for c in chunks if self.mark not in c]
        groups = [self.mark.join(plain[i:i + MARKED_CHUNKS])
                  for i in range(0, len(plain), MARKED_CHUNKS)]
        ids = [np.array([*e.ids, self.mark_id], dtype="<u4")
               for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        flat = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
        data = flat.tobytes()
        start = 0
        for c, end in zip(plain, (np.flatnonzero(flat == self.mark_id) * 4).tolist(), strict=True):
            self.cache[c] = data[start:end]
            start = end + 4
        for c in chunks:
            if self.mark in c:
                found = self.tokenizer.encode(c, add_special_tokens=False).ids
                self.cache[c] = np.array(found, dtype="<u4").tobytes()

    def _chunk_ids(self, chunks: list[str]) -> pa.Array:
        # Words that differ only in the case of Latin letters share their ids.
        keys = [c if c.islower() or not c.isalpha() or max(c) > "ÿ" else c.lower() for c in chunks]
        new = {c for c in keys if c not in self.cache}
        if len(self.cache) + len(new) > CACHED_CHUNKS:
            self.cache = {"": b""} | {c: self.cache[c] for c in keys if c in self.cache}
        self._tokenize(list(new))
        ids = pa.array([self.cache[c] for c in keys], pa.large_binary())
        for c in new:
            if len(c) > CACHED_CHUNK_CHARS:
                del self.cache[c]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        # Punctuation that ends a word is a chunk of its own.
        words = pc.split_pattern(
            pc.replace_substring_regex(spaced, self.word_end, r"\1 \2 "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._chunk_ids(coded.dictionary.to_pylist()).take(coded.indices)
        _, offsets, data = ids.buffers()
        starts = np.frombuffer(offsets, dtype=np.int64)[words.offsets.to_numpy()] // 4
        flat = np.frombuffer(data, dtype="<u4") if data else np.zeros(0, "<u4")
        return [flat[a:b] for a, b in zip(starts, starts[1:])]


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkTokenizer(path)


def stored_bytes(codes: np.ndarray, width: int) -> np.ndarray:
    """Which bytes of integers of ``width`` bytes are stored, by their length codes."""
    stored = np.ones(len(codes) * width, dtype=bool)
    for k in range(1, width):
        stored[k::width] = codes >= k
    return stored


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned integers below 2**32."""
    width = 2 if not len(values) or values.max() <= 0xFFFF else 4
    values = values.astype(f"<u{width}")
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    for k in range(1, width):
        codes[:len(values)] += values >= 1 << 8 * k
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    stored = stored_bytes(codes[:len(values)], width)
    return control.tobytes(), values.view(np.uint8)[stored].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`pack` stored."""
    codes = CODES[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    width = 2 if not n or codes.max() <= 1 else 4
    raw = np.zeros(n * width, dtype=np.uint8)
    raw[stored_bytes(codes, width)] = np.frombuffer(data, dtype=np.uint8)
    return raw.view(f"<u{width}").astype(np.uint32)


def id_type(tokenizer_path: str, end_id: int) -> str:
    """The narrowest unsigned type, as numpy names it, that holds every id."""
    size = chunk_tokenizer(tokenizer_path).tokenizer.get_vocab_size()
    return "<u2" if max(size - 1, end_id) < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and its token ids as little-endian integers of type ``kind``, ``end_id`` last."""
    end = np.array([end_id], dtype=kind).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chunk_tokenizer(tokenizer_path)
        for pdf in batches:
            texts = pdf["text"].tolist()
            for part in text_slices(texts, SLICE_CHARS):
                ids = [x.astype(kind).tobytes() + end for x in tokenizer.encode(texts[part])]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[part], "ids": ids})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, ids binary")


def token_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each token id occurs; at most one row per id leaves a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for pdf in batches:
            rows = pdf["ids"].tolist()
            for part in text_slices(rows, COUNTED_BYTES):
                c = np.bincount(np.frombuffer(b"".join(rows[part]), dtype=kind))
                if len(c) > len(total):
                    total = np.concatenate([total, np.zeros(len(c) - len(total), np.int64)])
                total[:len(c)] += c
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    return tokens.select("ids").mapInPandas(run, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_path: str,
                      end_id: int = END_ID) -> str:
    """Tokenize ``docs`` (doc_id, text) and write a token file set to ``out_dir``.

    A null text counts as empty and leaves only the end id.  Rows that repeat
    a ``doc_id`` are all kept, next to each other; rows without one come
    first.  Other columns are ignored.  An empty table gives an empty set.
    """
    spark = docs.sparkSession
    kind = id_type(tokenizer_path, end_id)
    tokens = materialized(tokenize(docs, tokenizer_path, end_id, kind))
    # At most one row per vocabulary entry reaches the driver.
    ids = token_counts(tokens, kind).orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy(np.int64)
    spark.createDataFrame(
        pd.DataFrame({"rank": np.arange(len(ids)), "id": ids}), "rank long, id long",
    ).coalesce(1).write.parquet(f"{out_dir}/ranks")
    rank = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.uint32)
    rank[ids] = np.arange(len(ids))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = 0
        for pdf in batches:
            rows = []
            for part, doc_id, raw in zip(pdf["part"], pdf["doc_id"], pdf["ids"]):
                values = rank[np.frombuffer(raw, dtype=kind)]
                rows.append((part, doc_id, first, len(values), *pack(values)))
                first += len(values)
            out = pd.DataFrame(rows, columns=["part", "doc_id", "first", "n_tokens",
                                              "control", "data"])
            yield out.astype({"doc_id": "Int64"})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .mapInPandas(run, "part int, doc_id long, first long, n_tokens long, "
                       "control binary, data binary")
     .write.parquet(f"{out_dir}/ids"))
    return out_dir


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and the ids of a file set."""
    # The ranks are bounded by the vocabulary.
    ids = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy("<u4")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["ids"] = [ids[unpack(c, d, n)].tobytes()
                          for c, d, n in zip(pdf["control"], pdf["data"], pdf["n_tokens"])]
            yield pdf[["doc_id", "start", "n_tokens", "ids"]].astype({"doc_id": "Int64"})

    rows = spark.read.parquet(f"{folder}/ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    # One row per part, and there are as many parts as shuffle partitions.
    return (rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("first"))
            .select("doc_id", "start", "n_tokens", "control", "data")
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary"))


def run_token_files(spark: SparkSession, sf_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and digest each one's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = write_token_files(read_text_table(spark, sf_dir),
                               new_work_folder(spark, "token-files"), path)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
