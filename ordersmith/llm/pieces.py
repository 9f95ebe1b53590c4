"""SentencePiece BPE encoding by a table of last tokens, and decoding.

Merging pairs step by step is replaced by one pass over the text.  For every
prefix of a text exactly one token can end its encoding.  An automaton lists
the vocabulary pieces that end at a position; the right one is the piece that
follows the last token of the prefix before it as a *compatible pair*: merging
their joined text gives back exactly these two.  The pass stores that piece
for each prefix, and the ids are read off backwards from the end.

Characters outside the vocabulary take part in no merge.  They are written as
their UTF-8 bytes, and encoding starts afresh after them.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table

SPACE = "▁"
CACHED_CHUNKS = 1_000_000
CACHED_CHUNK_CHARS = 40
CACHED_PAIRS = 2_000_000
CHUNK = re.compile(r"\n| *[^ \n]+| +")


class PieceCoder:
    """Encoder and decoder for a BPE model file with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.score: dict[str, float] = {}
        self.id_of: dict[str, int] = {}
        self.byte_id = [0] * 256
        self.shown = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_id[value], self.shown[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.id_of[piece], self.score[piece] = i, model.get_score(i)
                self.shown[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("pieces that cross a word start are not supported")
        self.text_of = {i: piece for piece, i in self.id_of.items()}
        self.ending = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if self.merged(piece) == [piece]:
                self.ending.add_word(piece, (i, len(piece)))
        self.ending.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.chunks: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge a short text pair by pair: highest score first, leftmost on ties."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            found = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -np.inf:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back exactly these two."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        a, b = self.text_of[left], self.text_of[right]
        found = self.pairs[left << 32 | right] = self.merged(a + b) == [a, b]
        return found

    def _encode_chunk(self, chunk: str) -> bytes:
        text, pairs = chunk.replace(" ", SPACE), self.pairs
        last = [-1] * (len(text) + 1)
        sizes = last.copy()
        for stop, (piece, size) in self.ending.iter(text):
            stop += 1
            if last[stop] < 0:
                before = last[stop - size]
                if before >= 0:
                    fits = pairs.get(before << 32 | piece)
                    if fits is None:
                        fits = self.compatible(before, piece)
                    if not fits:
                        continue
                last[stop], sizes[stop] = piece, size
        ids, at = [], len(text)
        while at:
            if last[at] < 0:
                ids += [self.byte_id[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(last[at])
                at -= sizes[at]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers.

        No piece crosses the start of a word or a line break, so words are
        encoded apart and remembered.
        """
        known, out = self.chunks, []
        for chunk in CHUNK.findall(" " + text.replace(SPACE, " ")) if text else []:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) <= CACHED_CHUNK_CHARS:
                    if len(known) >= CACHED_CHUNKS:
                        known.clear()
                    known[chunk] = ids
            out.append(ids)
        return struct.pack("<I", self.begin) + b"".join(out) + struct.pack("<I", self.end)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        shown = self.shown
        raw = b"".join([shown[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
        return raw.removeprefix(b" ").decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit, begin and end included), decoded text.

    One row per input row.  A null or empty text gives begin and end only;
    repeated rows and rows without a ``doc_id`` are encoded like any other.
    Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(model_path)
        for pdf in batches:
            for i in range(0, len(pdf), 500):
                rows = pdf.iloc[i:i + 500]
                ids = [coder.encode(t) for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids,
                                    "decoded": [coder.decode(x) for x in ids]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, ids binary, decoded string")


def run_piece_codes(spark: SparkSession, sf_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and digest both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(encode_pieces(read_text_table(spark, sf_dir), path))


def piece_digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
