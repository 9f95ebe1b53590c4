"""Chunks of text are tokenized once, with the ids that the whole text has."""

import os
import random

import pytest

from ordersmith.llm import token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


@pytest.fixture
def tokenizer():
    return token_files.ChunkTokenizer(f"{FOLDER}/word_bpe_49k.json")


def test_a_full_cache_keeps_the_words_in_use(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_CHUNKS", 6)
    asked = []
    tokenize = tokenizer._tokenize
    monkeypatch.setattr(tokenizer, "_tokenize", lambda chunks: (asked.extend(chunks), tokenize(chunks)))
    tokenizer.encode(["one two three four"])
    asked.clear()
    tokenizer.encode(["two three Éclair éclair, seven!!! eight"])
    assert sorted(asked) == ["!!!", ",", "eight", "seven", "éclair"]


def test_ids_are_those_of_the_whole_text(tokenizer):
    # Made up for the test: joints of case, punctuation, combining marks and special tokens.
    bits = ["Don't", "'S", "it's", "a.,", "Word!!", " ", " ", "\n", "\t", "İ", "ΑΣ", "J̌", "K", "Å",
            "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "µ", "ª", "Ÿ", "ẞ", "É", "é", "1a", "½", "漢字",
            "́", "&&&", "_a_", "\\", "]", "\x85", "\xa0", "\0", "'ll", "×"]
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 12))) for _ in range(3000)]
    whole = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in tokenizer.encode(texts)] == whole
