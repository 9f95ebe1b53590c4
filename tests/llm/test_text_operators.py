"""Document operators against brute force, library results and round trips."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from ordersmith.llm import (
    chat, decontamination, fingerprints, language_id, licenses, near_duplicates, pieces,
    secret_scan, sharding, token_files,
)
from ordersmith.llm.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def docs(spark, texts, ids=None):
    """Made-up documents, with a column whose name clashes with an operator's own."""
    rows = [(i, t, None, None if i and i % 5 == 0 else f"s{i and i % 3}", len(t or ""), "old")
            for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentence(rnd, n):
    return " ".join(rnd.choice(["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta",
                                "iota", "kappa", "mu", "nu"]) for _ in range(n))


ODD = [None, "", "  \n", "é 中 \U0001F600", "same text", "same text", "x" * 50_000]


@needs_tokenizers
def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD, "Don't stop, ÉTÉ's 3.14\t<|endoftext|>", "b  a\n\nc ''re"]
    ids = [5, 3, 9, 1, 2, 7, 8, 0, 4]
    folder = token_files.write_token_files(docs(spark, texts, ids), str(tmp_path / "t"), path)
    got = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(got, sorted(zip(ids, texts)), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(want))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


@needs_tokenizers
def test_cached_chunks_give_the_library_ids_of_odd_texts():
    cached = token_files.ChunkTokenizer(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rnd = random.Random(4)
    parts = [*"aBsTH9.,'<|>é中İÉ× \n\t\u0301\u0308\u0331", "<|endoftext|>", "<|EndOfText|>", ". ", ", "]
    texts = ["", *("".join(rnd.choices(parts, k=30)) for _ in range(5000))]
    for text, ids in zip(texts, cached.encode(texts), strict=True):
        assert ids.tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_integers_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1] * 3, dtype=np.uint32)
    for n in range(len(values)):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


@needs_tokenizers
def test_pieces_match_the_library(spark):
    import sentencepiece
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(5)
    parts = [*"abcdeinorst .,AB01\n\t", "  ", "é", "中", "▁", "the", "ing", "\U0001F600"]
    texts = [*ODD, *("".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(400))]
    for row in pieces.encode_pieces(docs(spark, texts), path).collect():
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)


def test_secret_patterns_match_a_direct_scan(spark):
    # Keys and passwords here are made up for the test.
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
             ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    rnd = random.Random(3)
    parts = ["token", "secret", " = ", ":", '"', "AKIA", "ABCD0123456789XY", "deadbeef01234567",
             "é", "\U0001F600", " ", "passWord", "=", "zz.", "Xk9+/a8Qz", "api_key"]
    texts = [*ODD, *("".join(rnd.choices(parts, k=rnd.randint(1, 25))) for _ in range(300))]
    samples = spark.createDataFrame([("Zk3vX9qLw8TtY7uPb2NcR5d", True), (None, True),
                                     ("configurationmanager", False)],
                                    "value string, is_random boolean")
    found = secret_scan.find_secrets(docs(spark, texts), secret_scan.train_ratios(samples))
    for row in found.select("doc_id", secret_scan.written("base").alias("base")).collect():
        want = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}")
                      for i, (kind, pattern, good) in enumerate(kinds)
                      for m in re.finditer(pattern, texts[row.doc_id] or "") if good(m))
        assert row.base == ",".join(w[2] for w in want)


def test_random_strings_are_found_and_redacted(spark):
    rnd = random.Random(8)
    letters = secret_scan.ALPHABET[:62]
    words = ["configurationmanager", "internationalization", "responsibilities", "applications"]
    samples = spark.createDataFrame(
        [("".join(rnd.choices(letters, k=24)), True) for _ in range(200)]
        + [(w, False) for w in words * 50], "value string, is_random boolean")
    key = "".join(rnd.choices(letters, k=30))  # made up for the test
    texts = [f"my {key} here", "configurationmanagerapplications"]
    found = secret_scan.find_secrets(docs(spark, texts), secret_scan.train_ratios(samples))
    rows = found.select("doc_id", secret_scan.redacted("text", "spans").alias("t")).collect()
    assert {r.doc_id: r.t for r in rows} == {0: "my [secret] here", 1: texts[1]}


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0D]+", low) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(4)
    texts = [*ODD, "One two", "one  TWO"]
    for _ in range(12):
        base = sentence(rnd, rnd.randint(6, 120)).split()
        for _ in range(rnd.randint(1, 12)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(["new", "word"])
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicate_components(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_leftover_links_across_blocks():
    texts = ["a b c d e f g h i j", "a b c d e f g h i j k", "q r s t u v"]
    found = near_duplicates._links_to_others(texts, texts, np.array([0, 1, 2]), np.array([0, 1, 2]))
    assert list(found) == [(0, 1), (1, 0)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_benchmark_passages_allow_a_few_edits(spark):
    rnd = random.Random(6)
    item = sentence(rnd, 30)
    changed = item[:50] + "X" + item[51:100] + item[102:]
    texts = [*ODD, f"{sentence(rnd, 50)} {item.upper()} end", f"so\n{changed}", item[:90]]
    bench = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    got = decontamination.benchmark_passages(docs(spark, texts), bench).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.distance) for r in got} == {(n, 1, 0), (n + 1, 1, 3)}


def test_bit_parallel_distance_matches_the_table():
    rnd = random.Random(2)
    for _ in range(200):
        pattern = "".join(rnd.choices("ab c", k=rnd.randint(1, 70)))
        text = "".join(rnd.choices("ab c", k=rnd.randint(0, 80)))
        row, best = list(range(len(pattern) + 1)), None
        for at, c in enumerate(text, 1):
            new = [0]
            for i, p in enumerate(pattern, 1):
                new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (p != c)))
            row = new
            if row[-1] < len(pattern) and (best is None or row[-1] < best[0]):
                best = row[-1], at
        assert decontamination.best_end(pattern, text, len(pattern) - 1) == best


def test_fingerprints_follow_the_next_document(spark):
    rnd = random.Random(9)
    texts = [*ODD, *(sentence(rnd, rnd.randint(5, 400)) for _ in range(40))]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs(spark, texts)).collect()}
    known = {}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = fingerprints.half_swapped(text, after)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text)
        assert known.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1


def test_equal_passages_share_phrases_at_any_offset():
    rnd = random.Random(1)
    passage = sentence(rnd, 300)
    own, moved, other = fingerprints.fingerprints(
        [passage, "xyz " + passage, sentence(rnd, 300)[::-1]])
    assert fingerprints.likeness(own[None], moved[None])[0] > 0.9
    assert fingerprints.likeness(own[None], other[None])[0] < 0.2


def test_shards_match_the_mixture(spark):
    texts = [*ODD, *(f"text {i}" for i in range(500))]
    rows = sharding.interleaved_shards(docs(spark, texts), shards=7, buckets=5).toPandas()
    assert len(rows) == len(texts)
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    mixture = pd.crosstab(rows["shard"], rows["source"].fillna("none"))
    assert (mixture.max() - mixture.min()).max() <= 2


def test_language_models_tell_held_out_texts_apart(spark):
    rnd = random.Random(7)
    sounds = {"aa": ["ta", "ko", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"]}  # made up
    rows = [(i, " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_language_models(table.filter("doc_id < 80"))
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "12 !", "aa"), (1002, "中文字符", "aa")],
                                table.schema)
    got = {r.doc_id: r for r in language_id.identify_languages(
        table.filter("doc_id >= 80").union(odd), models).collect()}
    assert all(r.lang_pred == r.lang and not r.rejected for i, r in got.items() if i < 1000)
    assert got[1000].lang_pred == got[1001].lang_pred == "und"
    assert all(got[i].rejected for i in (1000, 1001, 1002))


def test_predictions_of_a_model_sum_to_one():
    words = pd.DataFrame({"lang": "x", "word": ["banana", "bandana", "an", "nab"], "n": [3, 1, 2, 5]})
    models = language_id.LanguageModels.of_rows(language_id.train_language(words))
    # What is missing to one is the share of characters never seen.
    for context in ("b", "ba", "an"):
        whole = sum(np.exp(-_last(models, context, c)) for c in "band ")
        assert 0.9 < whole <= 1.0 + 1e-9


def _last(models, context, char):
    """Cost of ``char`` after ``context`` at the start of a word: what it adds to the word."""
    if char == " ":
        return _ending(models, context)
    longer, shorter = (models.word_costs([w])[0, 0] for w in (context + char, context))
    return (longer - _ending(models, context + char)) - (shorter - _ending(models, context))


def _ending(models, word):
    """Cost of the space after ``word``, read off a word list with and without it."""
    return models.character_costs([word])[-1, 0]


def test_snapshots_of_a_conversation_collapse(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"),
             (3, 0, "user", "a"), (3, 0, "user", "a"), (3, 1, "assistant", "b"),
             (3, 2, "user", "c<|im_end|>"), (4, 0, "user", "b"), (5, 0, "user", "b"),
             (6, 0, None, None), (None, 0, "user", "q")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.render_conversations(table).collect()}
    assert got == {
        3: (3, "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
               "<|im_start|>user\nc< |im_end|><|im_end|>\n"),
        4: (1, "<|im_start|>user\nb<|im_end|>\n"), 6: (1, "<|im_start|>unknown\n<|im_end|>\n")}
    assert chat.render_conversations(table.limit(0)).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    mit = [licenses.SENTENCES[k] for k in ("mit-grant", "mit-condition")]
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = ["code\n\n" + " ".join(mit).replace(" to ", "\nto "), " ".join(mit[::-1]),
             "\n\n".join(bsd), "\n\n".join(bsd[:3]), "no stop\nReleased under the MIT License.\nx",
             *ODD]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [["MIT"], [], ["BSD-3-Clause"], ["BSD-2-Clause"], ["MIT"]]
    assert all(got[i] == [] for i in range(5, len(texts)))


def test_every_known_sentence_has_an_anchor():
    assert all(re.search(licenses.ANCHORS, s) or "CC BY" in s for s in licenses.SENTENCES.values())


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_components, fingerprints.edited_fingerprints,
    sharding.interleaved_shards, licenses.scan_licenses])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, ["a"]).limit(0)).count() == 0
