"""Every stage of the corpus pipeline on odd rows and on none."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, "
          "spans long, row string, text_key string, passages string, rejected string, base int")
OWN = (0.25, 7, "row", "key", "none", "no", 3)
rnd = random.Random(2)
SOUNDS = {"aa": ["ta", "ko", "mi", "ra", "lu"], "bb": ["sch", "ung", "ein", "ver", "keit"]}  # made up


def prose(lang, n=60):
    return " ".join("".join(rnd.choices(SOUNDS[lang], k=3)) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, "a question of the benchmark"), (2, None), (3, "")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), *OWN) for i, t, lang in rows], SCHEMA)


def kept(stage, spark, docs, folder):
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns and dict(got.dtypes) == dict(docs.dtypes)
    rows = got.collect()
    assert all(tuple(r)[5:] == OWN for r in rows)
    return sorted(((r.doc_id, r.text, r.lang) for r in rows), key=str)


def test_languages(spark, folder):
    known = [(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    same = (100, prose("bb"), None)
    odd = [same, same, (101, None, "aa"), (102, "", None), (103, "½ ② ³ 12", "aa"), (None, prose("aa"), "aa")]
    got = kept(pipeline.keep_known_languages, spark, documents(spark, known + odd), folder)
    assert got == sorted([*known, *[(*same[:2], "bb")] * 2, odd[-1]], key=str)
    unlabelled = documents(spark, [(1, "some words", None), (2, "12", None), (3, None, None)])
    assert [r[0] for r in kept(pipeline.keep_known_languages, spark, unlabelled, folder)] == [1]


def test_near_duplicates_without_ids_do_not_depend_on_other_rows(spark, folder):
    text, other = prose("aa"), prose("bb")
    rows = [(None, text, None), (None, text, None), (4, None, None), (5, "", None), (6, text, None),
            (7, text + " more", None)]
    want = sorted(rows[:5], key=str)
    assert kept(pipeline.keep_one_of_each_group, spark, documents(spark, rows), folder) == want
    more = [(9, other, None), (9, other, None)]
    assert kept(pipeline.keep_one_of_each_group, spark, documents(spark, rows + more),
                folder) == sorted(want + more[:1], key=str)


def test_benchmark_copies(spark, folder):
    rows = [(1, "Here is A question  of the benchmark, copied", None), (2, None, None), (3, "", None),
            (3, "", None), (None, "clean", None)]
    assert kept(pipeline.drop_benchmark_copies, spark, documents(spark, rows), folder) == sorted(
        rows[1:], key=str)


def test_secrets(spark, folder):
    rows = [(1, "password = abcdef0123456789xyz end", None), (2, None, None), (3, "", None),
            (None, "plain words", None), (None, "plain words", None)]  # made up
    docs = documents(spark, rows)
    want = [(1, "[secret] end", None), *rows[1:]]
    assert kept(pipeline.redact_secrets, spark, docs, folder) == sorted(want, key=str)
    assert {r.text: r.n_chars for r in pipeline.redact_secrets(spark, docs, folder).collect()} == {
        "[secret] end": 12, None: None, "": 0, "plain words": 11}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_encoding_and_empty_tables(spark, folder):
    docs = documents(spark, [(1, None, None), (2, "", None), (2, "", None), (3, "a b", None)])
    got = pipeline.encode_documents(spark, docs, folder).collect()
    assert sorted((r.doc_id, r.n_tokens > 2) for r in got) == [
        (1, False), (2, False), (2, False), (3, True)]
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).collect() == []


def test_languages_are_judged_once(spark, folder):
    known = documents(spark, [(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 10)])
    plan = pipeline.keep_known_languages(spark, known, folder)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("ArrowEvalPython") == 1
