"""Language models of many languages, trained apart and told apart."""

import random

from ordersmith.llm import language_id


def test_fifty_languages(spark):
    rnd = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzéüñßøčš"
    sounds = {f"l{n:02}": ["".join(rnd.choices(letters, k=rnd.randint(2, 3))) for _ in range(12)]
              for n in range(50)}  # made up

    def text(lang):
        return " ".join("".join(rnd.choices(sounds[lang], k=rnd.randint(1, 3))) for _ in range(60))

    rows = [(i, text(lang), lang) for i, lang in enumerate([*sounds] * 12)]
    models = language_id.fit_language_models(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.languages == sorted(sounds)
    tests = spark.createDataFrame([(text(lang), lang) for lang in [*sounds] * 4], "text string, truth string")
    got = language_id.identify_languages(tests, models)
    assert got.filter("lang_pred = truth").count() >= 198


def test_only_letters_make_a_language(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("a b a", "x"), ("o u o", "y")] * 20)]
    models = language_id.fit_language_models(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([("½ ② ³",), ("12_",), (None,), ("",), ("a½b",)], "text string")
    got = {r.text: (r.lang_pred, r.score > 0) for r in language_id.identify_languages(
        tests, models).collect()}
    assert got.pop("a½b") == ("x", True)
    assert set(got.values()) == {("und", False)}
