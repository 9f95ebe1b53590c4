"""Scoring texts needs memory for a slice of them, not for all at once."""

import random
import tracemalloc

import pandas as pd

from ordersmith.llm.language_id import LanguageModels, TextCosts, train_language


def test_many_new_words_are_scored_in_slices():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=8)) for _ in range(120_000)]  # made up
    models = LanguageModels.of_rows(pd.concat([
        train_language(pd.DataFrame({"lang": lang, "word": words[i:i + 50], "n": 1}))
        for i, lang in enumerate(["x", "y"])]))
    texts = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
    tracemalloc.start()
    try:
        costs = TextCosts(models).of(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert costs.shape == (len(texts), 2)
    assert peak < 80e6
    few = TextCosts(models)
    assert (costs[:3] == [few.of([t])[0] for t in texts[:3]]).all()
