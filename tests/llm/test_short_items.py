"""Blank and very short benchmark items."""

import pytest

from ordersmith.llm import decontamination


@pytest.mark.parametrize("item, texts", [
    ("\n", []), ("\t \r\n", []), (" ", []), ("no\n", ["Say no.", "no"]), ("学校", ["我在学校里"]),
    ("c++", ["use c++ now"])])
def test_blank_items_match_nothing_and_short_ones_whole_words(spark, item, texts):
    all_texts = ["I know another note", "a b\tc\nd e", "Say no.", "no", "我在学校里", "use c++ now"]
    table = spark.createDataFrame(list(enumerate(all_texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.benchmark_passages(table, bench).collect()
    assert sorted(r.doc_id for r in got) == sorted(map(all_texts.index, texts))
