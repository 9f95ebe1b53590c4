"""Different texts under one doc_id are placed and kept apart."""

import corpus_pipeline
from ordersmith.llm import near_duplicates

BASE = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
ROWS = [(3, BASE), (5, BASE + " more"), (5, OTHER), (5, OTHER), (7, OTHER + " more"),
        (8, BASE + " end"), (9, "alone"), (9, None)]


def test_texts_with_one_id_have_their_own_components(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(table).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (3, 56, 3, True), (5, 56, 5, True), (5, 56, 5, True), (5, 57, 3, False),
        (7, 57, 5, False), (8, 57, 3, False), (9, 0, 9, True), (9, 1, 9, True)]


def test_only_near_duplicates_are_dropped(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert {tuple(r) for r in got} == {(3, BASE), (5, OTHER), (9, "alone"), (9, None)}
    assert len(got) == 4
