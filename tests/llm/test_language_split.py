"""Language models are calibrated whatever the ids look like."""

import math
import random

from pyspark.sql import functions as F

from ordersmith.llm import language_id


def test_a_split_by_checksum_leaves_texts_to_calibrate(spark):
    rnd = random.Random(7)
    sounds = {"aa": ["ta", "ko", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"]}  # made up
    rows = [(1_000_000 + i, " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for part in range(4):
        rest = table.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != part)
        assert math.isfinite(language_id.fit_language_models(rest).limit)
