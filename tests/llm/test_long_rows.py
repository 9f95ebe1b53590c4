"""Very many matches or turns in one row cost their number, not its square."""

import time

from pyspark.sql import functions as F

from ordersmith.llm import chat, secret_scan


def seconds(action):
    start = time.perf_counter()
    action()
    return time.perf_counter() - start


def test_matches_of_a_long_text(spark):
    key = "0123456789abcdef"  # made up
    ratios = [0.0] * (len(secret_scan.ALPHABET) + 1) ** 2

    def scan(n):
        table = spark.createDataFrame([(f"{key} and " * n,)], "text string")
        row = secret_scan.find_secrets(table, ratios).withColumn(
            "clean", secret_scan.redacted("text", "spans")).first()
        assert [s.start for s in row.spans] == [21 * i for i in range(n)]
        assert row.clean == "[secret] and " * n

    scan(300)
    assert seconds(lambda: scan(20_000)) < 8 * seconds(lambda: scan(5_000)) + 1


def test_turns_of_a_long_conversation(spark):
    def collapse(n):
        turns = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                      F.lit("user").alias("role"), F.lit("hi").alias("text"))
        hashes = chat.prefix_hashes(turns).first().prefixes
        assert len(set(hashes)) == n

    collapse(300)
    assert seconds(lambda: collapse(20_000)) < 8 * seconds(lambda: collapse(5_000)) + 1
