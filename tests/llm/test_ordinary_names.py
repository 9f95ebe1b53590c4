"""Ordinary long names are no secrets."""

import random

import pytest

from ordersmith.llm import secret_scan

PROSE = """The release notes of the project describe which resources the main program reads at the
start and where a database backup is kept. Some people ask for state of the art technology, others
want an account manager that can retry a connection, count every request and post the title of each
page to the blog. Settings for users are in the source tree, next to the Java examples and tests.""".split()
ORDINARY = ["--------------------", "====================", "--------+--------+--------",
            "2024-01-15-release-notes", "state-of-the-art-technology", "src/main/java/resources",
            "max_connection_retry_count", "MAX_CONNECTION_RETRY_COUNT", "2024/01/15/some-blog-post-title"]


@pytest.mark.parametrize("alphabet", ["0123456789abcdef", secret_scan.ALPHABET[:62]])
def test_names_stay_and_keys_go(spark, alphabet):
    rnd = random.Random(5)

    def key(n):  # all keys are made up for the test
        return "".join(rnd.choices(alphabet, k=n))

    texts = [" ".join(rnd.sample(PROSE, len(PROSE))) + f" token = {key(32)}" for _ in range(200)]
    texts += [f"see {name} there" for name in ORDINARY] + [f"see {key(40)} there"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train_ratios(secret_scan.label_samples(table))
    rows = secret_scan.find_secrets(table.filter("doc_id >= 200"), ratios).select(
        "doc_id", secret_scan.redacted("text", "spans").alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in rows] == [*texts[200:-1], "see [secret] there"]
