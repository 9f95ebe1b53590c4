"""Verdicts do not depend on how the input is split, ordered or partitioned."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersmith.plans import line_changes, ordering, payments, signups
from ordersmith.sources.snapshot import read_log, read_tables

from seed import AS_OF


def shuffled(df, parts, seed):
    return df.repartition(parts).orderBy(F.rand(seed)).repartition(parts)


@pytest.mark.parametrize("job,log", [
    (lambda t, r: signups.register_customers(t, r).outcomes, "signup_request"),
    (lambda t, r: ordering.place_orders(t, r, AS_OF).outcomes, "order_request"),
    (lambda t, r: payments.record_payments(t, r, AS_OF).outcomes, "payment_request"),
    (lambda t, r: line_changes.apply_line_changes(t, r).outcomes, "line_change"),
])
def test_verdicts_ignore_partitioning(spark, odd, job, log):
    tables = read_tables(spark, odd)
    requests = read_log(spark, odd, log)
    plain = Counter(map(tuple, job(tables, requests).collect()))
    mixed = Counter(map(tuple, job(tables, shuffled(requests, 7, 3)).collect()))
    assert plain == mixed
    # every request gets exactly one verdict
    assert sum(plain.values()) == requests.count()
