"""Running sums and last values against a plain loop, with one key over many partitions."""

import random

from pyspark.sql import functions as F

from ledgerloom.operators.running import running


def test_running_matches_a_loop(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaaaaab") if i % 9 else f"k{i}", i, rng.choice([None, *range(-5, 6)]), rng.choice([None, None, f"v{i}"]))
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "k string, at int, amount bigint, note string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = running(df, "k", [F.col("at")], sums=["amount"], lasts=["note"]).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    want, total, last = set(), {}, {}
    for k, at, amount, note in rows:
        if amount is not None:
            total[k] = total.get(k, 0) + amount
        last[k] = note or last.get(k)
        want.add((k, at, total.get(k), last[k]))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_running_over_no_rows(spark):
    empty = spark.createDataFrame([], "k string, at int, amount bigint")
    assert running(empty, "k", [F.col("at")], sums=["amount"]).count() == 0
