"""The as-of lookup against a brute-force search, across many range partitions."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators.asof import asof_lookup


def test_asof_lookup_matches_brute_force(spark):
    # made-up events and facts; one hot key holds most facts
    rng = random.Random(7)
    events = [(k, t, t * 10) for k in ["a", "b", "hot"] for t in sorted(rng.sample(range(1000), 25))]
    facts = [
        (rng.choice(["a", "b", "hot", "hot", "hot", "hot", "z", None]), rng.choice([None, *range(-5, 1005)]), i)
        for i in range(4000)
    ]
    facts += [("hot", 500, 4000 + i) for i in range(50)]  # repeated facts keep their multiplicity
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = asof_lookup(
            spark.createDataFrame(facts, "k string, t int, id int").repartition(9),
            spark.createDataFrame(events, "k string, t int, v int"),
            "k", "t", "t", ["v"],
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(got) == len(facts)
    by_id = {r["id"]: (r["v"], r["matched"]) for r in got}
    for k, t, i in facts:
        earlier = [v for kk, tt, v in events if kk == k and t is not None and tt <= t]
        assert by_id[i] == ((max(earlier), True) if earlier else (None, False)), (k, t, i)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50)), max_size=15, unique=True),
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-2, 52))), max_size=40),
    st.integers(1, 23),
)
def test_asof_lookup_property(spark, events, facts, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = asof_lookup(
            spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(facts)], "k string, t int, id int"),
            spark.createDataFrame([(k, t, t + 1000) for k, t in events], "k string, t int, v int"),
            "k", "t", "t", ["v"],
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    by_id = {r["id"]: r["v"] for r in got}
    assert len(got) == len(facts)
    for i, (k, t) in enumerate(facts):
        earlier = [tt + 1000 for kk, tt in events if kk == k and t is not None and tt <= t]
        assert by_id[i] == (max(earlier) if earlier else None)
