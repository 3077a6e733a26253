"""The stored table behaves like a dict under any sequence of merges."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.sources.store import StoredTable

keys = st.sampled_from(["a", "b", "c", None])
change = st.tuples(keys, st.integers(0, 9), st.booleans())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(change, min_size=0, max_size=4), min_size=1, max_size=6))
def test_stored_table_matches_a_dict(spark, steps):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="ledgerloom-model-"), ["k"])
    table.write(spark.createDataFrame([("a", -1)], "k string, v int"))
    model = {"a": -1}
    for step in steps:
        # one row per key within a batch, as writers produce
        rows = list({k: (k, v, d) for k, v, d in step}.values())
        table.merge(spark.createDataFrame(rows, "k string, v int, _deleted boolean"))
        for k, v, d in rows:
            if d:
                model.pop(k, None)
            else:
                model[k] = v
    assert {r["k"]: r["v"] for r in table.read().collect()} == model
