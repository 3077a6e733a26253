"""Source targets, systematic sampling and minimax shards."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.ranks import rank_within
from ledgerloom.llm.sharding import assign_shards, minimax_cuts, number_slots
from tests.llm.texts import documents, odd_texts, words


def shared_out(sizes, weights, most=3):
    """Targets by resharing the excess again and again."""
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_targets_and_is_repeatable(spark):
    texts = [(k, " ".join(words(k, 1 + k % 37))) for k in range(3000)]
    docs = documents(spark, texts, 5).withColumn(
        "source", F.when(F.col("doc_id") % 2 == 0, "a").when(F.col("doc_id") % 50 == 1, "b").when(F.col("doc_id") % 3 == 0, "c")
    )
    rows = mix_sources(docs).collect()
    assert sorted(rows) == sorted(mix_sources(docs.repartition(2)).collect())
    sizes = {}
    for row in rows:
        assert row["size"] == 1 + row["doc_id"] % 37
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    for source in order:
        mine = [row for row in rows if row["source"] == source]
        assert mine[0]["source_size"] == sizes[source]
        assert mine[0]["target"] == pytest.approx(want[source])
        assert sum(row["taken"] for row in mine) == pytest.approx(want[source], rel=0.03)


def test_mix_of_odd_and_no_documents(spark):
    rows = mix_sources(documents(spark, odd_texts())).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(i for i, _ in odd_texts())
    assert mix_sources(documents(spark, [])).collect() == []
    empty = mix_sources(documents(spark, [(1, None), (2, "")])).collect()
    assert [(row["target"], row["taken"]) for row in empty] == [(0.0, 0), (0.0, 0)]


def test_weights_can_be_given(spark):
    docs = documents(spark, [(k, "a b c d") for k in range(1, 400)])
    weights = spark.createDataFrame([("s1", 1.0), ("s2", 1.0)], "source string, weight double")
    taken = {r[0]: r[1] for r in mix_sources(docs, weights).groupBy("source").sum("taken").collect()}
    assert taken["s0"] == taken[None] == 0
    assert taken["s1"] == pytest.approx(taken["s2"], rel=0.05)


def test_small_sources_come_as_near_as_any_offset_allows(spark):
    texts = [(k, " ".join(words(k, 10 + 97 * k % 800))) for k in range(1, 61)]
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 20))
    rows = mix_sources(docs).collect()
    for source in {row["source"] for row in rows}:
        mine = sorted((row["size"] for row in rows if row["source"] == source))
        target, size = next((row["target"], row["source_size"]) for row in rows if row["source"] == source)
        taken = sum(row["taken"] for row in rows if row["source"] == source)
        rate, tried = target / size, []
        for offset in np.arange(0, 1, 1 / 500):
            edges = np.floor(np.arange(len(mine) + 1) * rate + offset)
            tried.append(abs(sum(np.diff(edges) * mine) - target))
        # Between two tried offsets at most a sliver of all offsets can do better.
        assert abs(taken - target) <= np.quantile(tried, 0.04) + 1e-6


def test_sources_without_weight_take_nothing_beside_large_weights(spark):
    docs = documents(spark, [(k, "a b c d") for k in range(1, 400)])
    weights = spark.createDataFrame([("s1", 30_000.0), ("s2", 70_000.0)], "source string, weight double")
    taken = {r[0]: (r[1], r[2]) for r in mix_sources(docs, weights).groupBy("source").agg(F.sum("taken"), F.max("target")).collect()}
    assert taken["s0"][0] == taken[None][0] == 0
    assert all(taken[s][0] == pytest.approx(taken[s][1], abs=4) for s in ("s1", "s2"))


def test_cuts_are_minimax():
    rng = np.random.default_rng(2)
    for _ in range(200):
        sizes, shards = rng.integers(0, 9, rng.integers(1, 9)), int(rng.integers(1, 5))
        starts = minimax_cuts(sizes, shards)
        assert len(starts) == shards and starts[0] == 0 and (np.diff(starts) >= 0).all()
        got = max(part.sum() for part in np.split(sizes, starts[1:]))
        ways = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert got == min(max(part.sum() for part in np.split(sizes, way)) for way in ways)


def test_shards_keep_texts_whole(spark):
    texts = odd_texts() + [(k, "same text") for k in range(100, 300)] + [(k, f"text {k}") for k in range(300, 900)]
    docs = documents(spark, texts)
    rows = number_slots(assign_shards(docs, 4)).collect()
    assert len(rows) == len(texts)
    by_text, slots = {}, {}
    for row in rows:
        raw = (row["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        by_text.setdefault(raw, set()).add(row["shard"])
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(len(shards) == 1 for shards in by_text.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_ranks_leave_columns_of_any_name_alone(spark):
    rows = spark.createDataFrame([(k % 3, k, "x", "y") for k in range(30)], "key int, place int, _at string, _task string")
    got = rank_within(rows, "key", ["place"], "rank").collect()
    assert sorted(map(tuple, got)) == sorted((k % 3, k, "x", "y", k // 3) for k in range(30))
