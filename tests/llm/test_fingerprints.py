"""Fingerprints and their groups against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import fingerprints
from ledgerloom.llm.components import group_links
from tests.llm.texts import documents, odd_texts, words


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    grams = [b" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_copies():
    rng, texts = random.Random(4), []
    for group in range(30):
        base = words(group, 150)
        for _ in range(8):
            base = list(base)
            base[rng.randrange(150)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(base))
    return list(enumerate(texts, start=100))


def components(points, bits):
    group = {p: p for p in points}
    for a, b in itertools.combinations(points, 2):
        if (a ^ b).bit_count() <= bits and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {k: new if v == old else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("texts", [odd_texts(), near_copies()], ids=["odd", "near"])
def test_groups_equal_brute_force(spark, texts):
    points = [plain_fingerprint(t) for _, t in texts]
    group = components(sorted(set(points)), 2)
    first = {}
    for (i, _), p in zip(texts, points, strict=True):
        first[group[p]] = min(i, first.get(group[p], i))
    want = [(i, f"{p:016x}", first[group[p]]) for (i, _), p in zip(texts, points, strict=True)]
    assert len(first) < len(texts)
    assert sorted(map(tuple, fingerprints.similar_fingerprints(documents(spark, texts)).collect())) == sorted(want)


def test_no_documents_and_rows_without_an_id(spark):
    assert fingerprints.similar_fingerprints(documents(spark, [])).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (7, "A b\nc"), (None, "something else here")], "doc_id bigint, text string")
    got = fingerprints.similar_fingerprints(docs).collect()
    assert sorted(r["component_id"] or 0 for r in got) == [0, 7, 7]


def test_a_text_longer_than_a_block_keeps_shingles_across_the_cut(monkeypatch):
    text = " ".join(words(3, 400)) + "  " + "x" * 90 + " y"
    want = plain_fingerprint(text)
    for block in (1, 7, 50, 1000):
        monkeypatch.setattr(fingerprints, "_BLOCK", block)
        assert fingerprints.fingerprint(text.encode()) == want
        assert fingerprints.fingerprint(b"one  two ") == plain_fingerprint("one two")


def clustered(count, rng):
    """Random points, and dense balls of points a few bits apart."""
    centres = rng.integers(0, 2**64, 5, dtype=np.uint64)
    points = [rng.integers(0, 2**64, count, dtype=np.uint64)]
    for _ in range(3):
        flips = np.uint64(1) << rng.integers(0, 64, (4, count)).astype(np.uint64)
        points.append(rng.choice(centres, count) ^ np.bitwise_xor.reduce(flips, axis=0))
    return np.unique(np.concatenate(points))


def test_no_pair_is_lost_between_parts():
    rng = np.random.default_rng(8)
    points = clustered(700, rng)
    tree = fingerprints.grow_tree(points[::3], 12, 2)
    batch = fingerprints.pa.RecordBatch.from_arrays([fingerprints.pa.array(points.view(np.int64))], names=["point"])
    shards = [b.column("point").to_numpy().view(np.uint64) for b in fingerprints._route([batch], tree, 2)]
    assert len(shards) == 12
    links = []
    for shard in shards:
        group = fingerprints.near_points(shard, 2)
        links += zip(np.searchsorted(points, shard), np.searchsorted(points, shard[group]), strict=True)
    near = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    got, want = (group_links(np.arange(len(points)), *pairs) for pairs in (np.array(links).T, near))
    assert (got == want).all() and len(np.unique(want)) < len(points)
