"""Exact, near and partial duplicates against brute force."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.exact_duplicates import PatriciaTrie, exact_duplicates
from ledgerloom.llm import near_duplicates as module
from ledgerloom.llm.near_duplicates import near_duplicates, parity_sketch, prefix_signatures
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import documents, odd_texts, words


def near_copies():
    """Groups whose members drift apart by edits, plus texts quoting one common passage."""
    rng, texts, common = random.Random(5), [], words(77, 60)
    for group in range(12):
        base = words(100 + group, rng.choice([6, 20, 90, 200]))
        for _ in range(rng.randrange(1, 9)):
            base = list(base)
            for _ in range(rng.randrange(0, 3)):
                base[rng.randrange(len(base))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(base))
    texts += [" ".join(words(500 + k, 40) + common) for k in range(45)]
    return list(enumerate(texts, start=100))


def shingle_set(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("texts", [odd_texts(), near_copies()], ids=["odd", "near"])
def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {i: shingle_set(t) for i, t in texts}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), group[i]) for i, _ in texts)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_linked_sets_share_an_index_entry():
    rng = np.random.default_rng(3)
    for size in (2, 3, 5, 40, 300):
        tokens = rng.integers(0, 2**63, size * 2).astype(np.uint64)
        freq = rng.integers(2, 90, size * 2)
        for _ in range(20):
            lost = rng.integers(0, size // 7 + 1)
            a, b = np.arange(size), np.arange(lost, size + lost)
            if 100 * (size - lost) < 75 * (size + lost):
                continue
            entries = [prefix_signatures(tokens[x], freq[x], size, 75) for x in (a, b)]
            assert len(np.intersect1d(*entries)), (size, lost)


def test_only_sets_that_may_have_a_partner_are_compared(spark):
    texts = [(k, " ".join(words(k, 80))) for k in range(200)]
    near = [(300 + k, " ".join(words(7, 80)[: 80 - 3 * k])) for k in range(1, 4)]
    copies = [(400, texts[9][1]), (401, texts[9][1])]
    docs = documents(spark, texts + near + copies).selectExpr("doc_id as id", "text").repartition(5)
    found = module.possible_partners(docs, lambda column: module.shingle_sets(column, 5), module._set_id, 75, 8)
    ids = {row["id"] for row in found.collect()}
    assert {7, 301, 302, 303} <= ids <= {7, 301, 302, 303, 9}


def from_common_sentences(count):
    """Documents without near copies, each put together from twelve sentences that about 28 documents share."""
    rng = random.Random(count)
    sentences = [" ".join(words(10_000 + k, 14)) for k in range(count * 12 // 28)]
    return [(k, " ".join(rng.sample(sentences, 12))) for k in range(count)]


def test_common_sentences_do_not_join_documents_to_large_blocks(spark, monkeypatch):
    largest, link = [], module._link

    def watched(nodes, blocks, percent):
        largest.append(blocks.groupBy("component").count().agg({"count": "max"}).first()[0] or 0)
        return link(nodes, blocks, percent)

    monkeypatch.setattr(module, "_link", watched)
    for count in (300, 1200):
        docs = documents(spark, from_common_sentences(count) + [(5000 + k, " ".join(words(9, 60)) + f" end{k}") for k in range(3)])
        groups = near_duplicates(docs).groupBy("component_id").count()
        assert groups.where("count > 1").collect() == [(5000, 3)]
    assert max(largest) < 20  # and not nearly all documents


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size in (1, 10, 500, 5000):
        tokens = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
        for shift in (0, 1, size // 9, size):
            a, b = tokens[:size], tokens[shift : shift + size]
            assert np.bitwise_count(parity_sketch(a) ^ parity_sketch(b)).sum() <= 2 * shift


def test_components_follow_long_paths(spark):
    path = [(k, k + 1) for k in range(10, 40)] + [(1, 2), (5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(path, "a bigint, b bigint")).collect()))
    assert got == {**dict.fromkeys(range(10, 41), 10), 1: 1, 2: 1}


def test_trie_tells_prefixes_and_late_differences_apart():
    rng = random.Random(1)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(500)] + [b"x" * 9999, b"x" * 9998 + b"y"]
    trie = PatriciaTrie()
    for n, key in enumerate(keys):
        trie.leaf(key).add(n, 1, True)
    leaves = {leaf.key: (leaf.owner, leaf.copies) for leaf in trie.drain()}
    assert leaves == {k: (max(n for n, x in enumerate(keys) if x == k), keys.count(k)) for k in keys}


@pytest.mark.parametrize("largest", [True, False])
def test_exact_duplicates_equal_brute_force(spark, largest):
    texts = odd_texts() + [(k, "Copy") for k in range(50, 80)]
    folded = {}
    for i, t in texts:
        folded.setdefault((t or "").encode().lower(), []).append(i)
    want = []
    for i, t in texts:
        key = (t or "").encode().lower()
        stays = (max if largest else min)(folded[key])
        want.append((i, stays, len(folded[key]), i == stays, hashlib.sha256(key).hexdigest()))
    got = exact_duplicates(documents(spark, texts), keep_largest=largest).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_repeated_passages_equal_brute_force(spark):
    texts = odd_texts() + [(200, " ".join(words(1, 120)[30:90])), (201, " ".join(words(9, 10) + words(1, 120)[10:60]))]
    first = {}
    for i, t in texts:
        found = (t or "").encode().split()
        for k in range(len(found) - 49):
            key = tuple(found[k : k + 50])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, t in texts:
        found = (t or "").encode().split()
        gone = {j for k in range(len(found) - 49) if first[tuple(found[k : k + 50])] < i for j in range(k, k + 50)}
        left = b" ".join(w for k, w in enumerate(found) if k not in gone)
        want.append((i, len(found), len(gone), hashlib.sha256(left).hexdigest()))
    got = remove_repeated_passages(documents(spark, texts)).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(row[2] for row in want) > 300
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rows_without_an_id_lose_to_rows_with_one(spark):
    passage, other = " ".join(words(1, 60)), " ".join(words(2, 60))
    big = 2**53 + 1
    texts = [(None, passage), (big, passage), (big + 1, passage), (None, other), (None, other), (3, "short")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    left = remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in left) == [(0, 0), (0, 0), (0, 60), (3, 0), (big, 0), (big + 1, 60)]
    near = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near) == [(0, 0), (0, 0), (0, big), (3, 3), (big, big), (big + 1, big)]
    for largest in (True, False):
        got = exact_duplicates(docs, keep_largest=largest).collect()
        stays = big + largest
        assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
            (0, 0, 2, True), (0, 0, 2, True), (0, stays, 3, False), (3, 3, 1, True),
            (big, stays, 3, not largest), (big + 1, stays, 3, largest),
        ]
