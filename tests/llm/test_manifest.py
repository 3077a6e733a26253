"""The manifest's trees, logs and proofs against a plain Merkle tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    """All levels of a tree in which every node hashes up to eight of the level below."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    out = ""
    for nodes in levels[:-1]:
        start = at - at % 8
        out += "".join(nodes[start:at] + nodes[at + 1 : start + 8])
        at //= 8
    return out


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 64, 65, 130, 512])
def test_closed_form_positions_address_the_log(count):
    leaves = [digest(str(k)) for k in range(count)]
    tree = levels_of(leaves)
    height = manifest.height(count)
    log = manifest.append_log(leaves, height)
    assert height == len(tree) - 1 and len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        assert [log[manifest.position(level, at, count, height)] for at in range(len(nodes))] == nodes


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_manifest(rows):
    """Per row: leaf, subroot, root and the digest of its siblings; rows are (doc_id, text, source, lang, n_chars)."""
    leaf = {row: digest(*map(field, (row[0], row[2], row[3], row[4], row[1]))) for row in rows}
    langs = sorted({row[3] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {lang: sorted((r for r in rows if r[3] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r])) for lang in langs}
    trees = {lang: levels_of([leaf[r] for r in members[lang]]) for lang in langs}
    top = levels_of([trees[lang][-1][0] for lang in langs])
    return [
        (row[0], leaf[row], trees[lang][-1][0], top[-1][0], digest(siblings(trees[lang], at) + siblings(top, k)))
        for k, lang in enumerate(langs) for at, row in enumerate(members[lang])
    ]


ROWS = [(k, f"Text É {k}" if k % 7 else None, f"s{k % 3}", ["en", "de", None, "é", ""][k % 5 if k % 2 else 0], k * 10) for k in range(150)]
ROWS += [(500 + k, "small", None, f"l{k}", None) for k in range(9)] + [(900, "Same", "s", "en", 4)] * 2 + [(None, "No id", "s", "de", 5)]
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint"


def test_dataset_manifest_equals_a_plain_tree(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(str, [tuple(r)[:5] for r in got])) == sorted(map(str, plain_manifest(ROWS)))
    text = {r[0]: r[1] for r in ROWS}
    for row in got:
        hurt = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and text[row["doc_id"]] not in (None, "small")
        assert row["verified"] == (not hurt) == (row["folded_root"] == row["root"])


def test_many_layers_of_blocks(spark):
    leaves = spark.createDataFrame(ROWS, SCHEMA).withColumn("leaf", manifest.row_digest("doc_id", "source", "lang", "n_chars", "text"))
    proved = manifest.build_manifest(leaves, "leaf", "lang", "doc_id", block_levels=1)
    siblings = F.sha2(F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""), 256)
    got = proved.select("doc_id", "leaf", "subroot", "root", siblings, manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(str, [tuple(r)[:5] for r in got])) == sorted(map(str, plain_manifest(ROWS)))
    assert all(row[5] == row["root"] for row in got)


def test_odd_tables(spark):
    rows = spark.createDataFrame([], "k bigint, p string, leaf string")
    assert manifest.build_manifest(rows, "leaf", "p", "k").collect() == []
    one = spark.createDataFrame([(1, None, "ab", "old")], "k bigint, p string, leaf string, root string")
    assert manifest.build_manifest(one, "leaf", "p", "k").select("k", "leaf", "subroot", "root", F.size("proof")).collect() == [(1, "ab", "ab", "ab", 0)]
