"""CSV files on disk: split ranges give the records of a reader that sees the whole file."""

import random

from ledgerloom.sources import csv_files, csv_io
from ledgerloom.sources.csv_files import ends_open, open_record_end, read_csv_records
from ledgerloom.sources.landing import number_records

FIELDS = ["", '""', "a", "é b", 'x"y', '"q,q"', '"two\nlines"', '"one""\r\n""\n,\n"', '"', '"\n"', '"x"y', "0"]


def made_up_file(seed, records):
    """Records with line breaks, commas and quotes in many places, made up for the test."""
    rng = random.Random(seed)
    end = rng.choice(["\n", "\r\n"])
    fields = [f for f in FIELDS if f != '"']
    lines = ["k,name,note", *[f"{n},{rng.choice(fields)},{rng.choice(fields)}" for n in range(records)]]
    for _ in range(5):
        lines.insert(rng.randrange(1, len(lines)), rng.choice(["", "k,name,note"]))
    return end.join(lines) + rng.choice(["", end])


def test_a_file_cut_anywhere_gives_the_same_records(spark, tmp_path):
    texts = {f"f{seed}.csv": made_up_file(seed, 60) for seed in range(6)}
    texts["small.csv"] = "note,k\nz,1"
    texts["quoted.csv"] = 'k,name\n1,"' + "line\n" * 200 + '"\n2,b\n'
    for name, text in texts.items():
        (tmp_path / name).write_bytes(b"\xef\xbb\xbf" * (name == "f1.csv") + text.encode())
    want = sorted((name, *record) for name, text in texts.items() for record in number_records(text))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split, part in ((100, 50), (333, 1000)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
        try:
            rows = read_csv_records(spark, str(tmp_path), split_above=50, part_chars=part).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        got = [(r["file_name"].rsplit("/", 1)[1], r["record_no"], r["header"], r["fields"], r["raw"]) for r in rows]
        assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert {r["field_count"] for r in rows} == {2, 3}


def test_a_reader_can_start_inside_a_quoted_field():
    rng = random.Random(2)
    for _ in range(3000):
        text = "\n".join(",".join(rng.choices(FIELDS, k=2)) for _ in range(4))
        # the same text as it looks to a reader that comes from an open field
        whole = '"' + text
        assert ends_open(text) == (text != "" and _open(text))
        end = open_record_end(text)
        assert (end is None) == (_first_end(whole) is None) and (end is None or end + 1 == _first_end(whole))


def _scan(text):
    """Position and state after each character: s field start, b bare, q quoted, e quote seen in a quoted field."""
    state = "s"
    for at, ch in enumerate(text):
        if state == "q":
            state = "e" if ch == '"' else "q"
        elif ch == '"' and state in "se":
            state = "q"
        else:
            state = "s" if ch in ",\n" else "b"
        yield at, ch, state


def _open(text):
    return [state for _, _, state in _scan(text)][-1] == "q"


def _first_end(text):
    ends = [at for at, ch, state in _scan(text) if ch == "\n" and state == "s"]
    return ends[0] if ends else None if _open(text) else len(text)


def test_folders_with_mixed_column_orders_load_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n1,"x,\ny",\n2,"",z\n')
    (tmp_path / "b.csv").write_text("c,extra,a,b\nlast,e,3,\n")
    got = csv_io.read_csv_typed(spark, str(tmp_path), {"a": "bigint", "b": "string", "c": "string"})
    assert sorted(map(tuple, got.collect())) == [(1, "x,\ny", None), (2, "", "z"), (3, None, "last")]


def test_written_parts_are_small_enough_to_be_read_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "PART_ROWS", 40)
    for prefix in (None, "out"):
        path = csv_io.write_csv(spark.range(100).coalesce(1), f"{tmp_path}/{prefix}", prefix=prefix)
        parts = [p.read_text().splitlines() for p in (tmp_path / str(prefix)).glob("*.csv")]
        assert sorted(map(len, parts)) == [21, 41, 41] and {lines[0] for lines in parts} == {"id"}
        assert sorted(r["id"] for r in csv_io.read_csv_typed(spark, path, {"id": "bigint"}).collect()) == list(range(100))


def test_texts_of_large_files_are_moved_only_where_a_record_was_cut(spark):
    parts = spark.createDataFrame([("f", 0, 0, "a\n1", False, True, None)], csv_files._PART)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = csv_files.whole_records(parts)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("SortMergeJoin") == 1  # parts whose last record goes on
    assert plan.count("BroadcastHashJoin") == 3
