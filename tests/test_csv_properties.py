"""Round trips of the CSV dialect on generated text, checked against Python's csv module."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.functions.csv_text import csv_line
from ledgerloom.sources.landing import split_text

# field text drawn from the characters that matter to the dialect
field = st.text(alphabet=st.sampled_from(list('ab ,"\r\né;')), max_size=8)
records = st.lists(st.lists(field, min_size=1, max_size=4), min_size=1, max_size=6)


def encode(rows, line_end):
    buf = io.StringIO()
    csv.writer(buf, lineterminator=line_end).writerows(rows)
    return buf.getvalue()


@settings(max_examples=300, deadline=None)
@given(records, st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_split_text_reads_what_csv_writes(rows, line_end, trailing):
    text = encode(rows, line_end)
    if not trailing:
        text = text[: -len(line_end)]
    got = [[f or "" for f in fields] for raw, fields in split_text(text) if raw != ""]
    want = [w for w in csv.reader(io.StringIO(text, newline="")) if w != []]
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(field, field, st.one_of(st.none(), field)), min_size=1, max_size=20))
def test_csv_line_matches_the_common_dialect(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r["line"] for r in df.select(csv_line(["a", "b", "c"]).alias("line")).collect()]
    want = []
    for a, b, c in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([a, b, "" if c is None else c])
        want.append(buf.getvalue())
    assert got == want


def test_split_text_falls_back_to_the_exact_scan():
    # made-up texts that Python's csv reader cannot take as they are
    big = "q" * 200_000
    assert list(split_text(f'a,b\n"{big}",1\n2,3')) == [("a,b", ["a", "b"]), (f'"{big}",1', [big, "1"]), ("2,3", ["2", "3"])]
    assert list(split_text('a,b\nc,"open\nend')) == [("a,b", ["a", "b"]), ('c,"open\nend', ["c", "open\nend"])]
    assert list(split_text("x\ry,z\r\n1,2")) == [("x\ry,z", ["x\ry", "z"]), ("1,2", ["1", "2"])]
