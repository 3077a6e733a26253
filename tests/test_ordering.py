from pyspark.sql import functions as F

from ledgerloom.operators.ordering import number_rows


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(7)
    got = number_rows(df, [F.col("v").asc()]).collect()
    assert sorted((r["row_no"], r["v"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_row_numbers_with_nulls_first_and_ties_broken(spark):
    df = spark.createDataFrame([(None, "b"), ("x", "a"), (None, "a"), ("x", "b")], "k string, j string")
    got = number_rows(df, [F.col("k").asc_nulls_first(), F.col("j").asc()]).orderBy("row_no").collect()
    assert [(r["k"], r["j"]) for r in got] == [(None, "a"), (None, "b"), ("x", "a"), ("x", "b")]
