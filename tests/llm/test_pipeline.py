"""The corpus pipeline over the sample tables and over odd documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import words


def test_stages_keep_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    total = docs.count()
    columns = docs.columns
    kept = corpus_pipeline.known_language(spark, docs, sf_dir)
    assert kept.columns == columns and kept.count() >= 0.99 * total
    single = corpus_pipeline.one_of_each_group(spark, docs, sf_dir)
    assert single.columns == columns and 0 < single.count() < total
    benchmark = [r["text"].lower() for r in spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")).collect()]
    quoting = {r["doc_id"] for r in docs.select("doc_id", "text").collect() if any(b in r["text"].lower() for b in benchmark)}
    clean = corpus_pipeline.without_benchmarks(spark, docs, sf_dir)
    assert {r["doc_id"] for r in docs.select("doc_id").subtract(clean.select("doc_id")).collect()} == quoting
    final = corpus_pipeline.run(spark, sf_dir)
    assert final.where(F.col("shard").between(0, corpus_pipeline.SHARDS - 1)).count() == final.count() > 0


def test_stages_take_odd_documents(spark, odd_dir):
    texts = [(1, None, None), (1, None, None), (2, "", "s"), (3, "word " * 40_000, "s"), (4, " ".join(words(1, 80)), "s")]
    rows = [(*row, None, "extra") for row in [*texts, texts[-1]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, quotes string")
    for frame in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, frame, odd_dir)
            assert out.columns == docs.columns
            assert out.count() <= 3 * frame.count()
        assert corpus_pipeline.STAGES[-1][1](spark, frame, odd_dir).count() == frame.count()
