"""From a table of documents to training shards.

Every stage takes the documents its predecessor kept and returns documents,
with the same columns; the last one adds the shard. Each stage is written as
Parquet before the next one reads it, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, language_id, mixing, near_duplicates, sharding
from ledgerloom.llm.tables import keep
from ledgerloom.session import ship_package

SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised. Null texts and texts without letters go."""
    ship_package(spark)
    model = language_id.learn_languages(docs)
    return docs.where(language_id.language(model)["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; of rows that repeat an id, one.

    Documents without an id can't be told apart by it, so all of them stay.
    """
    named = docs.where("doc_id is not null")
    groups = near_duplicates.near_duplicates(named.select("doc_id", "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.quotes_of(benchmark)) == 0)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, so some repeat and some are left out.

    Documents without an id are all taken as often as the most frequent of them.
    """
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source"))
    copies = mixed.groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_mixed_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the shard each belongs to; copies of a text share one."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
