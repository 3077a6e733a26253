"""Jobs over the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    decontamination, exact_duplicates, fingerprints, language_id, manifest, mixing, near_duplicates, quality, repeated_passages,
    sharding, url_filter, whitening,
)

GOOD_QUALITY = 0.3
SHARDS = 24
URL_RULES = [
    ("net/", url_filter.BLOCK), ("example.net/en/", url_filter.ALLOW), ("example.com/de/", url_filter.BLOCK),
    ("org/fr/", url_filter.ALLOW),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.learn_languages(docs.where(~held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out())
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.learn_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def exact_duplicate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal size, equal texts together."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.assign_shards(docs, SHARDS).select("doc_id", "size", "text_crc32", "shard")
    return sharding.number_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources, weighing 1, 2, 3 in turn, takes each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document quotes, with the document's id and the words it spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    quoted = decontamination.find_quotes(docs, _table(spark, data_dir, "benchmark"))
    return quoted.select("doc_id", F.explode("quotes").alias("q")).select("doc_id", "q.*")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by rule or by the model learned from the rules."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of documents with similar ones."""
    return fingerprints.similar_fingerprints(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the four leading components, scaled to unit variance, a row each."""
    found, model, error = whitening.whiten(_table(spark, data_dir, "embeddings"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]) if model else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else None).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, also tried on a third of them with their texts' capitals lost."""
    docs = _table(spark, data_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lost = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = ("doc_id", "source", "lang", "n_chars")
    leaf, found = (manifest.row_digest(*fields, text) for text in ("text", F.when(lost, small).otherwise(F.col("text"))))
    proved = manifest.build_manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")), "leaf", "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    folded = manifest.fold(F.col("found"), F.col("proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
