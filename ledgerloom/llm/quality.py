"""Document quality scores learned from labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.subwords import LONGEST, SubwordClassifier, draw_sample, fit_sample
from ledgerloom.session import ship_package


def learn_quality(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Fit on about ``subwords.PER_LABEL`` documents of each label.

    ``docs (doc_id, text)`` holds the texts, ``labels (doc_id, quality)`` says
    1 for good and 0 for bad; rows without a label are not used.
    """
    rows = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    sample, counts = draw_sample(rows.where("label is not null"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(f"octet_length(text) <= {LONGEST}")
    # The sample holds a stated number of ids, so it can always be broadcast.
    return fit_sample(texts.join(F.broadcast(sample), "id"), counts, words=True)


def quality_score(model: SubwordClassifier, text: str | Column = "text") -> Column:
    """Probability of label 1 for each text; null and empty texts get the share of label 1.

    A model that saw only one label answers with that label; one that saw none answers 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if 1 not in model.labels:
            return pa.array([0.0] * len(texts), pa.float64())
        return pa.array(model.probabilities(texts)[:, model.labels.index(1)])

    return score(text)


def score_quality(docs: DataFrame, model: SubwordClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality_score``, replacing one of that name."""
    ship_package(docs.sparkSession)
    return docs.withColumn("quality_score", quality_score(model, text_col))
