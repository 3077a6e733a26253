"""Language identification with calibrated rejection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.subwords import LONGEST, SubwordClassifier, draw_sample, fit_sample
from ledgerloom.llm.words import text_bytes, text_slices
from ledgerloom.session import ship_package

UNDETERMINED = "und"
LEAST_CONFIDENCE = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    parts = [np.zeros(0, bool)]
    for part in text_slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text"):
        raw, offsets = text_bytes(part.column("text"))
        before = np.concatenate(([0], np.cumsum(_LETTER[raw], dtype=np.int32)))
        found = before[offsets[1:]] > before[offsets[:-1]]
        for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
            text = raw[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace")
            found[i] = any(map(str.isalpha, text))
        parts.append(found)
    return np.concatenate(parts)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> (
    SubwordClassifier
):
    """Fit the classifier on about ``subwords.PER_LABEL`` rows of each language in ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.col(text_col).alias("text"))
    sample, counts = draw_sample(rows.where(f"label is not null and octet_length(text) <= {LONGEST}"))
    return fit_sample(sample, counts)


def language(model: SubwordClassifier, text: str | Column = "text") -> Column:
    """A struct ``(lang, score, accepted)`` for each text.

    ``score`` is the calibrated probability of ``lang``; a text is accepted
    when it reaches ``LEAST_CONFIDENCE``, that is, when the answer is likelier
    right than wrong. A null text, one without any letter, and every text of a
    model that saw no labels get ``und``, score 0, and are not accepted.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        letters = has_letter(texts)
        if not model.labels:
            letters[:] = False
        chances = model.probabilities(texts) if letters.any() else np.zeros((len(texts), 1))
        best, score = chances.argmax(axis=1), np.where(letters, chances.max(axis=1), 0.0)
        lang = [model.labels[k] if ok else UNDETERMINED for k, ok in zip(best, letters, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(letters & (score >= LEAST_CONFIDENCE))],
            names=["lang", "score", "accepted"],
        )

    return predict(text)


def identify_languages(docs: DataFrame, model: SubwordClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language`` (see :func:`language`), replacing one of that name."""
    ship_package(docs.sparkSession)
    return docs.withColumn("language", language(model, text_col))
