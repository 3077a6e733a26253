"""Made-up documents for the tests, odd ones included."""

import random

SCHEMA = "doc_id bigint, text string, source string, lang string, size string, slot string"


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, texts, parts=3):
    """Rows (id, text); the extra columns share names with results and must be ignored."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "xx", "extra", "extra") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def odd_texts():
    """Null, empty, blank, one word, very long, repeated and near-equal texts."""
    base = words(1, 120)
    edited = [*base[:60], "changed", *base[61:]]
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, " ".join(words(2, 30_000))),
        (7, " ".join(base)), (8, " ".join(edited)), (9, " ".join(base).upper()), (10, "  été ÉTÉ"),
        (11, " ".join(base[:60] + words(3, 80))), (12, "\n".join(base)), (13, "a b c"), (14, "A b  c"),
        (15, "x" * 300_000), (4, "one"),
    ]
