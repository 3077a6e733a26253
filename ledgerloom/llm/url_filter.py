"""Block or allow URLs: by rule where one fits, else by boosted trees learned from the URLs that rules decide.

Half of the decided URLs tell how often a host suffix or a site section is
blocked; the trees learn from the other half what these shares are worth next to
a URL's length, depth, digits, entropy and parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import keep

BLOCK, ALLOW = "block", "allow"
SAMPLE_URLS = 20_000
SLOTS = 1024  # host suffixes, and as many site sections, are hashed into so many
TREES, DEPTH = 15, 4

FEATURES = [
    "url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "entropy", "parameters", "has_fragment",
    "secure", "suffix_blocked", "section_blocked",
]


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null and for text without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), capitals, small),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest of ``rules (pattern, verdict)`` that fits; null where none does.

    A pattern is a host and the start of a path, such as ``example.org/news/``.
    It fits the host itself and all its subdomains.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for pattern, says in sorted(rules, key=lambda rule: len(rule[0])):
        rule_host, slash, rest = pattern.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        name, verdict = F.when(fits, pattern).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    letters = F.split(text, "")

    def share(letter: Column) -> Column:
        return F.size(F.filter(letters, lambda x: x == letter)) / F.size(letters)

    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _slots() -> dict[str, Column]:
    """Where a URL's host suffix, and the first folder of its path, stand in the table of shares."""
    section = F.regexp_extract("path", "^/([^/]+)/", 1)
    return {
        "suffix_blocked": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SLOTS)),
        "section_blocked": F.pmod(F.xxhash64(section), F.lit(SLOTS)) + SLOTS,
    }


def lexical_features(urls: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the model's features to ``urls (url, host, path)``; ``shares (slot, share)`` has a row for each slot at most."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    for name, slot in _slots().items():
        share = F.broadcast(shares.select(F.col("slot").alias("_slot"), F.col("share").alias(name)))
        urls = urls.withColumn("_slot", slot).join(share, "_slot", "left").drop("_slot")
    return (
        urls.withColumns({
            "url_length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "path_depth": F.regexp_count("path", F.lit("[^/]+")).cast("double"),
            "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length), F.lit(0.0)),
            "entropy": _entropy(url),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "has_fragment": url.contains("#").cast("double"),
            "secure": url.startswith("https:").cast("double"),
            **{name: F.coalesce(name, F.lit(0.5)) for name in _slots()},
        })
    )


def count_verdicts(labelled: DataFrame) -> DataFrame:
    """``(slot, fitted, blocked, n)``: how many labelled URLs of each slot and half there are, and how many are blocked."""
    return (
        labelled.select(F.explode(F.array(*_slots().values())).alias("slot"), "fitted", "verdict")
        .groupBy("slot", "fitted").agg(F.count_if(F.col("verdict") == BLOCK).alias("blocked"), F.count("*").alias("n"))
    )


def learn(labelled: DataFrame, shares: DataFrame) -> GBTClassificationModel:
    """Fit on about ``SAMPLE_URLS`` different URLs of ``labelled``, chosen by their hash."""
    total = labelled.agg(F.approx_count_distinct("url")).first()[0]
    chosen = labelled.where(F.pmod(F.xxhash64("url", F.lit(3)), F.lit(max(1, total))) < SAMPLE_URLS)
    # Stored, since every level of every tree reads it again.
    sample = keep(lexical_features(chosen.select("url", "host", "path", "verdict").distinct(), shares), "url-sample")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        sample.withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    )
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows.select("features", "label"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict, blocked_score)`` for every row of ``pages``.

    ``rule`` is null where no rule fits; the verdict is then the model's, and
    ``blocked_score`` its probability of blocking. Where the rules decide too few
    URLs, or all alike, the score is the share of decided URLs that are blocked.
    If they decide none, all are allowed. ``pages`` is read four times.
    """
    host, path = url_parts(url_col)
    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": name, "verdict": verdict})
    labelled = urls.where("rule is not null").withColumn("fitted", F.pmod(F.xxhash64("url", F.lit(5)), F.lit(2)) == 1)
    counted = keep(count_verdicts(labelled), "url-verdicts")
    halves = counted.where(F.col("slot") < SLOTS).groupBy("fitted").agg(F.sum("blocked"), F.sum("n")).collect()
    blocked, total = (sum(row[k] for row in halves) for k in (1, 2))
    if any(row["fitted"] and 0 < row[1] < row[2] for row in halves):
        shares = counted.where("not fitted").select("slot", ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("share"))
        model = learn(labelled.where("fitted"), shares)
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lexical_features(urls, shares))
        judged = model.transform(rows).withColumn("blocked_score", F.element_at(vector_to_array("probability"), 2))
    else:
        judged = urls.withColumn("blocked_score", F.lit(blocked / total if total else 0.0))
    return judged.select(
        F.col("_id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("blocked_score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_score")).alias("blocked_score"),
    )
