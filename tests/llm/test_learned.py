"""Classifiers by held-out accuracy; templates, URLs and transcripts by cases."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, language_id, quality, transcripts, url_filter
from tests.llm.texts import documents, odd_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "keit", "ver"], "cc": ["ét", "eau", "oux", "que"]}


def prose(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(3, 40)))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, prose(lang, k), lang) for k in range(600) for lang in [list(SYLLABLES)[k % 3]]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_of_unseen_documents(spark, labelled):
    model = language_id.learn_languages(labelled.where("doc_id < 300"))
    found = language_id.identify_languages(labelled.where("doc_id >= 300"), model)
    assert found.where("language.lang = lang and language.accepted").count() >= 290
    odd = {r["doc_id"]: r["language"] for r in language_id.identify_languages(documents(spark, odd_texts()), model).collect()}
    assert all(odd[k]["lang"] == "und" and odd[k]["score"] == 0 and not odd[k]["accepted"] for k in (1, 2, 3))
    assert odd[10]["lang"] in SYLLABLES
    untaught = language_id.learn_languages(labelled.where("false"))
    assert {r["language"]["lang"] for r in language_id.identify_languages(labelled, untaught).collect()} == {"und"}


def test_quality_of_unseen_documents(spark, labelled):
    bad = F.when(F.col("doc_id") % 4 == 0, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text"))
    docs = labelled.withColumn("text", bad)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id < 400"))
    rows = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in rows) >= 190
    odd = quality.score_quality(documents(spark, odd_texts()), model).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in odd)
    nothing = quality.learn_quality(docs, labels.where("false"))
    assert {r["quality_score"] for r in quality.score_quality(docs, nothing).collect()} == {0.0}


def test_repeated_words_count_as_bad_quality(spark, labelled):
    # Every eighth text, made bad for the test, says each word several times; no such word was seen before.
    repeated = F.array_join(F.transform(F.split("text", " "), lambda word: F.repeat(F.concat(word, F.lit(" ")), 9)), "")
    docs = labelled.withColumn("text", F.when(F.col("doc_id") % 8 == 0, repeated).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 8 != 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id < 400"))
    rows = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert all(r["quality_score"] >= 0.3 for r in rows if r["doc_id"] % 8)
    assert sum(r["quality_score"] < 0.3 for r in rows if r["doc_id"] % 8 == 0) >= 23  # of 25


def test_changed_questions_are_caught_when_consistent(spark):
    # Made-up benchmark question and variants of it.
    asked = "Today Anna has {} apples and gives Bob {} of the {} apples she bought for 3 dollars today."
    benchmark = spark.createDataFrame([(7, asked.format(12, 5, 12)), (8, None), (9, " ")], "item_id bigint, text string")
    docs = documents(spark, [
        (1, "Some words before. " + asked.format(12, 5, 12) + " And after."),
        (2, asked.format(40, 7, 40).replace("Anna", "Lisa").replace("dollars", "euros")),
        (3, asked.format(40, 7, 11)), (4, None), (5, ""), (6, "The apples she bought today were green and sweet, Bob said."),
        (7, "Today Anna has apples."),
    ])
    found = decontamination.find_quotes(docs, benchmark).select("doc_id", F.explode("quotes").alias("q"))
    got = {r["doc_id"]: (r["q"]["item_id"], r["q"]["changed_slots"] > 0) for r in found.collect()}
    assert got == {1: (7, False), 2: (7, True)}
    none = decontamination.find_quotes(docs, benchmark.where("false"))
    assert none.where("size(quotes) > 0").count() == 0


def test_questions_are_caught_in_capitals_and_small_letters(spark):
    # Made-up benchmark question.
    asked = "On the way to École Été, Anna met Bob, Carla, Émile and Straße of the Lyon Chess Club near the old river port."
    benchmark = spark.createDataFrame([(7, asked)], "item_id bigint, text string")
    docs = documents(spark, [(1, asked), (2, "SO: " + asked.upper()), (3, asked.lower()), (4, "THE OLD RIVER PORT")])
    found = decontamination.find_quotes(docs, benchmark).where("size(quotes) > 0")
    assert {r["doc_id"]: r["quotes"][0]["share"] for r in found.collect()} == {1: 1.0, 2: 1.0, 3: 1.0}


def test_questions_are_caught_after_similar_ones(spark):
    # Made-up benchmark question and variants of it.
    asked = "Today Anna has {} apples and gives Bob {} of the {} apples she bought for 3 dollars today."
    benchmark = spark.createDataFrame([(7, asked.format(12, 5, 12))], "item_id bigint, text string")
    similar = "Today Anna has 40 apples and gives Bob 7 of the red ones. "
    wrong = " ".join(asked.format(k, 5, k + 1) for k in range(40, 60)) + " "
    docs = documents(spark, [
        (1, similar + asked.format(12, 5, 12)), (2, similar + asked.format(30, 9, 30)),
        (3, f"{wrong}{asked.format(30, 9, 30)} {wrong}"), (5, similar), (6, wrong),
        (4, f"{wrong}{asked.format(30, 9, 30).replace('gives', 'then gives')} {wrong}"),
    ])
    found = decontamination.find_quotes(docs, benchmark).select("doc_id", F.explode("quotes").alias("q"))
    got = {r["doc_id"]: (r["q"]["first_word"], r["q"]["changed_slots"]) for r in found.collect()}
    assert got == {1: (13, 0), 2: (13, 3), 3: (380, 3), 4: (387, 2)}


def test_questions_of_names_and_numbers_alone_are_caught(spark):
    # Made-up benchmark items.
    items = ["Sort: 12 7 33 5 41 8 90 2 64 17 3 28", "Of Anna Berg Carl Dorn Emil Falk Gerd Hahn Ida Jung Karl Lenz"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, [(k, f"Some words. {text} And more.") for k, text in enumerate([*items, "Sort: 1 2 3 4 5 6 7 8 9 10 11 12"])])
    found = decontamination.find_quotes(docs, benchmark).select("doc_id", F.explode("quotes.item_id").alias("item"))
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 1)]


def test_urls(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    cases = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badnet/": ("badnet", "/", None, None),
        "http://x.net": ("x.net", "", None, None),
        "http://x.net?q=a/b": ("x.net", "", None, None),
        "x.net/": ("", "", None, None),
        "http://o.org/fr/#a": ("o.org", "/fr/", "org/fr/", "allow"),
    }
    rows = [(k, url, "extra") for k, url in enumerate([*cases, None])]
    rows += [(100 + k, f"http://h{k}.{'net' if k % 2 else 'org'}/{'de' if k % 2 else 'fr'}/{k}", "extra") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    for k, want in enumerate([*cases.values(), ("", "", None, None)]):
        assert tuple(got[k][c] for c in ("host", "path", "rule")) == want[:3]
        assert got[k]["verdict"] == want[3] if want[3] else got[k]["verdict"] in ("block", "allow")
    assert {r["verdict"] for r in url_filter.judge_urls(pages.where("page_id = 5"), rules).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.where("false"), rules).collect() == []


def test_unseen_urls_are_judged_by_more_than_their_suffix(spark):
    # Made-up sites: German sections are blocked everywhere but on org, English ones are allowed.
    def url(k):
        site, section = ["com", "net", "org"][k % 3], ["de", "en"][k // 3 % 2]
        return site, section, f"http://h{k % 41}.{site}/{section}/{k}"

    blocked = {k for k in range(1200) if url(k)[1] == "de" and url(k)[0] != "org"}
    known = [(f"h{n}.{site}/{section}/", "block" if section == "de" and site != "org" else "allow")
             for n in range(0, 41, 3) for site in ("com", "net", "org") for section in ("de", "en")]
    pages = spark.createDataFrame([(k, url(k)[2]) for k in range(1200)], "page_id bigint, url string")
    unseen = [r for r in url_filter.judge_urls(pages, known).collect() if r["rule"] is None]
    right = sum((r["verdict"] == "block") == (r["page_id"] in blocked) for r in unseen)
    # By suffix alone, half of the com and net pages would be wrong.
    assert len(unseen) > 700 and right >= 0.95 * len(unseen)


def test_transcripts_are_parsed_back(spark):
    # Made-up chat turns.
    def chat(k):
        rng = random.Random(k)
        turns = [("system", "System: You help.")] if k % 3 == 0 else []
        for _ in range(rng.randrange(1, 4)):
            turns.append(("user", rng.choice(["User: ", "Q: ", ""]) + f"What is {rng.randrange(99)}?"))
            turns.append(("assistant", rng.choice(["AI: ", "Assistant: "]) + "It is this.\n- a point\n- one more"))
        return turns

    rows = [(k, chat(k)) for k in range(300)] + [(900, [("user", None)]), (901, [("narrator", "Hm")])]
    labelled = spark.createDataFrame(rows, "id bigint, turns array<struct<role: string, text: string>>")
    model = transcripts.fit_transcripts(labelled.where("id < 200 or id >= 900"))
    texts = labelled.where("id >= 200 and id < 300").select(
        "id", "turns", F.array_join(F.transform("turns", lambda t: t["text"]), "\n").alias("transcript"))
    right = 0
    for row in transcripts.format_transcripts(texts.withColumnRenamed("turns", "given"), model).collect():
        right += [t["role"] for t in row["turns"]] == [t["role"] for t in row["given"]]
        assert row["chat"].count("<|end|>") == len(row["turns"])
        # Only speaker markers go; everything else can be put together again.
        assert "\n".join(t["marker"] + t["text"] for t in row["turns"]) == row["transcript"]
        assert transcripts.read_back(row["chat"]) == [(t["role"], t["text"]) for t in row["turns"]]
    assert right >= 95
    # A made-up turn that starts with a word that can also be a marker, and made-up text that looks like the canonical form.
    tricky = [(1, "User: What is 4?\nContext: the moon is far."), (2, "Q: Is <|end|> or <\\|end|> or \\ a word?\nAI: \n It is \\<|")]
    found = transcripts.format_transcripts(spark.createDataFrame(tricky, "id bigint, transcript string"), model).collect()
    for row in found:
        assert "\n".join(t["marker"] + t["text"] for t in row["turns"]) == row["transcript"]
        assert transcripts.read_back(row["chat"]) == [(t["role"], t["text"]) for t in row["turns"]]
    odd = spark.createDataFrame([(1, None), (2, " \n")], "id bigint, transcript string")
    assert [(r["turns"], r["chat"]) for r in transcripts.format_transcripts(odd, model).collect()] == [([], "")] * 2
