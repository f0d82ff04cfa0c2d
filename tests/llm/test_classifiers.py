import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareflow.llm import language_id, quality_classifier, queries, url_filter
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(spark, data_root, documents):
    found = queries.identify_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    right = found.join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_code_lengths_follow_the_escape_rule():
    """Bits of a text against a direct, recursive computation over counted contexts."""
    training, text = "abracadabra abracadabra", "abraxcad"
    grams = Counter()
    padded = "\n\n\n" + training
    for at in range(3, len(padded)):
        grams[padded[at - 3 : at + 1]] += 1

    def counts(context):
        tally = Counter()
        for gram, times in grams.items():
            if gram[:3].endswith(context):
                tally[gram[3]] += times
        return tally

    def chance(symbol, context, excluded=frozenset()):
        """Chance of a symbol after a context; the shorter context's chances are renormalised without what was seen."""
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        tally = counts(context)
        if not tally:
            return chance(symbol, shorter)
        total, kinds = sum(tally.values()), len(tally)
        if symbol in tally:
            return tally[symbol] / (total + kinds)
        rest = 1 - sum(chance(seen, shorter) for seen in tally)
        return kinds / (total + kinds) * chance(symbol, shorter) / rest

    known = {c for c in padded}
    codes = [(sum(ord(c) << 8 * (3 - k) for k, c in enumerate(gram)), times) for gram, times in sorted(grams.items())]
    model = language_id._frozen(("x",), [tuple(np.array(column, np.int64) for column in zip(*codes))])
    full = "\n\n\n" + text.replace("x", "r")
    expected = sum(-math.log2(chance(full[at], full[at - 3 : at])) for at in range(3, len(full)))
    assert set(full) <= known
    assert model.code_lengths(pa.array([text.replace("x", "r")]))[0, 0] == pytest.approx(expected, rel=1e-5)


def test_slices_do_not_change_code_lengths(monkeypatch):
    texts = pa.array([text or "" for text in ODD_TEXTS])
    grams = np.array([ord("a") * 0x01010101, 0x0A0A0A61, 0x0A0A6162], np.int64)
    model = language_id._frozen(("a", "b"), [(grams, np.array([3, 1, 1])), (grams[:1], np.array([1]))])
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "SLICE_BYTES", 7)
    assert np.allclose(model.code_lengths(texts), whole)


def test_language_of_odd_documents(spark, documents):
    model = language_id.train(documents)
    found = odd_documents(spark).select("doc_id", language_id.identified(F.col("text"), model).alias("f")).collect()
    for doc_id, (language, score) in found:
        letters = any(c.isalpha() for c in ODD_TEXTS[doc_id] or "")
        assert (language in model.languages and 0 < score <= 1) if letters else (language, score) == ("und", 0)
    unlabelled = language_id.train(odd_documents(spark))
    assert unlabelled.classify(pa.array(["text"])).to_pylist() == [{"language": "und", "score": 0.0}]


def test_languages_are_learnt_from_all_texts(spark):
    """A byte that follows a context 5,000 times and no other ever does has a chance of 5,000 in 5,001."""
    texts = spark.range(5_000).selectExpr("id as doc_id", "'a' as text", "'x' as lang")
    bits = language_id.train(texts).code_lengths(pa.array(["a"]))[0, 0]
    assert bits == pytest.approx(math.log2(5_001 / 5_000), rel=0.01)


def test_usual_bits_are_the_median_of_all_measured_texts(spark):
    dice = random.Random(5)
    rows = [(i, "".join(dice.choices("abcdefgh ", k=dice.randrange(20, 90))), "x") for i in range(4_000)]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(texts.where("crc32(cast(doc_id as string)) % 5 <> 0"))
    measured = [text for (_, text, _), out in zip(rows, held_out) if out]
    bits = sorted(model.code_lengths(pa.array(measured))[:, 0] / [len(text) for text in measured])
    assert language_id.usual_bits(texts) == {"x": pytest.approx(bits[(len(bits) - 1) // 2], rel=1e-9)}


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = queries.score_document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    right = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert all(share > 0.85 for _, share in right.collect())


def test_features_are_the_same_in_any_slice(monkeypatch):
    texts = pa.array(ODD_TEXTS)

    def sets():
        return [f[a:b].tolist() for _, bounds, f in quality_classifier.text_features(texts) for a, b in zip(bounds, bounds[1:])]

    whole = sets()
    monkeypatch.setattr(quality_classifier, "SLICE_BYTES", 1)
    assert sets() == whole and len(whole) == len(ODD_TEXTS)


def test_quality_of_odd_documents(spark):
    labels = spark.createDataFrame([(5, 1), (6, 1), (15, 0), (4, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(odd_documents(spark), labels)
    scores = [r[0] for r in odd_documents(spark).select(quality_classifier.quality(F.col("text"), model)).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= score <= 1 for score in scores)
    assert scores[7] > scores[15]
    assert quality_classifier.train(odd_documents(spark), labels.limit(0)).scores(pa.array(["x"])).tolist() == [0.5]


def test_addresses(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "a.org/x"), url_filter.Rule("block", "b.com/")]
    expected = {
        "http://WWW.A.org/y?q": ("www.a.org", "/y", "org/", "allow"),
        "http://a.org/xy#z": ("a.org", "/xy", "a.org/x", "block"),
        "http://ba.org/xy": ("ba.org", "/xy", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "x\ny://b.com/://c.org/": ("b.com", "/://c.org/", "b.com/", "block"),
        "http://cheapcasinobets.net/": ("cheapcasinobets.net", "/", None, "block"),
        "http://plaincats.net/": ("plaincats.net", "/", None, "allow"),
        f"http://{'plain' * 4_000}.net/": (f"{'plain' * 4_000}.net", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "x", "y") for url in expected], "url string, host string, rule string")
    words = spark.createDataFrame([("plain", 50), ("cats", 40), ("cheap", 30), ("the", 900)], "word string, count long")
    chances = {row["word"]: row["chance"] for row in url_filter.word_chances(words).collect()}
    assert url_filter.split_name("cheapcasinobets", chances) == ["cheap", "casino", "bets"]
    judged = url_filter.judge(pages, rules, words).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged} == expected
    assert url_filter.judge(pages.limit(0), rules, words.limit(0)).count() == 0
    found = url_filter.word_frequencies(spark.createDataFrame([(None,), ("<b>Hi</b> hi",)], "html string"))
    assert [tuple(row) for row in found.collect()] == [("hi", 2)]


def test_addresses_against_direct_naive_bayes(spark):
    """Addresses made up for the test: ``winbig`` goes with casinos, ``library`` with harmless loans."""
    dice = random.Random(3)
    names = ["cats", "news", "garden", "music", "library", "books"]
    urls = [f"http://{dice.choice(names)}{dice.choice(names)}.net/{dice.choice(names)}/{i % 7}" for i in range(300)]
    urls += ["http://casinowinbig.net/play"] * 12 + ["http://winbig.net/", "http://winbig.net/winbig"]
    urls += ["http://libraryloan.net/books/music/garden/news", None]
    words = Counter({name: 50 for name in names} | {"winbig": 5})
    frequencies = spark.createDataFrame([*words.items()], "word string, count long")
    judged = url_filter.judge(spark.createDataFrame([(url,) for url in urls], "url string"), [], frequencies).collect()

    topics = set(url_filter.BLOCKED_TOPICS)
    counts = words | Counter({topic: min(words.values()) for topic in topics})
    chances = {word: math.log(count / counts.total()) for word, count in counts.items()}
    tokens = {}
    for url in urls:
        host, _, path = (url or "http://").removeprefix("http://").partition("/")
        named = re.findall("[a-z]+", host)
        tokens[url] = [word for name in named for word in url_filter.split_name(name, chances)] + re.findall("[a-z]+", path)
    sides = {True: Counter(), False: Counter()}
    for url in urls:
        sides[bool(topics & {*tokens[url]})].update(token for token in tokens[url] if token not in topics)
    unwanted = sum(bool(topics & {*tokens[url]}) for url in urls)
    prior = math.log((unwanted + 1) / (len(urls) - unwanted + 1))
    bad, good = sides[True].total() + 1, sides[False].total() + 1

    def weight(token):
        if token in topics:
            return url_filter.TOPIC_ODDS - prior
        added = url_filter.SMOOTHING / (bad + good)
        return math.log((sides[True][token] + added * bad) / bad) - math.log((sides[False][token] + added * good) / good)

    expected = {url: "block" if tokens[url] and prior + sum(map(weight, tokens[url])) > 0 else "allow" for url in urls}
    assert {row["url"]: row["verdict"] for row in judged} == expected
    assert expected["http://winbig.net/"] == "block"  # no listed word
    assert expected[urls[-2]] == "allow"  # a listed word among harmless ones


def test_code_lengths_of_a_long_text_take_little_memory():
    model = language_id.LanguageModel(
        tuple("abcdefgh"), (np.arange(256) % 16).astype(np.uint8), np.zeros(16**3, np.int32), np.ones((16, 8), np.float32)
    )
    texts = pa.array(["word" * 500_000, "word"])
    tracemalloc.start()
    found = model.code_lengths(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == [[2_000_000], [4]]).all() and peak < 64 << 20
