"""Allow or block web addresses by rules and, where none applies, by the words in them.

Host names run words together.  The most likely split under word frequencies
(Viterbi over a unigram model) recovers them, and multinomial naive Bayes
scores the words of host and path.  Counts of words and tokens stay tables that
are joined, so every one counts however many there are.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.workspace import materialize

ALLOW, BLOCK = "allow", "block"

BLOCKED_TOPICS = (
    "adult porn sex xxx nude escort erotic casino bet bets betting gambling poker slots jackpot lottery "
    "spam scam phishing malware crack warez torrent pills viagra cialis pharmacy steroids loan loans payday "
    "ads adserver clickbait tracker replica"
).split()
"""Words that mark an address as unwanted for training, which finds the words they go with."""

TOPIC_ODDS = math.log(100)
"""Log-odds that an address is unwanted of which no more is known than that it has a blocked topic."""

COMMON_WORDS = 100
"""Rank among the words whose frequency blocked topics are given."""

SMOOTHING = 2.0
"""Occurrences added to each token, unwanted and other ones in their usual proportion."""

LONGEST_WORD = 20
NEW_LETTER = math.log(1 / 200)
"""Log-probability of each letter of a word that is not in the vocabulary."""

STARTS_AT_ONCE = 5_000
"""Places of a name from which possible words are listed at once, to bound memory."""

_NAMES = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """A verdict for the addresses that begin with a host and path, such as ``example.org/en/``.

    The rule holds for all subdomains of its host.
    """

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.address.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty if it is null or has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null; of equals the first given."""
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.address).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: -len(rule.address))
    ]
    return F.coalesce(F.lit(None).cast("struct<rule: string, verdict: string>"), *found)


def word_frequencies(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``word`` and ``count`` of all words of the pages' visible text, lower-cased."""
    text = F.lower(F.regexp_replace(F.col(html_col), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where("word <> ''")
    return words.groupBy("word").count()


def word_chances(frequencies: DataFrame) -> DataFrame:
    """``word`` and its log-probability, ``chance``; blocked topics count as common words."""
    frequencies = materialize(frequencies, "word-frequencies")
    common = frequencies.orderBy(F.desc("count")).limit(COMMON_WORDS).agg(F.min("count")).first()[0] or 1
    topics = frequencies.sparkSession.createDataFrame([(topic, common) for topic in BLOCKED_TOPICS], "word string, count long")
    counts = frequencies.where(~F.col("word").isin(BLOCKED_TOPICS)).union(topics)
    total = counts.agg(F.sum("count")).first()[0]
    return counts.select("word", (F.log("count") - math.log(total)).alias("chance"))


def split_name(name: str, chances: Mapping[str, float]) -> list[str]:
    """The most likely words that make up a run of letters; of equal splits, the one with the shortest last word."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            chance = chances.get(name[start:end], NEW_LETTER * (end - start + 1))
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _possible_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of letters in each host that may be a word."""
    for batch in batches:
        for key, host in zip(*(column.to_pylist() for column in batch.columns)):
            for name in _NAMES.findall(host):
                for low in range(0, len(name), STARTS_AT_ONCE):
                    starts = range(low, min(low + STARTS_AT_ONCE, len(name)))
                    words = list({name[at : at + size] for at in starts for size in range(1, LONGEST_WORD + 1)})
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(words), pa.int64()), pa.array(words)], ["key", "word"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def _split_host(hosts: pa.Array, known: pa.Array) -> pa.Array:
    found = []
    for host, words in zip(hosts.to_pylist(), known.to_pylist()):
        chances = {word["word"]: word["chance"] for word in words or []}
        found.append([word for name in _NAMES.findall(host) for word in split_name(name, chances)])
    return pa.array(found, pa.list_(pa.string()))


def split_hosts(hosts: DataFrame, chances: DataFrame) -> DataFrame:
    """Each ``host`` with its words; digits, dots and hyphens separate names."""
    keyed = hosts.select(F.xxhash64("host").alias("key"), "host")
    # Hosts that share a key also share their known words, of which each looks up only those it contains.
    possible = keyed.mapInArrow(_possible_words, "key long, word string")
    known = possible.join(chances, "word").groupBy("key").agg(F.collect_set(F.struct("word", "chance")).alias("known"))
    return keyed.join(known, "key", "left").select("host", _split_host("host", "known").alias("words"))


def _address(host: Column, path: Column) -> Column:
    return F.md5(F.concat(host, F.lit(" "), path))


def address_tokens(addresses: DataFrame, chances: DataFrame) -> DataFrame:
    """Each distinct ``address`` (``host`` and ``path``, without nulls), how many ``pages`` have it, and its ``tokens``."""
    counted = materialize(addresses.groupBy("host", "path").agg(F.count("*").alias("pages")), "addresses")
    split = split_hosts(counted.select("host").distinct(), chances)
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), 0)
    return counted.join(split, "host").select(
        _address(F.col("host"), F.col("path")).alias("address"), "pages", F.concat("words", in_path).alias("tokens")
    )


@dataclass(frozen=True)
class Evidence:
    """Log-odds for blocking: of any address (``prior``), and what each ``token`` adds (``weight``)."""

    prior: float
    weights: DataFrame


def train(tokens: DataFrame) -> Evidence:
    """Weigh each token by its occurrences in unwanted and other addresses.

    Addresses with a blocked topic count as unwanted.  That says nothing about
    the topics themselves, so their weight is not learnt but given.
    """
    topics = F.array(*map(F.lit, BLOCKED_TOPICS))
    labelled = tokens.select("pages", F.arrays_overlap("tokens", topics).alias("unwanted"), "tokens")
    by_class = {row["unwanted"]: row["n"] for row in labelled.groupBy("unwanted").agg(F.sum("pages").alias("n")).collect()}
    prior = math.log(by_class.get(True, 0) + 1) - math.log(by_class.get(False, 0) + 1)

    learnt = labelled.select("pages", "unwanted", F.explode("tokens").alias("token")).where(~F.col("token").isin(BLOCKED_TOPICS))
    unwanted, other = (F.sum(F.when(F.col("unwanted") == side, F.col("pages")).otherwise(0)) for side in (True, False))
    counts = materialize(learnt.groupBy("token").agg(unwanted.alias("unwanted"), other.alias("other")), "token-counts")
    sums = counts.agg(F.sum("unwanted"), F.sum("other")).first()
    bad, good = ((total or 0) + 1 for total in sums)
    share = bad / (bad + good)
    odds = F.log(F.col("unwanted") + SMOOTHING * share) - F.log(F.col("other") + SMOOTHING * (1 - share))
    weights = counts.select("token", (odds - math.log(bad / good)).alias("weight"))
    given = tokens.sparkSession.createDataFrame([(topic, TOPIC_ODDS - prior) for topic in BLOCKED_TOPICS], "token string, weight double")
    return Evidence(prior, weights.union(given))


def blocked_addresses(tokens: DataFrame, evidence: Evidence) -> DataFrame:
    """Each ``address`` that naive Bayes finds more likely unwanted than wanted; one without tokens never is."""
    found = tokens.select("address", F.explode("tokens").alias("token")).join(evidence.weights, "token")
    return found.groupBy("address").agg(F.sum("weight").alias("weight")).where(F.col("weight") + evidence.prior > 0).select("address")


def judge(pages: DataFrame, rules: Iterable[Rule], frequencies: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to each row; replaces such columns.

    The longest fitting rule decides, else naive Bayes, which learns from the
    same pages' addresses; even odds allow.  A null address and one without
    ``://`` have an empty host and path and are allowed.  ``frequencies`` has
    the ``word`` and ``count`` of all words that hosts may be made of.
    """
    host, path = address_parts(F.col(url_col))
    tokens = materialize(address_tokens(pages.select(host.alias("host"), path.alias("path")), word_chances(frequencies)), "address-tokens")
    blocked = materialize(blocked_addresses(tokens, train(tokens)), "blocked-addresses").withColumn("blocked", F.lit(True))
    ruled = longest_rule([*rules], F.col("host"), F.col("path"))
    added = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"), _address(host, path).alias("address"))
    others = [F.col("page")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return added.join(blocked, "address", "left").select(
        *others,
        "host",
        "path",
        ruled["rule"].alias("rule"),
        F.coalesce(ruled["verdict"], F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)).alias("verdict"),
    )
