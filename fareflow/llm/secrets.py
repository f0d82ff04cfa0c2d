"""Find passwords, keys and tokens in texts.

Some secrets show by their form.  Others stand where credentials stand, after
``password:`` or in ``//user:password@host``, next to harmless words in the same
places.  How many guesses a value would take tells them apart: it is cut into
words, dates, repeats, runs on the keyboard and random characters, in the way
that makes it the easiest to guess.  Words are priced by their frequency in all
texts, credentials left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fareflow.workspace import materialize

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

KINDS = ("assign", "access", "hex", "guess")
"""Kinds of findings, in the order in which those that start together are listed."""

# Where credentials stand, and the value there: in quotes, up to a space, or between user and host.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth|secret)[_-]?key)"""
    r"""["']?\x20*(?:[:=]|=>)\x20*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>,;]{6,}))"""
    r"""|authorization:\x20*(?:basic|bearer)\x20+([^\s"']{6,})"""
    r"""|://[^\s/:@]*:([^\s/@]{6,})@""",
    re.IGNORECASE | re.ASCII,
)

# Where one of these may begin, in lower-case text.  Looking for these places first is several times faster.
_MAY_BEGIN = re.compile(rb"p(?=ass|wd|rivate)|s(?=ecret)|t(?=oken)|c(?=redential)|a(?=pi|ccess|uth)|:(?=//)")

GUESS_BITS = 35.0
"""A value is a secret if it takes at least 2^35 guesses."""

STRETCH = 100
"""Longer values are judged by the hardest of their stretches of so many characters."""

SHORTEST_WORD, LONGEST_WORD = 3, 20
WORDS_KEPT = 200_000
"""Distinct words that a task counts before it passes them on."""

KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
DATE_BITS = math.log2(366 * 200)
PART_BITS = 1.0
"""Cost of each further part of a value."""

_WORD = re.compile(r"[^\W\d_]{%d,}" % SHORTEST_WORD)
_NEXT_KEY = {(a, b) for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_PLACE = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
_SCANNED = (
    T.StructType()
    .add("marked", T.ArrayType(T.StructType([*_PLACE, T.StructField("kind", T.StringType())])))
    .add("values", T.ArrayType(T.StructType([*_PLACE, T.StructField("value", T.StringType())])))
)


def _matches(pattern: re.Pattern[str], text: str) -> Iterator[re.Match[str]]:
    """What ``finditer`` finds for a pattern whose matches begin where ``_MAY_BEGIN`` does."""
    end = 0
    for place in _MAY_BEGIN.finditer(text.encode("ascii", "replace").lower()):
        if place.start() >= end and (match := pattern.match(text, place.start())):
            yield match
            end = match.end()


def marked_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the secrets that show by their form."""
    found = [(*m.span(), "assign") for m in _matches(ASSIGNED, text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX_KEY.finditer(text)]


def credential_values(text: str) -> list[tuple[int, int, str]]:
    """Start, end and text of the values that stand where credentials stand."""
    return [(*m.span(m.lastindex), m[m.lastindex]) for m in _matches(CREDENTIAL, text)]


def _character_bits(character: str) -> float:
    if character.isdigit():
        return math.log2(10)
    return math.log2(26) if character.isalpha() and character.isascii() else math.log2(33 if character.isascii() else 100)


def guess_bits(value: str, words: Mapping[str, float]) -> float:
    """Binary logarithm of the guesses that the easiest way to put the value together takes.

    ``words`` has the bits of each known word in lower case.  ``best[i]`` is the
    least cost of the first ``i`` characters; each part that can end there is
    tried.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    dates = {(m.start(), m.end()) for at in range(len(value)) if (m := DATE.match(value, at))}
    best, same, walk = [0.0], 0, 0
    for end in range(1, len(value) + 1):
        last = value[end - 1]
        costs = [best[-1] + _character_bits(last) + (PART_BITS if last.isdigit() != value[max(end - 2, 0)].isdigit() else 0)]
        same = same + 1 if end > 1 and value[end - 2] == last else 1
        walk = walk + 1 if end > 1 and (lower[end - 2], lower[end - 1]) in _NEXT_KEY else 1
        if same >= 3:
            costs.append(best[end - same] + PART_BITS + _character_bits(last) + math.log2(same))
        if walk >= 3:
            costs.append(best[end - walk] + PART_BITS + math.log2(47 * 2 * walk))
        for start in range(max(0, end - LONGEST_WORD), end - SHORTEST_WORD + 1):
            part = lower[start:end]
            if part in words:
                capitals = sum(map(str.isupper, value[start:end]))
                shape = 0 if not capitals else 1 if capitals == len(part) or value[start].isupper() and capitals == 1 else capitals + 1
                costs.append(best[start] + PART_BITS + words[part] + shape)
            if (start, end) in dates:
                costs.append(best[start] + PART_BITS + DATE_BITS)
        best.append(min(costs))
    return best[-1]


@F.arrow_udf(_SCANNED)
def _scanned(texts: pa.Array) -> pa.Array:
    found = [
        {
            "marked": [dict(zip(("start", "end", "kind"), place)) for place in marked_secrets(text or "")],
            "values": [dict(zip(("start", "end", "value"), place)) for place in credential_values(text or "")],
        }
        for text in texts.to_pylist()
    ]
    return pa.array(found, to_arrow_type(_SCANNED))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words outside credential values with their occurrences, added up as far as memory allows."""
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0).to_pylist():
            at = 0
            for start, end, _ in [*credential_values(text), (len(text), len(text), "")]:
                counts.update(_WORD.findall(text[at:start].lower()))
                at = end
            if len(counts) > WORDS_KEPT:
                yield passed_on()
    yield passed_on()


def word_bits(texts: DataFrame) -> DataFrame:
    """``word`` and ``bits``, how hard it is to guess, for the words of the only column of ``texts``.

    A word's bits are its share of all words, or that of a vocabulary in which
    all words are equally likely if this is less.
    """
    words = texts.na.drop().mapInArrow(_counted, "word string, n long").where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return words.select("word", F.least(F.log2(F.lit(total) / F.col("n")), F.log2(F.lit(distinct))).alias("bits"))


@F.arrow_udf(T.DoubleType())
def _guess_bits(stretches: pa.Array, words: pa.Array) -> pa.Array:
    known = [{entry["word"]: entry["bits"] for entry in own or ()} for own in words.to_pylist()]
    return pa.array([guess_bits(s, own) for s, own in zip(stretches.to_pylist(), known)], pa.float64())


def _value_bits(values: DataFrame, words: DataFrame) -> DataFrame:
    """``value`` and its ``bits`` for each of the distinct ``values``."""
    starts = F.sequence(F.lit(1), F.length("value"), F.lit(STRETCH))
    stretches = values.select("value", F.explode(F.transform(starts, lambda at: F.substring("value", at, F.lit(STRETCH)))).alias("stretch"))
    stretches = materialize(stretches, "credential-stretches")
    distinct = stretches.select("stretch").distinct()
    ends = F.sequence(F.lit(SHORTEST_WORD), F.length("stretch"))
    sized = distinct.where(F.length("stretch") >= SHORTEST_WORD).select("stretch", F.explode(ends).alias("end"))
    sized = sized.select("stretch", "end", F.explode(F.sequence(F.lit(SHORTEST_WORD), F.least("end", F.lit(LONGEST_WORD)))).alias("size"))
    parts = sized.select("stretch", F.lower(F.substring("stretch", F.col("end") - F.col("size") + 1, F.col("size"))).alias("word")).distinct()
    # Words grow with the corpus, so they are never sent to every task.
    known = parts.join(words.hint("merge"), "word").groupBy("stretch").agg(F.collect_list(F.struct("word", "bits")).alias("words"))
    judged = distinct.join(known, "stretch", "left").select("stretch", _guess_bits("stretch", "words").alias("bits"))
    return stretches.join(judged, "stretch").groupBy("value").agg(F.max("bits").alias("bits"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every document: ``id_col`` and ``secrets``, a list of ``start, rank, kind, end, bits``.

    Places count code points from 0, the end is not included.  ``kind`` is
    ``assign``, ``access`` or ``hex`` for secrets that show by their form and
    ``guess`` for credentials that are hard to guess, with their ``bits``; one
    place can be both.  The list is ordered by start, then in the order of
    ``KINDS`` (``rank``), and empty for null and empty texts.  One row per input
    row, also for repeated ids.
    """
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _scanned(text_col).alias("found"))
    scanned = materialize(scanned.select("row", "id", "found.*"), "credential-places")
    places = scanned.select("row", F.inline("values"))
    judged = _value_bits(places.select("value").distinct(), word_bits(docs.select(text_col)))
    hard = materialize(judged.where(F.col("bits") >= GUESS_BITS), "hard-values")
    guessed = places.join(hard, "value").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("rank"), F.lit("guess").alias("kind"), "end", "bits")).alias("guessed")
    )
    marked = F.transform(
        "marked",
        lambda m: F.struct(
            m["start"].alias("start"),
            (F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]) - 1).cast("int").alias("rank"),
            m["kind"].alias("kind"),
            m["end"].alias("end"),
            F.lit(None).cast("double").alias("bits"),
        ),
    )
    both = F.concat(marked, F.coalesce("guessed", F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, bits: double>>")))
    return scanned.join(guessed, "row", "left").select(F.col("id").alias(id_col), F.array_sort(both).alias("secrets"))
