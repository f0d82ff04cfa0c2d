"""Clean documents line by line and reject those that lose too much.

Every line is judged on its own: its punctuation, whether it is a navigation
bar, and whether it is boilerplate.  Lines that fail are taken out; a document
stays if enough of its text is left.  All of it is Spark SQL expressions on
one row, so cleaning needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
WINDOW_WORDS = 8

MOST_SYMBOLS = 0.04
"""Symbols and exclamation marks a character of a line, beyond which its punctuation fails."""

NAVIGATION_SEPARATORS = 3
"""Separators between items that make a line a navigation bar."""

LEAST_LEFT = 0.5
"""Share of a document's characters that must be left for it to stay."""

BOILERPLATE = (
    r"(?i)^\s*(licen[sc]ed under|this work is licen[sc]ed|(©|&copy;|copyright\b)|all rights reserved"
    r"|terms of (use|service)|privacy policy|(we|this (web)?site) uses? cookies|accept (all )?cookies"
    r"|(click|tap) here|(sign|log) ?(in|up)\b|subscribe (now|to)|share (this|on)|read more|skip to (main )?content)"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters other than blanks and ASCII line and tab controls; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def duplicate_lines(text: Column) -> Column:
    """Number of lines that have a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _covered(starts: Column) -> Column:
    """Number of words in windows that begin at ``starts``, which ascend."""
    steps = F.transform(
        starts, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(word_list: Column) -> Column:
    """Number of words in windows of ``WINDOW_WORDS`` words that the list holds at least twice."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(WINDOW_WORDS))))

    def repeats(found: Column) -> Column:
        in_order = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return _let(
            in_order,
            lambda sorted_: _let(
                F.sort_array(
                    F.transform(
                        F.filter(
                            sorted_,
                            lambda x, k: (x["window"] == F.get(sorted_, k + 1)["window"])
                            | (x["window"] == F.get(sorted_, k - 1)["window"]),
                        ),
                        lambda x: x["at"],
                    )
                ),
                _covered,
            ),
        )

    counted = _let(
        _let(F.transform(word_list, lambda word: F.xxhash64(word)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeats(found)).otherwise(0),
    )
    return F.when(F.size(word_list) > WINDOW_WORDS, counted).otherwise(0)


def failed_rule(line: Column) -> Column:
    """The first rule that a line fails - punctuation, navigation or boilerplate - or null."""
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>!{}\\^~=_]"))
    separators = F.regexp_count(line, F.lit(r"\s[|>»·•/]\s"))
    return (
        F.when(separators >= NAVIGATION_SEPARATORS, "navigation")
        .when(symbols > MOST_SYMBOLS * F.length(line), "punctuation")
        .when(line.rlike(BOILERPLATE), "boilerplate")
    )


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Take failing lines out of each document and judge what is left.

    Adds ``clean_text`` (the lines that pass), ``share_left`` (of the
    characters; 1 for an empty text) and ``enough_left``; columns with these
    names are replaced.  A null text stays null and has enough left, as it lost
    nothing.  Line order and repeated rows stay as they are.
    """
    text = F.col(text_col)
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda line: failed_rule(line).isNull()), "\n")
    left = F.coalesce(F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))
    return (
        docs.withColumn("clean_text", clean)
        .withColumn("share_left", left)
        .withColumn("enough_left", F.col("share_left") >= LEAST_LEFT)
    )
