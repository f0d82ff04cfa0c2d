"""Group the words of a corpus that differ by one letter, with their usual spelling.

Words are compared through an index of grams of different lengths: beginnings
and endings of words.  A gram that only one word has leads nowhere and is left
out of the dictionary.  Each word is split into a beginning and an ending,
where the dictionary has the fewest words for both.  One changed letter affects
one of the two at most, so a similar word stands in the list of the other; the
words of both lists are compared letter by letter.

All joins sort both sides.  A vocabulary is stored so compactly that it can
look small enough to be sent to every machine, but takes many times the space
in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.workspace import materialize

SHORTEST_GRAM = 3
LONGEST_GRAM = 12
"""Longer grams are hardly ever shared by fewer words; this bounds the grams of a very long word."""

MIN_LETTERS = 2 * SHORTEST_GRAM
MIN_OCCURRENCES = 5
USUAL_RATIO = 5
"""How many times more frequent a spelling must be to count as the usual form of another."""

LETTERS = r"[A-Za-zÀ-ÿ]+"
_LOWER = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "abcdefghijklmnopqrstuvwxyz",
)


def letter_runs(text: Column) -> Column:
    """All runs of letters in a text, with A-Z lower-cased; null gives null."""
    return F.regexp_extract_all(F.translate(text, *_LOWER), F.lit(f"({LETTERS})"), F.lit(1))


def frequent_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word`` and ``n``, its rows in ``words``, for words with enough letters and occurrences."""
    word = F.col(word_col)
    counted = words.where(F.length(word) >= MIN_LETTERS).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= MIN_OCCURRENCES)


def _grams(words: DataFrame) -> DataFrame:
    """Beginnings (``side`` 0) and endings (1) of each word that more than one word has, with the number of ``holders``."""
    most = F.least(F.length("word") - SHORTEST_GRAM + 1, F.lit(LONGEST_GRAM))
    sized = words.select("word", "n", F.length("word").alias("letters"), F.explode(F.sequence(F.lit(SHORTEST_GRAM), most)).alias("size"))
    beginning, ending = F.substring("word", F.lit(1), F.col("size")), F.right("word", F.col("size"))
    sides = F.array(F.struct(F.lit(0).alias("side"), beginning.alias("gram")), F.struct(F.lit(1).alias("side"), ending.alias("gram")))
    grams = sized.select("word", "n", "letters", "size", F.inline(sides))
    dictionary = grams.groupBy("side", "gram").agg(F.count("*").alias("holders")).where("holders > 1")
    return grams.join(dictionary.hint("merge"), ["side", "gram"])


def _split(grams: DataFrame) -> DataFrame:
    """Each word's ``beginning`` and ``ending`` where the two have the fewest holders; null for one that no other word has."""
    entry = F.struct(F.when(F.col("side") == 0, F.col("size")).otherwise(-F.col("size")), F.struct("holders", "gram"))
    words = grams.groupBy("word", "n", "letters").agg(F.map_from_entries(F.collect_list(entry)).alias("known"))

    def at(cut: Column) -> Column:
        parts = F.col("known")[cut], F.col("known")[-F.least(F.col("letters") - cut, F.lit(LONGEST_GRAM))]
        holders = sum(F.coalesce(part["holders"], F.lit(0)) for part in parts)
        return F.struct(holders.alias("holders"), parts[0]["gram"].alias("beginning"), parts[1]["gram"].alias("ending"))

    cuts = F.sequence(F.lit(SHORTEST_GRAM), F.least(F.col("letters") - SHORTEST_GRAM, F.lit(LONGEST_GRAM)))
    return words.select("word", "n", "letters", F.array_min(F.transform(cuts, at)).alias("best")).select(
        "word", "n", "letters", "best.beginning", "best.ending"
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``n``, ``other``, ``other_n``) that one inserted, deleted or replaced letter apart.

    ``words`` has distinct words of at least ``MIN_LETTERS`` letters and a
    number ``n``.  Every pair comes once, with the longer word first, of equally
    long ones the greater.
    """
    grams = materialize(_grams(words), "word-grams")
    parts = F.array(
        F.struct(F.lit(0).alias("side"), F.col("beginning").alias("gram")),
        F.struct(F.lit(1).alias("side"), F.col("ending").alias("gram")),
    )
    asked = _split(grams).select("word", "n", "letters", "beginning", F.inline(parts)).where("gram is not null")
    # Similar words are as long or one letter shorter; the other way round, the longer word asks.
    asked = asked.withColumn("other_letters", F.explode(F.array(F.col("letters"), F.col("letters") - 1))).drop("letters")
    listed = grams.select(
        "side", "gram", F.col("letters").alias("other_letters"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    pairs = asked.join(listed.hint("merge"), ["side", "gram", "other_letters"])
    once = (F.length("other") < F.length("word")) | (F.col("other") < F.col("word"))
    # A word found by its beginning already is not taken again by its ending.
    new = (F.col("side") == 0) | F.col("beginning").isNull() | ~F.col("other").startswith(F.col("beginning"))
    similar = F.levenshtein("word", "other", 1) == 1
    return pairs.where(once & new & similar).select("word", "n", "other", "other_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following the forms from a word ends."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(
            roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """The usual form of every frequent word, from one row per occurrence of a word.

    Rows: ``word``, ``n`` (occurrences), ``n_near`` (words one letter apart),
    ``form`` and ``form_n`` (the most frequent of these if it occurs at least
    ``USUAL_RATIO`` times as often, of equally frequent ones the first in
    code-point order; else null) and ``root`` (the last form that forms lead to,
    the word itself without one).  Words that are null, short or rare play no
    part; no such words give no rows.
    """
    counts = materialize(frequent_words(words, word_col), "frequent-words")
    pairs = materialize(near_words(counts), "near-words")
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    usual = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), usual.alias("usual"))
    form_n = -F.col("usual.order")
    enough = form_n >= USUAL_RATIO * F.col("n")
    near = materialize(
        near.select("word", "n_near", F.when(enough, F.col("usual.form")).alias("form"), F.when(enough, form_n).alias("form_n")),
        "word-forms",
    )
    roots = _last_forms(near.where("form is not null"))
    return counts.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
