import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fareflow.llm import spelling
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= 6 and k >= 5}
    near = {w: [o for o in n if one_apart(w, o)] for w in n}
    form = {}
    for word, others in near.items():
        usual = min(others, key=lambda o: (-n[o], o), default=None)
        if usual and n[usual] >= 5 * n[word]:
            form[word] = usual
    found = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))
    return found


def found_in(rows):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_variants_match_brute_force(spark):
    """Few letters and shared beginnings and endings give many similar words; some are long or not ASCII."""
    dice, words = random.Random(3), []
    parts = ["con", "inter", "ation", "ness", "aba", "bab", "é", "ß", "ab", "a"]
    for _ in range(350):
        base = "".join(dice.choices(parts, k=dice.randrange(2, 6)))
        at = dice.randrange(len(base))
        for word in (base, base[:at] + base[at + 1 :], base[:at] + "b" + base[at:], base[:at] + "c" + base[at + 1 :]):
            words += [word] * dice.choice([1, 5, 6, 30, 200])
    long = "longword" * 8
    words += [long] * 40 + [long[1:]] * 5 + [long[:30] + "x" + long[30:]] * 6 + [long[:-1] + "x"] * 7 + [None, "", "short"] * 9
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = found_in(spelling.spelling_variants(rows).collect())
    assert found == expected(words)
    assert sum(form is not None for form, *_ in found.values()) > 50


def test_forms_are_followed_to_the_last(spark):
    words = ["kitten"] * 700 + ["kittens"] * 130 + ["kittenss"] * 26 + ["kittensss"] * 5
    roots = {r["word"]: r["root"] for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert set(roots.values()) == {"kitten"} and len(roots) == 4


def test_odd_texts_and_no_words(spark):
    docs = odd_documents(spark)
    words = docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [w.translate(lower) for t in ODD_TEXTS for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert Counter(r["word"] for r in words.collect()) == Counter(runs)
    assert found_in(spelling.spelling_variants(words).collect()) == expected(runs)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_no_join_sends_a_vocabulary_to_every_machine(spark, tmp_path, capsys):
    """Stored words look small; their number, not their size on disk, decides what they take in memory."""
    spark.createDataFrame([("kitten", 40), ("kittens", 6)], "word string, n long").write.parquet(str(tmp_path / "words"))
    words = spark.read.parquet(str(tmp_path / "words"))
    occurrences = words.select("word", F.explode(F.sequence(F.lit(1), "n")))
    for joined in (spelling._grams(words), spelling.near_words(words), spelling.spelling_variants(occurrences)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
