import re
from collections import Counter

from pyspark.sql import functions as F

from fareflow.llm import line_rules
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(at, at + 8))
    return len(words), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark):
    words = line_rules.words(F.col("text"))
    found = odd_documents(spark).select(
        "doc_id", F.size(words), line_rules.duplicate_lines(F.col("text")), line_rules.repeated_words(words)
    )
    for doc_id, *counts in found.collect():
        assert tuple(counts) == brute_counts(ODD_TEXTS[doc_id]), doc_id


def test_failing_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    good = "Most of this page is a plain sentence that should stay."
    texts = {
        1: (f"Home | News | Sport | About\n{good}\n{good}", f"{good}\n{good}", True),
        2: (f"{good}\nWIN!!! $$$ NOW!!! *** $$$ *** CLICK!!! $$$ *** $$$ *** ### $$$ *** $$$", good, False),
        3: ("Licensed under CC BY 4.0.", "", False),
        4: (None, None, True),
        5: ("", "", True),
    }
    rows = [(i, text) for i, (text, _, _) in texts.items()]
    cleaned = line_rules.clean_lines(odd_documents(spark, rows))
    for row in cleaned.collect():
        assert (row["clean_text"], row["enough_left"]) == texts[row["doc_id"]][1:], row["doc_id"]


def test_odd_documents_keep_their_rows(spark):
    assert line_rules.clean_lines(odd_documents(spark)).count() == len(ODD_TEXTS)
    assert line_rules.clean_lines(odd_documents(spark, [])).count() == 0
