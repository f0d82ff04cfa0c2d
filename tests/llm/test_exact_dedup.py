import hashlib
import string
from collections import defaultdict

from fareflow.llm import exact_dedup
from tests.llm.odd_documents import ODD_TEXTS, odd_documents
from pyspark.sql import functions as F

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for i, text in rows:
        same = groups[(text or "").translate(LOWER)]
        keep = max((x for x in same if x is not None), default=None)
        digest = hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()
        out.append((i, keep, len(same), i == keep, digest))
    return sorted(out, key=str)


def grouped(spark, rows):
    found = exact_dedup.exact_groups(odd_documents(spark, rows), carry={"hash": exact_dedup.text_hash(F.col("text"))})
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_groups_match_brute_force(spark):
    rows = [*enumerate(ODD_TEXTS)] + [(100 + i, text) for i, text in enumerate(ODD_TEXTS[:12])]
    rows += [(200, "x" * 400 + "a"), (201, "x" * 400 + "b"), (202, "x" * 400 + "A"), (5, ODD_TEXTS[5]), (None, "a")]
    assert grouped(spark, rows) == brute(rows)


def test_texts_that_share_length_and_beginning(spark):
    rows = [*enumerate(ODD_TEXTS + ODD_TEXTS)]
    assert grouped(spark, rows) == brute(rows)


def test_no_documents(spark):
    assert grouped(spark, []) == []
