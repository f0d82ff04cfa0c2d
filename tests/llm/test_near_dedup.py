import random

import numpy as np

from fareflow.llm import near_dedup
from fareflow.llm.alignment import aligned_similarity, longest_increasing, patience_matches
from fareflow.llm.components import components
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


def shingles(text):
    words = (text or "").lower().split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def invented(dice, words):
    return [f"w{dice.randrange(3000)}" for _ in range(words)]


def brute_groups(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if j < i and alike(a, b) >= 0.8:
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i, _ in rows}


def test_groups_match_brute_force(spark):
    dice, rows = random.Random(2), []
    for family in range(12):
        base = invented(dice, 150)
        for copy in range(7):
            words = list(base)
            for _ in range(copy if family % 2 else 6 * copy):
                words[dice.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    passage = " ".join(invented(dice, 60))
    rows += [(len(rows) + i, f"{passage} {' '.join(invented(dice, 80))}") for i in range(40)]
    dice.shuffle(rows)
    found = near_dedup.near_duplicate_groups(odd_documents(spark, rows)).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == brute_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in found)


def test_copies_around_one_original_are_one_group(spark):
    """The copies differ from one another by more than they do from the original."""
    dice = random.Random(4)
    base = invented(dice, 400)
    rows = [(50, " ".join(base))]
    for copy in range(40):
        words = list(base)
        for at in dice.sample(range(0, 400, 8), 8):
            words[at] = f"copy{copy}"
        rows.append((copy, " ".join(words)))
    assert alike(rows[1][1], rows[2][1]) < 0.8 < alike(rows[0][1], rows[1][1])
    found = near_dedup.near_duplicate_groups(odd_documents(spark, rows)).collect()
    assert {r["group_id"] for r in found} == {0} and {r["group_size"] for r in found} == {41}


def test_copies_whose_original_is_missing(spark):
    """No copy is like most others, so links run between any two of them."""
    dice = random.Random(5)
    base, rows = invented(dice, 300), []
    for copy in range(120):
        words = list(base)
        for at in dice.sample(range(300), 4 + copy % 2):
            words[at] = f"copy{copy}"
        rows.append((copy, " ".join(words)))
    found = near_dedup.near_duplicate_groups(odd_documents(spark, rows)).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == brute_groups(rows)


def test_odd_documents(spark):
    rows = [*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5]), (None, "only here, with a null id")]
    found = near_dedup.near_duplicate_groups(odd_documents(spark, rows)).collect()
    assert len(found) == len(rows)
    group = {r["doc_id"]: r["group_id"] for r in found}
    assert [group[i] for i in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert [group[i] for i in (5, 6, 7)] == [5, 5, 5]
    assert group[4] == 4 and group[None] is None
    assert near_dedup.near_duplicate_groups(odd_documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_alignment_needs_the_same_order():
    a = np.arange(100)
    assert aligned_similarity(a, a, 0.8) == 1
    assert aligned_similarity(a, np.concatenate([a[50:], a[:50]]), 0.8) < 0.5
    assert aligned_similarity(a, np.delete(a, [3, 50]), 0.8) == 0.98
    assert longest_increasing([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])
    assert patience_matches("xabcy", "abzc") == [(1, 0), (2, 1), (3, 3)]
