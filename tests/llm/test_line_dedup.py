import random

from fareflow.llm import line_dedup
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


def sentence(dice, words=12):
    return " ".join(f"w{dice.randrange(10_000)}" for _ in range(words))


def cut(spark, rows):
    found = line_dedup.without_repeated_lines(odd_documents(spark, rows))
    return {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in found.collect()}


def test_later_documents_lose_shared_passages_only(spark):
    dice = random.Random(1)
    passage = [sentence(dice) for _ in range(5)]
    own = [[sentence(dice) for _ in range(4)] for _ in range(30)]
    rows = [(i, "\n".join(lines[:2] + passage + lines[2:])) for i, lines in enumerate(own)]
    rows.append((99, f"{passage[0]}\n{sentence(dice)}"))  # one shared line is too short a block
    found = cut(spark, rows)
    assert found[0] == (rows[0][1], []) and found[99] == (rows[-1][1], [])
    for i in range(1, 30):
        assert found[i] == ("\n".join(own[i]), [2, 3, 4, 5, 6])


def test_passages_of_several_earlier_documents_and_copies(spark):
    dice = random.Random(2)
    first, second = ([sentence(dice) for _ in range(3)] for _ in range(2))
    new = sentence(dice)
    rows = [(1, "\n".join(first)), (2, "\n".join(second)), (3, "\n".join([*second, new, *first])), (4, "\n".join(first))]
    found = cut(spark, rows)
    assert found[3] == (new, [0, 1, 2, 4, 5, 6]) and found[4] == ("", [0, 1, 2])
    assert found[1][1] == found[2][1] == []


def test_passage_whose_lines_also_stand_alone_earlier(spark):
    dice = random.Random(3)
    passage = [sentence(dice, 7) for _ in range(4)]
    rows = [(i, f"{line}\n{sentence(dice)}") for i, line in enumerate(passage)]
    rows += [(i, "\n".join([sentence(dice), *passage, sentence(dice)])) for i in (10, 11)]
    found = cut(spark, rows)
    assert found[11][1] == [1, 2, 3, 4] and not any(found[i][1] for i in (0, 1, 2, 3, 10))


def test_passages_that_are_moved_or_occur_twice():
    first, second, words = [1, 2, 3], [4, 5, 6], [8] * 8
    assert line_dedup.repeated_block_lines([7, *first, 8, *first], [9, *first, 10], words) == [1, 2, 3, 5, 6, 7]
    assert line_dedup.repeated_block_lines([7, *second, 8, *first], [*first, 9, *second], words) == [1, 2, 3, 5, 6, 7]
    assert line_dedup.repeated_block_lines([7, 1, 2, 8, 3, 1, 9, 2], [*first, 10], words) == []


def test_alignment_decides(monkeypatch):
    lines, words = [1, 2, 3], [8] * 3
    assert line_dedup.repeated_block_lines(lines, lines, words) == [0, 1, 2]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda later, earlier: [])
    assert line_dedup.repeated_block_lines(lines, lines, words) == []


def test_passages_in_reverse_order():
    lines = list(range(1, 20_001))
    assert line_dedup.repeated_block_lines(lines, lines[::-1], [25] * len(lines)) == list(range(len(lines)))


def test_passage_of_lines_that_many_documents_hold(spark):
    """Each line stands alone in many documents; only two hold them in a row."""
    dice = random.Random(8)
    passage = [sentence(dice, 7) for _ in range(4)]
    rows = [(i, f"{passage[i % 4]}\n{sentence(dice)}") for i in range(40)]
    rows += [(i, "\n".join([sentence(dice), *passage, sentence(dice)])) for i in (50, 51)]
    found = cut(spark, rows)
    assert found[51][1] == [1, 2, 3, 4] and not any(lines for i, (_, lines) in found.items() if i != 51)


def test_random_documents_lose_just_the_lines_of_common_blocks():
    dice = random.Random(6)
    for _ in range(500):
        later, earlier = ([dice.randrange(6) for _ in range(dice.randrange(15))] for _ in range(2))
        words = [5 * line for line in later]
        expected = set()
        for i in range(len(later)):
            for k in range(i + 1, len(later) + 1):
                if sum(words[i:k]) >= 20 and any(later[i:k] == earlier[j : j + k - i] for j in range(len(earlier))):
                    expected.update(range(i, k))
        found = line_dedup.repeated_block_lines(later, earlier, words)
        assert {i for i in found if words[i]} == {i for i in expected if words[i]}


def test_odd_documents_keep_their_rows_and_columns(spark):
    long_line = " ".join(f"word{i}" for i in range(30))
    rows = [*enumerate(ODD_TEXTS), (None, long_line), (40, long_line), (40, long_line), (41, long_line)]
    docs = odd_documents(spark, rows)
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "deleted_lines"]
    by_id = [(r["doc_id"], r["text"]) for r in found.collect()]
    assert len(by_id) == len(rows)
    assert by_id.count((40, long_line)) == 2 and (41, "") in by_id and (None, long_line) in by_id
    assert line_dedup.without_repeated_lines(odd_documents(spark, [])).count() == 0
