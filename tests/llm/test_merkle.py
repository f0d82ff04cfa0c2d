import hashlib

import pytest

from fareflow.llm import merkle
from tests.llm.odd_documents import ODD_TEXTS, odd_documents

FIELDS = ("doc_id", "source", "text")


def joint(*hashes):
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def record(*values):
    return joint(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(nodes):
    """Builds the tree level by level; a proof is the hashes before and after the path."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    before, after = (nodes[run.start : at], nodes[at + 1 : run.stop])
                    proofs[leaf].append(("".join(before), "".join(after)))
        nodes = [joint(*(nodes[at] for at in run)) for run in runs]
        under = [[leaf for at in run for leaf in under[at]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    """``doc_id`` to leaf, subroot, root and proof."""
    trees, found = {}, {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [root_and_proofs([record(*row) for row in trees[source]]) for source in order]
    root, above = root_and_proofs([subroot for subroot, _ in built])
    for source, (subroot, proofs), upper in zip(order, built, above):
        for row, proof in zip(trees[source], proofs):
            found[row[0]] = (record(*row), subroot, root, proof + upper)
    return found


@pytest.mark.parametrize("builder_height", [1, 3])
def test_proofs_match_a_tree_built_level_by_level(spark, tmp_path, builder_height):
    """One source has most records, so its tree takes three tiers of small builders."""
    rows = [(i, None if i % 50 == 0 else "hot" if i % 4 else f"source {i % 19} é", f"text {i}") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    merkle.write_manifest(docs, str(tmp_path / "m"), FIELDS, builder_height=builder_height)
    found = merkle.verify(docs, str(tmp_path / "m"), FIELDS, builder_height=builder_height).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["proof"]]) for r in found} == expected(rows)


def test_changed_missing_and_unknown_records_are_not_verified(spark, tmp_path):
    rows = [(i, "s", f"text {i}") for i in range(40)]
    schema = "doc_id long, source string, text string"
    merkle.write_manifest(spark.createDataFrame(rows, schema), str(tmp_path / "m"), FIELDS)
    now = [(i, s, "changed" if i == 7 else t) for i, s, t in rows if i != 9] + [(99, "s", "new"), (98, "elsewhere", "new")]
    found = {r["doc_id"]: r for r in merkle.verify(spark.createDataFrame(now, schema), str(tmp_path / "m"), FIELDS).collect()}
    assert {i for i, r in found.items() if not r["verified"]} == {7, 9, 98, 99}
    assert found[7]["folded_root"] != found[7]["root"] and found[9]["folded_root"] is None
    assert found[99]["leaf"] is None and found[99]["proof"] is None and found[98]["root"] is None


def test_odd_records(spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5]), (5, "same id"), (None, "null id")]
    docs = odd_documents(spark, rows)
    merkle.write_manifest(docs, str(tmp_path / "m"), docs.columns)
    found = merkle.verify(docs, str(tmp_path / "m"), docs.columns).collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)


def test_no_records(spark, tmp_path):
    docs = odd_documents(spark, [])
    merkle.write_manifest(docs, str(tmp_path / "m"), FIELDS)
    assert merkle.verify(docs, str(tmp_path / "m"), FIELDS).count() == 0
