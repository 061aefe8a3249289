"""The Merkle manifest against a plain recursive definition."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from deskware.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _grown(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and the siblings of each leaf on the way up."""
    beside: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def _expected(rows: list[tuple]) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_grown([_leaf(r) for r in own])))
    root, above = _grown([subroot for _, subroot, _ in trees])
    return {(row[0], _leaf(row)): (subroot, root, _hash(*beside[i], *above[t]))
            for t, (own, subroot, beside) in enumerate(trees) for i, row in enumerate(own)}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_digests_follow_the_definition(spark, levels):
    # With few levels at a time, even small trees take several rounds.
    rows = [(i, "big", f"line {i}\nend") for i in range(29)] + [(100 + i, f"s{i}", "x") for i in range(11)]
    rows += [(200, None, None), (201, None, "é\n"), (202, "", ""), (None, "big", "no id"), (7, "big", "again"), (7, "big", "again")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, leaf string")
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.manifest(docs, FIELDS, claims={"text": changed}, levels=levels).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    texts = {(r[0], _leaf(r)): r[2] for r in rows}
    for r in got:
        if (r.doc_id, r.leaf) != (7, _leaf((7, "big", "again"))):  # equal leaves have proofs of their own
            assert (r.subroot, r.root, r.proof_sha256) == expected[r.doc_id, r.leaf]
        tampered = r.doc_id is not None and r.doc_id % 2 == 0 and "\n" in (texts[r.doc_id, r.leaf] or "")
        assert r.verified == (not tampered) == (r.folded_root == r.root)


def test_a_lone_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.createDataFrame([(1, None, "only")], "doc_id long, source string, text string")
    row = manifest.manifest(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf((1, None, "only"))
    assert row.proof_sha256 == _hash() and row.verified
    assert manifest.manifest(docs.limit(0), FIELDS).count() == 0


def test_folding_resumes_before_the_replaced_child():
    parent = manifest.Parent([b"a", b"b", b"c"])
    assert parent.folded(1, b"x").decode() == _hash("axc") and parent.folded(1, b"b") == parent.digest
