"""The manifest against a plain tree, on made-up rows with nulls, repeated rows and trees of one leaf."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskdesk.llm.manifest import build_manifest, folded, leaf_hash, proof_digest

ROWS = [(i * 7 % 101, None if i % 11 == 0 else "abc"[i % 3]) for i in range(101)] + [
    (5, "only"), (None, "a"), (3, "a"), (3, "a")]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def _tree(nodes, fanout):
    """Root, and for each leaf the (left, right) siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, range(len(at))):
            first = at[i] // fanout * fanout
            run = nodes[first:first + fanout]
            proof.append(("".join(run[:at[i] - first]), "".join(run[at[i] - first + 1:])))
            at[i] //= fanout
        nodes = [_hash(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def leaves(spark):
    rows = spark.createDataFrame(ROWS, "id long, tree string").withColumn("root", F.lit("own"))
    return rows.withColumn("leaf", leaf_hash(F.col("id"), F.col("tree")))


@pytest.mark.parametrize("fanout,height", [(2, 2), (3, 2), (2, 10)])
def test_equals_a_plain_tree(leaves, fanout, height):
    found = build_manifest(leaves, "tree", "id", fanout, height)
    got = found.withColumns({"again": folded(F.col("leaf"), F.col("proof")), "digest": proof_digest(F.col("proof"))}).collect()
    names = sorted({t for _, t in ROWS}, key=lambda t: (t is not None, t or ""))
    in_order = {t: sorted((i is not None, i or 0, _hash(_value(i) + _value(t))) for i, u in ROWS if u == t) for t in names}
    trees = [_tree([leaf for *_, leaf in in_order[t]], fanout) for t in names]
    root, above = _tree([subroot for subroot, _ in trees], fanout)
    want = sorted((leaf, subroot, root, proof + up) for t, (subroot, proofs), up in zip(names, trees, above)
                  for (*_, leaf), proof in zip(in_order[t], proofs))
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got) == want
    assert all(r["again"] == root for r in got)
    assert all(r["digest"] == _hash(*[x for s in r["proof"] for x in s]) for r in got)


def test_a_changed_row_shows(leaves):
    found = build_manifest(leaves, "tree", "id", height=3)
    changed = leaf_hash(F.col("id") + 1, F.col("tree"))
    wrong = found.where("id is not null").where(folded(changed, F.col("proof")) == F.col("root"))
    assert wrong.count() == 0


def test_empty_and_single(leaves):
    assert build_manifest(leaves.where("false"), "tree", "id").count() == 0
    only = build_manifest(leaves.where("tree = 'only'"), "tree", "id").collect()
    assert [(r["subroot"], r["root"], r["proof"]) for r in only] == [(only[0]["leaf"], only[0]["leaf"], [])]
