"""The manifest's digests and proofs against a tree hashed node by node.

Rows are made up for the tests.
"""

import hashlib
import os
import sys
from collections import defaultdict

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from coldtrace.llm.manifest import FIELDS, fold, joined_siblings, leaf_digest, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree_by_hand(nodes):
    """The top of a tree, and each leaf's siblings as one text."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            siblings[k] += "".join(nodes[p // 16 * 16 : p] + nodes[p + 1 : p // 16 * 16 + 16])
        nodes, at = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], siblings


def manifest_by_hand(rows):
    """Sorted (doc_id, leaf, subroot, root, digest of the siblings) of every row."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0] or 0, leaf_by_hand(r)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, above = tree_by_hand([trees[s][0] for s in names])
    out = []
    for s, up in zip(names, above, strict=True):
        for (known, doc_id, leaf), own in zip(sorted(sources[s]), trees[s][1], strict=True):
            out.append((doc_id if known else None, leaf, trees[s][0], root, digest(own + up)))
    return sorted(out, key=str)


def made_up_rows():
    sizes = {"one": 1, "run": 16, "more": 17, "block": 256, "past": 257, "hot": 5000, None: 3, "": 2, "é": 40}
    rows = [(k, s, None if k % 5 else "en", k, None if k % 11 == 3 else f"Text é {k}", "t", 7) for s, n in sizes.items() for k in range(n)]
    return [*rows, (4, "run", None, None, "", None, None), (4, "run", None, None, "", None, None), (None, "run", None, None, None, None, None)]


@pytest.mark.parametrize("rows", [made_up_rows(), made_up_rows()[:1], [(k, f"s{k:03}", None, 1, "t", None, None) for k in range(300)]])
def test_every_proof_equals_the_tree_hashed_by_hand(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(5).select(*FIELDS, leaf_digest(*FIELDS).alias("leaf"), "lang")
    proofs = prove(leaves.select("doc_id", "source", "leaf"))
    from pyspark.sql import functions as F

    got = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(joined_siblings(), 256), fold("leaf"), fold(F.sha2("leaf", 256))).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == manifest_by_hand(rows)
    assert all(r[5] == r.root != r[6] for r in got if len(rows) > 1)


def test_an_empty_table_gives_no_proofs(spark):
    empty = spark.createDataFrame([], SCHEMA).select("doc_id", "source", leaf_digest(*FIELDS).alias("leaf"))
    assert prove(empty).collect() == []
