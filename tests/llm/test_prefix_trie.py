"""The trie of conversation prefixes against one built turn by turn.

Chat turns are made up for the tests.
"""

import hashlib
import os
import random
import re
import sys
from collections import defaultdict

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from coldtrace.llm.positions import numbered
from coldtrace.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def trie_by_hand(rows, members=()):
    """(conv_id, depth) -> the other columns."""
    turns = defaultdict(list)
    for c in members:
        turns[c] = []
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    having = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            having[path[:d]].append(c)
    out = {}
    for prefix, convs in having.items():
        below = [p for p in having if p[: len(prefix)] == prefix]
        saved = sum((len(having[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in having) for p in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(prefix))
        out[min(convs), len(prefix)] = (
            min(having[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def found(df):
    rows = df.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def made_up_turns(seed=3):
    rng = random.Random(seed)
    rows = []
    for c in range(60):
        for t in range(rng.choice((1, 2, 3, 5, 9, 17))):
            rows.append((c, t * 10, rng.choice(("user", "assistant")), rng.choice(("a b", "c")) if t < 4 else f"x {t}", 1, "n"))
    rows += [(70, None, None, None, None, None), (70, 1, "", "a b", None, None), (71, 5, "user", "y " * 5000, None, None), (None, 1, "user", "lost", None, None)]
    rows += [(80, 1, "user", "tied"), (80, 1, "user", "other"), (80, 1, "user", "tied")]
    return [r if len(r) == 6 else (*r, None, None) for r in rows]


@pytest.mark.parametrize("parts", [1, 7])
def test_every_node_equals_the_trie_built_by_hand(spark, parts):
    rows = made_up_turns()
    # Tied turns are ordered by content, here by digest; equal texts keep the comparison simple.
    rows = [r for r in rows if not (r[0] == 80 and r[3] == "other")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    members = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    assert found(prefix_trie(df, members)) == trie_by_hand(rows, (500, 3))


def test_tied_turns_give_one_order_whatever_the_input_order(spark):
    rows = [(c, 1, "user", t, None, None) for c in (1, 2) for t in (("p", "q", "r") if c == 1 else ("r", "q", "p"))]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA)))[1, 3][1] == 2


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    turnless = prefix_trie(empty, spark.createDataFrame([(4,), (9,)], "conv_id long"))
    assert found(turnless) == trie_by_hand([], (4, 9))


def test_a_group_that_spans_all_tasks_is_numbered_through(spark):
    rows = spark.range(5000).selectExpr("if(id < 4000, 'hot', concat('g', id % 7)) AS g", "5000 - id AS v")
    got = numbered(rows.repartition(8), "g", ["v"]).collect()
    places = defaultdict(list)
    for r in got:
        places[r.g].append((r.v, r.position))
    assert len(got) == 5000
    assert all([p for _, p in sorted(ps)] == list(range(len(ps))) for ps in places.values())
