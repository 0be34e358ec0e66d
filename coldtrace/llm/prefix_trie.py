"""Totals over the trie of conversation prefixes, by van Emde Boas recursion.

A trie of conversations has a node for every distinct sequence of first turns.
Long conversations make it deep, so it is not walked turn by turn.  All
sequences are cut at half their greatest depth; the prefix above the cut gets a
name, the part above it forms the upper trie, and the parts below it form a
forest under each name.  Both halves are cut again in the same way, all pieces
of one size in one Spark job, until they are single turns.  On the way back the
totals of the lower tries are grafted onto the nodes above them, again one job
for each size.  A trie of depth d takes about 2 log2(d) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.positions import numbered
from coldtrace.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["node", "depth"]


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def turn_digest(role: str = "role", text: str = "text") -> Column:
    """Digest of a turn; null counts as empty, and the role's length keeps role and text apart."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return _digest(F.length(role).cast("string"), F.lit(":"), role, text)


def _named_prefixes(turns: DataFrame, ids: DataFrame, sizes: list[int]) -> DataFrame:
    """``conv_id``, ``depth``, ``name`` and ``words`` of the last turn for every prefix; equal prefixes have equal names.

    ``turns`` has conv_id, position, digest and words.
    """
    blocks = {1: turns.select("conv_id", F.col("position").alias("block"), "digest")}
    for size in sizes[1:]:
        half = lambda odd: F.max(F.when(F.col("block") % 2 == odd, F.col("digest")))
        pairs = blocks[size // 2].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(half(0).alias("a"), half(1).alias("b"))
        pairs = pairs.where("a is not null and b is not null").select("conv_id", "block", _digest(F.col("a"), F.col("b")).alias("digest"))
        blocks[size] = materialize(pairs, "prefix-blocks")
    names = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit("")).alias("name"))
    for size in reversed(sizes):
        # The piece from a cut to the next one, half as deep as the pieces before.
        lower = blocks[size].where("block % 2 = 0").select("conv_id", (F.col("block") * size).alias("depth"), "digest")
        cut = lower.join(names, ["conv_id", "depth"]).select("conv_id", (F.col("depth") + size).alias("depth"), _digest(F.col("name"), F.col("digest")).alias("name"))
        names = names.unionByName(materialize(cut, "prefix-names"))
    words = turns.select("conv_id", (F.col("position") + 1).alias("depth"), "words")
    return materialize(names.join(words, ["conv_id", "depth"], "left"), "prefix-names")


def _grafted(values: DataFrame, paths: DataFrame, sizes: list[int]) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every node.

    ``values`` holds a row for each node, ``paths`` the node of every depth of
    each conversation.  In the round of a size, the nodes at its cuts hand their
    totals to all nodes of the piece above, so no total is handed on twice.
    """
    parts = values.select(*NODE, "leaves", "saved")
    totals = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    for size in sizes:
        roots = parts.where(F.col("depth") % (2 * size) == size).groupBy(*NODE).agg(*totals)
        roots = roots.select(F.col("node").alias("conv_id"), (F.floor(F.col("depth") / size) - 1).alias("piece"), "leaves", "saved")
        above = paths.select("conv_id", *NODE, F.floor(F.col("depth") / size).alias("piece")).where("piece % 2 = 0")
        grafts = above.join(roots, ["conv_id", "piece"]).groupBy(*NODE).agg(*totals)
        parts = parts.unionByName(materialize(grafts, "trie-totals"))
    return parts.groupBy(*NODE).agg(*totals)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal nodes in a batch, with its ids as text."""
    for b in batches:
        node, depth, ids = (b.column(k).to_pylist() for k in range(3))
        starts = [k for k in range(len(ids)) if not k or (node[k], depth[k]) != (node[k - 1], depth[k - 1])]
        texts = [",".join(map(str, ids[a:z])) for a, z in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_pydict({"node": [node[k] for k in starts], "depth": [depth[k] for k in starts], "first": [ids[k] for k in starts], "ids": texts})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose rows come one after another."""
    at, digest = None, None
    for b in batches:
        done: list[tuple[int, int, str]] = []
        for node, depth, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(3).to_pylist(), strict=True):
            if (node, depth) == at:
                digest.update(b"," + ids.encode())
                continue
            if at is not None:
                done.append((*at, digest.hexdigest()))
            at, digest = (node, depth), hashlib.sha256(ids.encode())
        yield _as_batch(done)
    if at is not None:
        yield _as_batch([(*at, digest.hexdigest())])


def _as_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["node", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined where they lie after a sort of the whole table; the task that
    hashes a node then takes long texts, one after another, instead of its ids.
    """
    order = [*NODE, "conv_id"]
    packed = ends.repartitionByRange(*order).sortWithinPartitions(*order).select(*order).mapInArrow(_packed, "node long, depth long, first long, ids string")
    return packed.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hashed, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first, and turns tied
    there by their content; null roles and texts count as empty.  Rows without
    conv_id are left out, other columns are not read.  ``members`` (conv_id)
    names conversations that count although they may have no turn.

    Each node is known by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``.  The other columns are ``parent_conv_id`` (null for the
    root), ``n_convs`` that start with it, ``n_children``, ``n_leaves`` of its
    subtree, ``saved_tokens`` (words that need not be stored again when its
    subtree is shared) and ``ends_sha256`` of the ids that end at it.  Without
    any conversation there are no nodes.
    """
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_digest().alias("digest"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"),
    )
    placed = numbered(materialize(short, "turns"), "conv_id", ["turn", "digest"])
    ids = placed.select("conv_id") if members is None else placed.select("conv_id").unionByName(members.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = materialize(ids.distinct(), "conversations")
    summary = placed.agg(F.max("position").alias("last")).first()
    smallest = ids.agg(F.min("conv_id").alias("id")).first()["id"]
    deepest = 0 if summary["last"] is None else summary["last"] + 1
    sizes = [2**k for k in range(deepest.bit_length())]

    prefixes = _named_prefixes(placed, ids, sizes)
    nodes = prefixes.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    nodes = materialize(nodes, "trie-nodes")
    # Every conversation passes the root, so it is not joined.
    paths = prefixes.where("depth > 0").join(nodes.where("depth > 0").select("depth", "name", "node"), ["depth", "name"]).select("conv_id", "depth", "node")
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(smallest).cast("long").alias("node"))
    paths = materialize(paths.unionByName(root), "trie-paths")

    up = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = materialize(nodes.join(up, NODE, "left").select(*NODE, "n_convs", "words", "parent_conv_id"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved"))
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("end.node", "end.depth", "conv_id")
    out = nodes.join(_grafted(own, paths, sizes), NODE).join(end_digests(ends), NODE, "left")
    return out.select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
