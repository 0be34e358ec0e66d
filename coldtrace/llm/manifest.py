"""Merkle manifest of a dataset, storing only every second level.

Every row is a leaf; 16 consecutive nodes of a source have their hash as parent,
until one node, the source's sub-root, is left, and the sub-roots have the root
above them in the same way.  Only every second level is stored.  To prove that a
row belongs to the root, the 256 stored descendants of a stored node are read
together, the level between them is computed again, the siblings of every
descendant are handed out, and the level is forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.positions import numbered
from coldtrace.session import materialize

RUN = 16
BLOCK = RUN * RUN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before string, after string>>"


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values: each as its byte count, a colon and its text, or a dash for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _runs(digests: Column) -> Column:
    """The parents of up to 256 consecutive nodes."""
    firsts = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(firsts, lambda k: _hash(F.slice(digests, k * RUN + 1, F.lit(RUN))))


def _blocks(level: DataFrame, *more: str) -> DataFrame:
    """The nodes of each aligned subtree in one row, with the digests of the level that is not stored.

    ``levels`` is how many levels the subtree has: none for a tree of one node,
    one if a single run is all there is.
    """
    nodes = F.array_sort(F.collect_list(F.struct("position", "digest", *more)))
    rows = level.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(nodes.alias("nodes"))
    rows = rows.withColumn("low", F.col("nodes.digest"))
    alone = F.col("block") == 0
    levels = F.when(alone & (F.size("low") == 1), 0).when(alone & (F.size("low") <= RUN), 1).otherwise(2)
    return rows.select("tree", "block", "nodes", "low", levels.alias("levels")).withColumn("middle", _runs(F.col("low")))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every second level of the trees in ``leaves`` (tree, position, digest), up to one node a tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("position").alias("last")).first()["last"] or 0) > 0:
        blocks = _blocks(levels[-1])
        top = F.when(F.col("levels") == 0, F.col("low")[0]).when(F.col("levels") == 1, F.col("middle")[0]).otherwise(_hash(F.col("middle")))
        levels.append(materialize(blocks.select("tree", F.col("block").alias("position"), top.alias("digest")), "manifest-level"))
    return levels


def _beside(digests: Column, at: Column) -> Column:
    """The digests before and after place ``at`` in its run, joined."""
    first = at - at % RUN
    before = F.array_join(F.slice(digests, first + 1, at % RUN), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(digests, at + 2, RUN - 1 - at % RUN), "").alias("after"))


def with_siblings(levels: list[DataFrame], above: DataFrame, *more: str) -> DataFrame:
    """The lowest of ``levels`` with the siblings on each node's way up, lowest first.

    ``above`` has, for each tree, the digest of its ``top`` and the siblings on the way from there.
    """
    out = above.select("tree", "top", F.lit(0).cast("long").alias("block"), F.col("siblings").alias("up"))
    for level in reversed(levels[:-1] or levels):
        # One node a tree on top: its block is the tree's own.
        extra = more if level is levels[0] else ()
        rows = _blocks(level, *extra).join(out.select("tree", "top", "block", "up"), ["tree", "block"])
        rows = rows.select("tree", "top", "low", "middle", "levels", "up", F.posexplode("nodes").alias("at", "node"))
        own = F.when(F.col("levels") == 0, F.array().cast(SIBLINGS)).when(F.col("levels") == 1, F.array(_beside(F.col("low"), F.col("at"))))
        own = own.otherwise(F.array(_beside(F.col("low"), F.col("at")), _beside(F.col("middle"), F.floor(F.col("at") / RUN).cast("int"))))
        out = rows.select("tree", "top", F.col("node.position").alias("block"), "node.digest", *[f"node.{c}" for c in extra], F.concat(own, F.col("up")).alias("up"))
    return out.withColumnRenamed("up", "siblings")


def fold(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def joined_siblings(siblings: str = "siblings") -> Column:
    """All siblings of a leaf as one text, level by level and left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "")


def prove(rows: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``siblings`` for each row of ``rows`` (doc_id, source, leaf).

    ``siblings`` holds, from the leaf up, the digests ``before`` and ``after`` the
    node in its run; ``fold`` gives the root from them.  Columns named in ``more``
    are kept.  A source's rows are in the order of doc_id, null first, and equal
    ids in that of their leaves; rows without source form a tree of their own,
    the first.  Every row counts, repeated ones too.  An empty table has no root
    and gives no rows.
    """
    # A text that sorts like the source, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), *more)
    levels = stored_levels(numbered(materialize(leaves, "manifest-leaves"), "tree", ["doc_id", "digest"]))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = stored_levels(numbered(subroots, "tree", ["name"]))
    top = sources[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    start = sources[-1].select("tree", root.alias("top"), F.array().cast(SIBLINGS).alias("siblings"))
    above = with_siblings(sources, start, "name").select(F.col("name").alias("tree"), F.col("digest").alias("top"), "siblings")
    proven = with_siblings(levels, materialize(above, "manifest-sources"), "doc_id", *more)
    return proven.select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"), "siblings", *more)
