"""Language-model scores from a probabilistic suffix tree over words.

The root holds the share of every word of the training texts.  Below it are
contexts of one and more preceding words, kept only where what follows them
differs enough from what follows the shorter context.  A word is scored by the
longest kept context that precedes it; each distribution is discounted and
leaves the rest to its parent, so every word has a probability.

Words and runs of words are named by 64-bit keys.  The logarithm of a text's
probability is a sum of one weight for each run of words in it, so the model is
a table of weights.  Tasks look the most frequent runs up in memory, at most a
fixed number of them; the others are looked up in groups of keys, and as each is
rare, none of them makes a large group.  A filter of fixed size spares most runs
without a weight the second look-up; when it is full, it only spares fewer.

Most runs of words occur once or twice, and all must be counted to find the
others.  To keep that small, the most frequent words have short numbers while
runs are counted, and tasks send their counts as sorted, compressed blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.llm.chunks import groups
from coldtrace.session import materialize

END = b""  # ends every text; no word is empty
LEAST_SEEN = 3  # a run of words seen less often is left to the shorter context
DEPTH = 2  # words in the longest context
DISCOUNT = 0.75
DIVERGENCE = 10.0  # nats that a context must save over its parent on the training texts
HELD = 3_000_000  # most weights that a task holds in memory
HELD_SHARE = 3e-7  # of all tokens; rarer runs are looked up by group, so that their part of the work is the same for any size
NUMBERED = 1_000_000  # words that have numbers while runs are counted; others are counted by their keys
NUMBER_BITS = 21  # so that three numbers fit a key
GROUP_TOKENS = 2_000_000  # of all texts, for each group in which runs are counted or looked up
FILTER_BITS = 22  # the filter has so many bits in its block numbers, and 64 bits in a block


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z as a-z and split at ASCII white space, and its end."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class SuffixTree:
    """Totals of the training texts; the weights are in a table."""

    total: int
    distinct: int
    discount: float

    def unknown(self) -> float:
        """Probability of a word that the training texts lack."""
        return self.discount * self.distinct / self.total if self.total else 1.0


def word_keys(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, their places in their texts, and the first word of each text."""
    from xxhash import xxh64_intdigest

    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    keys = np.fromiter(map(xxh64_intdigest, chain.from_iterable(texts)), np.uint64, int(sizes.sum()))
    return keys, np.arange(len(keys)) - np.repeat(starts, sizes), starts


def joined_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of a run of words from those of the run without its last and without its first word."""
    mixed = (context ^ context >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + shorter
    return mixed ^ mixed >> np.uint64(32)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``key``: three bits for each key, all in one block."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {FILTER_BITS + 6 * k}) & 63 as int))" for k in range(3))
    blocks = keys.select(F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("block"), F.expr(bits).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS, np.uint64)
    out[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be in the filter; true for all that are."""
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (keys >> np.uint64(FILTER_BITS) & low)
    for k in (1, 2):
        bits |= one << (keys >> np.uint64(FILTER_BITS + 6 * k) & low)
    return blocks[keys & np.uint64((1 << FILTER_BITS) - 1)] & bits == bits


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    return groups(rows, lambda r: len(r[1] or "") + 20, 8_000_000)


def count_words(documents: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word and of the end of text, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _texts(batches):
            found, n = np.unique(word_keys([tokens(t) for _, t in some])[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n": n})

    return documents.select("doc_id", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _least_count(counted: DataFrame, most: int) -> int:
    """The count from which on at most ``most`` rows have as high an ``n``."""
    least, held = 1 << 62, 0
    for n, rows in counted.groupBy("n").count().orderBy(F.desc("n")).collect():
        held += rows
        if held > most:
            break
        least = n
    return least


def numbered_words(words: DataFrame) -> np.ndarray:
    """Keys of the most frequent words, in the order of their numbers; number 0 stands for no word."""
    often = words.where(F.col("n") >= _least_count(words, NUMBERED)).select("key", "n").toArrow()
    return np.append(np.uint64(0), often["key"].to_numpy().view(np.uint64)[np.argsort(-often["n"].to_numpy(), kind="stable")])


def to_block(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit values in few bytes, best if the first is sorted: most bytes of its differences are 0."""
    values = np.stack([np.diff(columns[0], prepend=columns[0].dtype.type(0)).view(np.uint64), *(c.view(np.uint64) for c in columns[1:])])
    return pa.compress(values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def from_block(block: bytes, rows: int, columns: int) -> np.ndarray:
    """The columns that ``to_block`` took, as unsigned integers."""
    values = np.frombuffer(pa.decompress(block, rows * columns * 8, "zstd", asbytes=True), np.uint8).reshape(columns, 8, rows)
    values = values.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    values[0] = np.cumsum(values[0], dtype=np.uint64)
    return values


def to_blocks(group: np.ndarray, *columns: np.ndarray) -> dict[str, list]:
    """One block for each value of ``group``, with its number of rows; the order in a group stays."""
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    ends = np.append(starts, len(order))[1:]
    columns = [c[order] for c in columns]
    return {"group": found.astype(np.int64), "rows": ends - starts, "block": [to_block(*(c[i:j] for c in columns)) for i, j in zip(starts, ends, strict=True)]}


def _names(context: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """One name for each run: its words' numbers, or a key above all of these."""
    return np.where(context == 0, rest, joined_keys(context, rest) | np.uint64(1 << 63))


def count_runs(documents: DataFrame, length: int, shorter_runs: DataFrame, words: np.ndarray, n_groups: int) -> DataFrame:
    """Runs of ``length`` words seen at least LEAST_SEEN times.

    Returns ``key``, ``n``, and the keys of the run without its last word
    (``context``) and without its first (``shorter``).  Both are among
    ``shorter_runs``, as they are at least as frequent.  ``words`` are the
    numbered words, and ``n_groups`` is the number of groups to count in.

    A run is sent as two integers: 0 and the numbers of its words, or, if one
    of them has none, ``context`` and ``shorter``.
    """
    shared = documents.sparkSession.sparkContext.broadcast((key_filter(shorter_runs), words))
    sent = pa.schema({"group": pa.int64(), "rows": pa.int64(), "block": pa.binary()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, words = shared.value
        index = pd.Index(words[1:].view(np.int64))
        for some in _texts(batches):
            keys, place, _ = word_keys([tokens(t) for _, t in some])
            numbers = (index.get_indexer(keys.view(np.int64)) + 1).astype(np.uint64)
            for _ in range(length - 2):
                keys[1:] = joined_keys(keys[:-1], keys[1:])
            held = may_hold(frequent, keys)
            at = np.flatnonzero((place[1:] >= length - 1) & held[:-1] & held[1:]) + 1
            short, rest = np.full(len(at), length * NUMBER_BITS < 64), np.zeros(len(at), np.uint64)
            for back in reversed(range(length)):
                short &= numbers[at - back] > 0
                rest = rest << np.uint64(NUMBER_BITS) | numbers[at - back]
            context, rest = np.where(short, np.uint64(0), keys[at - 1]), np.where(short, rest, keys[at])
            names, first, n = np.unique(_names(context, rest), return_index=True, return_counts=True)
            group = (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_groups)
            yield pa.RecordBatch.from_pydict(to_blocks(group, rest[first], context[first], n), sent)

    def add_up(counts: pa.Table) -> pa.Table:
        rest, context, n = np.concatenate([from_block(b.as_py(), r.as_py(), 3) for b, r in zip(counts["block"], counts["rows"], strict=True)], axis=1)
        names = _names(context, rest)
        order = np.argsort(names, kind="stable")
        starts = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
        n = np.add.reduceat(n[order], starts)
        first, n = order[starts][n >= LEAST_SEEN], n[n >= LEAST_SEEN]
        context, rest = context[first], rest[first]
        short = context == 0
        parts = [shared.value[1][rest[short] >> np.uint64(NUMBER_BITS * k) & np.uint64((1 << NUMBER_BITS) - 1)] for k in reversed(range(length))] if short.any() else []
        while len(parts) > 2:
            parts = [joined_keys(a, b) for a, b in pairwise(parts)]
        if parts:
            context[short], rest[short] = parts
        return pa.table({"key": joined_keys(context, rest).view(np.int64), "context": context.view(np.int64), "shorter": rest.view(np.int64), "n": n.view(np.int64)})

    counts = documents.select("doc_id", "text").mapInArrow(count, "group long, rows long, block binary")
    return counts.groupBy("group").applyInArrow(add_up, "key long, context long, shorter long, n long")


def grow(runs: DataFrame, above: DataFrame, divergence: float = DIVERGENCE) -> DataFrame:
    """The next level of the tree, from counted runs and the level ``above`` (``key``, ``n`` and probability ``p``).

    Returns the runs with the probability ``p`` of their last word and, if their
    context is kept, the weight ``own`` that they add to the shorter context's.
    One run of each kept context also has the ``context``, its count ``size``
    and the weight ``passed`` of leaving a word to the parent.

    No word can join or follow the same run twice, so a group has at most as
    many rows as there are frequent words.
    """
    n, size, leaves, value, parent = (F.col(c) for c in ("n", "size", "leaves", "value", "parent"))
    above, same = above.select(F.col("key").alias("run"), F.col("n").alias("seen"), "p"), Window.partitionBy("context")
    values = runs.join(above, F.col("shorter") == F.col("run")).select("key", "context", "n", F.col("p").alias("parent"))
    values = values.join(above, F.col("context") == F.col("run")).select("key", "context", "n", "parent", F.col("seen").alias("size"))
    values = values.withColumns({"inside": F.sum(n).over(same), "leaves": 1 - (F.sum(n).over(same) - DISCOUNT * F.count("*").over(same)) / size, "first": F.min("key").over(same)})
    values = values.withColumn("value", (n - DISCOUNT) / size + leaves * parent)
    gain = F.sum(n * F.log(value / parent)).over(same) + (size - F.col("inside")) * F.log(F.greatest(leaves, F.lit(1e-12)))
    values = values.withColumn("passed", F.when(gain > divergence, F.log10(leaves)))
    passed, once = F.col("passed"), (F.col("key") == F.col("first")) & F.col("passed").isNotNull()
    return values.select("key", "n", F.when(passed.isNull(), parent).otherwise(value).alias("p"), (F.log10(value / parent) - passed).alias("own"), *(F.when(once, F.col(c)).alias(c) for c in ("context", "size", "passed")))


def fit(documents: DataFrame, depth: int = DEPTH) -> tuple[SuffixTree, DataFrame]:
    """The totals and the weights of the documents' model.

    A run of words has the weights ``own``, for its last word, and ``passed``,
    for the word after it; ``base`` is above 0 for single words alone.
    """
    counts = materialize(count_words(documents), "word-counts")
    total, distinct, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total = total or 0
    tree = SuffixTree(total, distinct, min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5)
    root, none = (F.col("n") - tree.discount) / max(1, total), F.lit(0.0)
    weights = counts.select("key", "n", F.log10(F.col("n") + 1).alias("base"), F.log10(root / tree.unknown()).alias("own"), none.alias("passed"))
    level = counts.where(F.col("n") >= LEAST_SEEN).withColumn("p", root)
    words = numbered_words(level)
    for length in range(2, depth + 2):
        level = materialize(grow(count_runs(documents, length, level, words, 1 + total // GROUP_TOKENS), level), "tree-level")
        weights = weights.unionByName(level.where("own is not null").select("key", "n", none.alias("base"), "own", none.alias("passed")))
        weights = weights.unionByName(level.where("passed is not null").select(F.col("context").alias("key"), F.col("size").alias("n"), none.alias("base"), none.alias("own"), "passed"))
    return tree, materialize(weights.groupBy("key").agg(F.max("n").alias("n"), *(F.sum(c).alias(c) for c in ("base", "own", "passed"))), "weights")


def score(documents: DataFrame, tree: SuffixTree, weights: DataFrame, depth: int = DEPTH) -> DataFrame:
    """log10 probability of every text, one row per input row.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (add-one
    estimate from single words) and ``score`` (the suffix tree's).  A null text
    counts as empty: only its end is scored.
    """
    least = max(_least_count(weights, HELD), math.ceil(HELD_SHARE * tree.total))
    n_groups = 1 + (documents.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * GROUP_TOKENS)
    weights = weights.select("key", "n", "base", (F.col("own") + F.col("passed")).alias("weight"))
    held = weights.where(F.col("n") >= least).select("key", "base", "weight").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast((key_filter(weights), pd.Index(held["key"].to_numpy()), *(np.append(held[c].to_numpy(), 0.0) for c in ("base", "weight"))))
    del held
    columns = {"batch": pa.int64(), "group": pa.int64(), "rows": pa.int64(), "block": pa.binary(), "doc_id": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64())}

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch of texts, the sums of the weights in memory, and blocks of the other runs' keys and texts."""
        (blocks, index, base, weight), batch = shared.value, TaskContext.get().partitionId() << 32
        for some in _texts(batches):
            keys, place, starts = word_keys([tokens(t) for _, t in some])
            sizes = np.diff(np.append(starts, len(keys)))
            sums, other, text = np.zeros((3, len(keys))), [], np.repeat(np.arange(len(some)), sizes)
            for length in range(1, depth + 2):
                if length > 1:
                    keys[1:] = joined_keys(keys[:-1], keys[1:])
                at = np.flatnonzero((place >= length - 1) & may_hold(blocks, keys))
                found = index.get_indexer(keys[at].view(np.int64))
                sums[:, at] += base[found] > 0, base[found], weight[found]
                other.append((keys[at[found < 0]], text[at[found < 0]]))
            names, text = (np.concatenate(x) for x in zip(*other, strict=True))
            order = np.argsort(names)
            asked = to_blocks((names[order] >> np.uint64(32)) % np.uint64(n_groups), names[order], text[order])
            own = {"group": [batch % n_groups], "rows": [len(some)], "block": [to_block(np.arange(len(some)), *np.add.reduceat(sums, starts, axis=1))]}
            rest = [None] * len(asked["rows"])
            rows = {"batch": [batch] * (1 + len(rest)), **{c: [*own[c], *asked[c]] for c in own}, "doc_id": [[d for d, _ in some], *rest], "n_tokens": [sizes, *rest]}
            yield pa.RecordBatch.from_pydict(rows, pa.schema(columns))
            batch += 1

    def look_up(asked: pa.Table, rare: pa.Table) -> pa.Table:
        """Replace the keys in each block by the sums of their weights, one for each text."""
        rare = rare.sort_by("key")
        keys = rare["key"].to_numpy()
        values = [np.append(rare[c].to_numpy(), 0.0) for c in ("base", "weight")]
        rows, out = asked.to_pylist(), []
        for r in rows:
            if r["doc_id"] is None:
                names, text = from_block(r["block"], r["rows"], 2).view(np.int64)
                at = np.searchsorted(keys, names)
                at[np.append(keys, 0)[at] != names] = len(keys)
                found, text = np.unique(text, return_inverse=True)
                base, weight = (v[at] for v in values)
                r |= {"rows": len(found), "block": to_block(found, *(np.bincount(text, v, len(found)) for v in (base > 0, base, weight)))}
            out.append(r)
        return pa.Table.from_pylist(out, pa.schema(columns)).drop_columns(["group"])

    def add_up(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        own = next(r for r in rows if r["doc_id"] is not None)
        sums = np.zeros((3, own["rows"]))
        for r in sorted(rows, key=lambda r: r["block"]):  # in the same order in each run
            text, *values = from_block(r["block"], r["rows"], 4)
            sums[:, text.astype(np.int64)] += np.stack(values).view(np.float64)
        return pa.table({"doc_id": pa.array(own["doc_id"], pa.int64()), "n_tokens": own["n_tokens"], "n_known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2]})

    # The runs that tasks do not hold: each is rare, so none makes a large group.
    asked = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(part, "batch long, group long, rows long, block binary, doc_id array<long>, n_tokens array<long>")
    rare = weights.where(F.col("n") < least).select(F.expr(f"shiftrightunsigned(key, 32) % {n_groups}").alias("group"), "key", "base", "weight")
    parts = asked.groupBy("group").cogroup(rare.groupBy("group")).applyInArrow(look_up, "batch long, rows long, block binary, doc_id array<long>, n_tokens array<long>")
    sums = parts.groupBy("batch").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base double, score double")
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tree.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(tree.total + tree.distinct + 1)).alias("base_score"),
        (F.col("score") + F.col("n_tokens") * math.log10(tree.unknown())).alias("score"),
    )


def held_out(doc_id: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from learning: one fold, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
