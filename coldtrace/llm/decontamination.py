"""Documents that contain benchmark items, exactly or with edits.

Both sides become sequences of words.  A random walk over a sequence repeats or
passes on each word by a random bit of that word and step, which turns a small
edit distance into a small Hamming distance.  Items and all windows of their
size in the documents are walked with the same bits, and a few sampled steps
form a signature; windows that share a signature with an item in any of
``REPEATS`` repetitions are compared with it word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.chunks import groups

WORD = re.compile(r"[^\W_]+")
MAX_EDITS = 0.2  # of an item's words
REPEATS, SAMPLED = 32, 3
PAIR_TABLE = 1 << 22
BLOCK_CHARS = 20_000_000  # benchmark text that one pass over the documents holds


def best_distance(item: np.ndarray, words: np.ndarray) -> int:
    """Smallest edit distance between the item and any stretch of ``words``."""
    row, steps = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
    for word in item:
        new = np.concatenate((row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (words != word))))
        row = np.minimum.accumulate(new - steps) + steps  # insertions
    return int(row.min())


class ItemIndex:
    """Signatures of benchmark items, by size of item.

    Items without any word are left out.  ``recall`` of passages at the edit
    limit depends on ``repeats``; exact copies are always found.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS, repeats: int = REPEATS, seed: int = 7):
        self.max_edits = max_edits
        known: dict[str, int] = {}
        split = [(i, [known.setdefault(w, len(known) + 1) for w in WORD.findall((t or "").lower())]) for i, t in items]
        self.known, self.items = known, [(i, np.array(w, np.int32)) for i, w in split if w]
        longest = max((len(w) for _, w in self.items), default=0)
        # Neighbouring words of items, as a table of hashes.
        self.pairs = np.zeros(PAIR_TABLE, bool)
        for _, words in self.items:
            self.pairs[self.pair_hashes(words)] = True
        random = np.random.default_rng(seed)
        # Walk bits of each repetition: whether step j passes on, for each word; 0 is any word that no item has.
        self.moves = random.integers(0, 2, (repeats, max(1, math.ceil(1.5 * longest)), len(known) + 1), dtype=np.uint8)
        classes = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            classes[int(math.log(len(words), 1.25))].append(k)
        self.classes = []
        for members in classes.values():
            sizes = [len(self.items[k][1]) for k in members]
            low, high = min(sizes), max(sizes)
            steps = [np.sort(random.choice(span, min(SAMPLED, span), replace=False)) for span in [max(1, int(1.3 * low))] * repeats]
            flat = np.concatenate([np.append(self.items[k][1], np.zeros(high, np.int32)) for k in members])
            starts = np.cumsum([0, *(s + high for s in sizes[:-1])])
            tables = []
            for r in range(repeats):
                signs = self.signatures(flat, starts, r, steps[r])
                order = np.argsort(signs, kind="stable")
                tables.append((signs[order], np.array(members)[order]))
            # An edit breaks at most two pairs, so a match keeps at least so many.
            kept = min(s - 1 - 2 * self.edits(s) for s in sizes)
            self.classes.append((high + self.edits(high), kept, steps, tables))

    @staticmethod
    def pair_hashes(words: np.ndarray) -> np.ndarray:
        return (words[:-1].astype(np.int64) * 1_000_003 + words[1:]) % PAIR_TABLE

    def edits(self, size: int) -> int:
        return int(self.max_edits * size)

    def signatures(self, words: np.ndarray, starts: np.ndarray, repeat: int, steps: np.ndarray) -> np.ndarray:
        """Sampled steps of the walks that begin at ``starts``, as one number each."""
        at, out, moves = starts.copy(), np.zeros(len(starts), np.int64), self.moves[repeat]
        wanted = set(steps.tolist())
        for j in range(int(steps[-1]) + 1):
            here = words[np.minimum(at, len(words) - 1)]
            if j in wanted:
                out = out * 1_000_003 + here
            at += moves[j, here]
        return out

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """For each text the items it contains: item id, edit distance, number of the item's words."""
        get = self.known.get
        split = [np.array([get(w, 0) for w in WORD.findall(t.lower())] if t else [], np.int32) for t in texts]
        ends = np.cumsum([len(w) for w in split])
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        if not self.items or not len(ends) or not ends[-1]:
            return [[] for _ in texts]
        words = np.concatenate(split)
        seen = np.concatenate(([0], np.cumsum(self.pairs[self.pair_hashes(words)] & (words[:-1] > 0) & (words[1:] > 0)), [0]))
        seen[-1] = seen[-2]
        for span, kept, steps, tables in self.classes:
            # A window with fewer pairs than a match must keep cannot match.
            starts = np.flatnonzero(seen[np.minimum(np.arange(len(words)) + span, len(words))] - seen[:-1] >= kept)
            hits = set()
            for r, (signs, members) in enumerate(tables if len(starts) else ()):
                mine = self.signatures(words, starts, r, steps[r])
                first, last = np.searchsorted(signs, mine, "left"), np.searchsorted(signs, mine, "right")
                for n in np.flatnonzero(last > first):
                    hits.update((int(k), int(starts[n])) for k in members[first[n] : last[n]])
            self._verify(sorted(hits), words, ends, found)
        return [[(self.items[k][0], d, len(self.items[k][1])) for k, d in sorted(f.items())] for f in found]

    def _verify(self, hits: list[tuple[int, int]], words: np.ndarray, ends: np.ndarray, found: list[dict]) -> None:
        """Keep the hits whose neighbourhood holds the item within the edit limit."""
        at = 0
        while at < len(hits):
            k, first = hits[at]
            item = self.items[k][1]
            size, spare = len(item), self.edits(len(item))
            doc, last = int(np.searchsorted(ends, first, "right")), first
            while at < len(hits) and hits[at][0] == k and hits[at][1] - last <= size and hits[at][1] < ends[doc]:
                last = hits[at][1]
                at += 1
            begin = max(first - size, int(ends[doc - 1]) if doc else 0)
            distance = best_distance(item, words[begin : min(last + 2 * size + spare, int(ends[doc]))])
            if distance <= spare and distance <= found[doc].get(k, distance):
                found[doc][k] = distance


def item_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark items (item_id, text) in blocks of bounded size.

    Benchmarks are small, so one block is usual; a larger one costs a pass over
    the documents for each block.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // chars) or 1
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()]


def find_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Benchmark items found in the documents.

    Returns ``doc_id``, ``item_id``, ``distance`` (words edited) and ``n_words``
    (of the item), one row for each document row and item that it contains.
    Null and empty texts and items contain and match nothing.
    """
    parts = []
    for block in item_blocks(benchmark):
        def find(batches: Iterator[pa.RecordBatch], items: list = block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, max_edits)
            rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
            for some in groups(rows, lambda r: len(r[1] or ""), 2_000_000):
                hits = [(d, *hit) for (d, _), hits in zip(some, index.find([t for _, t in some]), strict=True) for hit in hits]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*hits, strict=True)], names=["doc_id", "item_id", "distance", "n_words"])

        parts.append(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, distance long, n_words long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``documents``, with all their columns, that contain no benchmark item."""
    place = documents.columns.index("text")
    for block in item_blocks(benchmark):
        def keep(batches: Iterator[pa.RecordBatch], items: list = block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, max_edits)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    some = batch.slice(at, 500)
                    yield some.filter(pa.array([not hits for hits in index.find(some.column(place).to_pylist())], pa.bool_()))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
