"""Remove passages that already stand in an earlier document, byte by byte.

Documents are taken in batches by ascending doc_id.  Every suffix of a batch is
known by the key of its first ``LENGTH`` bytes, and the sorted keys of a batch
form its suffix array.  A family of such arrays answers for all batches before:
a new batch is scanned against each level, then becomes a level itself, and
levels of about equal size merge, so there are only logarithmically many.  The
keys are dealt out over the cluster, with one family for each share of them.

Two steps keep most suffixes out of that.  Copies of a whole text are found by
a digest.  And each stretch of ``LENGTH`` bytes is represented by the smallest
hash of the grams in it, which equal stretches have in common: only stretches
whose smallest hash another document has too are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.chunks import groups
from coldtrace.llm.files import read_named, write_named
from coldtrace.session import materialize, work_dir

LENGTH, GRAM = 50, 24
BATCH_BYTES, SHARE_BYTES, LEAST_SHARES = 4_000_000, 64_000_000, 512
PIECE = 16_384  # bytes whose keys are made at once, to stay in the processor's cache
HASH_BYTES = 5  # of a gram's hash, beside its share; more hits cost time, not correctness
A, B, C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of strings from the keys of their two parts."""
    key = left * A + (right ^ (right >> np.uint64(31))) * B
    key ^= key >> np.uint64(29)
    key *= C
    key ^= key >> np.uint64(32)
    return key


class Batch:
    """The texts of one batch, end to end, and the keys of their stretches."""

    def __init__(self, body: bytes, sizes: np.ndarray, copied: np.ndarray):
        self.body, self.sizes = np.frombuffer(body, np.uint8), sizes
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        usable = np.where(copied, 0, np.maximum(sizes - LENGTH + 1, 0))
        self.places = np.repeat(self.starts, usable) + np.arange(usable.sum()) - np.repeat(np.cumsum(usable) - usable, usable)
        self.document = np.repeat(np.arange(len(sizes)), usable)
        self.grams = self._keys(GRAM)

    def _keys(self, length: int) -> np.ndarray:
        """Key of the ``length`` bytes at every place."""
        out = np.empty(max(0, len(self.body) - length + 1), np.uint64)
        for at in range(0, len(out), PIECE):
            body = self.body[at : at + PIECE + length - 1].astype(np.uint64)
            keys, size = _joined(body, np.full(len(body), A)), 1
            while 2 * size <= length:
                keys, size = _joined(keys[:-size], keys[size:]), 2 * size
            more = length - size
            out[at : at + PIECE] = _joined(keys[: len(keys) - more], keys[more:]) if more else keys
        return out

    def least_grams(self) -> np.ndarray:
        """The smallest gram hash of each stretch."""
        least, size, span = self.grams, 1, LENGTH - GRAM + 1
        while 2 * size <= span and size < len(least):
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        more = span - size
        return (np.minimum(least[: len(least) - more], least[more:]) if more else least)[self.places]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring stretches of a text with the same smallest gram: its hash, the text, and how many they are."""
        least = self.least_grams()
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(least)), bool), (least[1:] != least[:-1]) | (self.document[1:] != self.document[:-1]))))
        return least[new], self.document[new], np.diff(np.append(new, len(least)))

    def stretches(self, chosen: np.ndarray) -> np.ndarray:
        """Keys of the chosen stretches."""
        return self._keys(LENGTH)[self.places[chosen]]


def dealt(keys: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted different keys, by the share of the key space that they fall in."""
    keys = np.sort(keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    cuts = np.searchsorted(keys, np.array([(k << 64) // shares for k in range(1, shares)], np.uint64))
    for share, part in enumerate(np.split(keys, cuts)):
        if len(part):
            yield share, part


def inside(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Whether each key stands in the sorted level."""
    if not len(level):
        return np.zeros(len(keys), bool)
    return level[np.minimum(np.searchsorted(level, keys), len(level) - 1)] == keys


class SuffixFamily:
    """Sorted suffix keys of all batches so far, in levels of falling size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Whether an earlier batch has each of the sorted keys; then the new ones join the family."""
        seen = np.zeros(len(keys), bool)
        for level in self.levels:
            seen |= inside(keys, level)
        new = keys[~seen]
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate((self.levels.pop(), new)), kind="stable")
        self.levels.append(new)
        return seen


def _batches(documents: DataFrame) -> DataFrame:
    """Documents in batches by doc_id, stored: ids, sizes and digests of the texts, and the texts."""

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        first = TaskContext.get().partitionId() << 32
        # One text at a time leaves the Arrow batch; a whole batch of long ones would be held twice.
        texts = ((d.as_py(), t.as_py() or b"") for b in rows for d, t in zip(b.column(0), b.column(1).cast(pa.binary()), strict=True))
        for n, some in enumerate(groups(texts, lambda r: len(r[1]), BATCH_BYTES)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + n]),
                    pa.array([[d for d, _ in some]], pa.list_(pa.int64())),
                    pa.array([[len(t) for _, t in some]], pa.list_(pa.int64())),
                    pa.array([[hashlib.sha256(t).digest()[:16] for _, t in some]], pa.list_(pa.binary())),
                    pa.array([zstandard.ZstdCompressor(level=1).compress(b"".join(t for _, t in some))]),
                ],
                names=["batch", "doc_ids", "sizes", "digests", "body"],
            )

    schema = "batch long, doc_ids array<long>, sizes array<long>, digests array<binary>, body binary"
    return materialize(documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, schema), "text-batches")


def _deliver(answers: DataFrame, folder: str) -> str:
    """Write the answers (batch, share, data) to one file for each batch, which its task reads."""

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (r for b in rows for r in zip(*(b.column(k).to_pylist() for k in range(3)), strict=True))
        for batch, some in groupby(every, lambda r: r[0]):
            write_named(folder, str(batch), b"".join(data for _, _, data in some))
            yield pa.RecordBatch.from_pydict({"batch": [batch]})

    answers.repartition("batch").sortWithinPartitions("batch", "share").mapInArrow(write, "batch long").count()
    return folder


def _answered(folder: str, batch: int, n: int) -> np.ndarray:
    return np.frombuffer(read_named(folder, str(batch)) or bytes(n), np.uint8).astype(bool)


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text without the passages that a document with a smaller doc_id has too.

    Removes every byte covered by ``LENGTH`` bytes that also start somewhere in
    an earlier document; all are judged on the texts as given.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and the ``starts`` and ``ends`` of the runs (bytes), one row
    per input row.  A null text counts as empty, a null doc_id as the smallest,
    and of rows with one doc_id the first by text counts as the earlier.
    """
    stored, folder = _batches(documents), work_dir(documents.sparkSession, "repeated-text")
    size = stored.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    shares = max(LEAST_SHARES, size // SHARE_BYTES)

    # Copies of whole texts: all but the first.
    texts = materialize(stored.select("batch", F.posexplode("digests").alias("share", "digest")), "text-digests")
    first = texts.groupBy("digest").agg(F.min(F.struct("batch", "share")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(materialize(first, "first-texts"), "digest").where(F.struct("batch", "share") > F.col("first"))
    copies = _deliver(copies.select("batch", "share", F.to_binary(F.lpad(F.hex("share"), 16, "0"), F.lit("hex")).alias("data")), f"{folder}/copies")

    def load(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, np.ndarray, Batch]]:
        import zstandard

        for b in rows:
            for batch, doc_ids, sizes, body in zip(*(b.column(k).to_pylist() for k in range(4)), strict=True):
                copied = np.zeros(len(sizes), bool)
                copied[np.frombuffer(read_named(copies, str(batch)) or b"", ">i8")] = True
                yield batch, doc_ids, copied, Batch(zstandard.ZstdDecompressor().decompress(body) if sum(sizes) else b"", np.array(sizes, np.int64), copied)

    table = stored.select("batch", "doc_ids", "sizes", "body")
    dealt_schema = "share long, batch long, data binary"

    def row(share: int, batch: int, data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"share": [share], "batch": [batch], "data": [data]})

    # Smallest gram hashes that more than one batch has.
    def grams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, texts in load(rows):
            for share, keys in dealt(texts.runs()[0], shares):
                yield row(share, batch, _short(keys).tobytes())

    def common(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, some in _by_share(rows):
            parts = [np.frombuffer(data, f"V{HASH_BYTES}") for _, data in some]
            wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
            wide[:, :HASH_BYTES] = np.frombuffer(b"".join(data for _, data in some), np.uint8).reshape(-1, HASH_BYTES)
            keys = wide.view("<u8").ravel()
            _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
            flags = (n[at] > 1).astype(np.uint8)
            for (batch, _), mine in zip(some, np.split(flags, np.cumsum([len(p) for p in parts])[:-1]), strict=True):
                yield row(share, batch, mine.tobytes())

    spread = lambda df: df.repartition("share").sortWithinPartitions("share", "batch")
    common_grams = _deliver(spread(table.mapInArrow(grams, dealt_schema)).mapInArrow(common, dealt_schema).select("batch", "share", "data"), f"{folder}/grams")

    def candidates(batch: int, texts: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that another document may have, and their keys."""
        least, document, sizes = texts.runs()
        different, at = np.unique(least, return_inverse=True)
        shared = _answered(common_grams, batch, len(different))
        low, high = np.full(len(different), len(texts.sizes)), np.zeros(len(different), np.int64)
        np.minimum.at(low, at, document)
        np.maximum.at(high, at, document)
        chosen = np.flatnonzero(np.repeat((shared | (low < high))[at], sizes))
        return chosen, texts.stretches(chosen) if len(chosen) else np.zeros(0, np.uint64)

    # Suffix keys that an earlier batch has.
    def suffixes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, texts in load(rows):
            for share, keys in dealt(candidates(batch, texts)[1], shares):
                yield row(share, batch, keys.tobytes())

    def earlier(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, some in _by_share(rows):
            family = SuffixFamily()
            for batch, data in some:
                yield row(share, batch, family.add(np.frombuffer(data, np.uint64)).astype(np.uint8).tobytes())

    seen_before = _deliver(spread(table.mapInArrow(suffixes, dealt_schema)).mapInArrow(earlier, dealt_schema).select("batch", "share", "data"), f"{folder}/suffixes")

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc_ids, copied, texts in load(rows):
            chosen, keys = candidates(batch, texts)
            different, first, at = np.unique(keys, return_index=True, return_inverse=True)  # the first is in the smallest document
            document = texts.document[chosen]
            repeated = _answered(seen_before, batch, len(different))[at] | (document > document[first][at])
            change = np.zeros(len(texts.body) + 1, np.int64)
            np.add.at(change, texts.places[chosen[repeated]], 1)
            np.add.at(change, texts.places[chosen[repeated]] + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            yield _report(doc_ids, copied, texts, gone)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, ends array<long>"
    return table.mapInArrow(remove, schema)


def _short(keys: np.ndarray) -> np.ndarray:
    """The lowest bytes of each key: the highest say little beside the share."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])


def _by_share(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """The batches' keys of each share, in order of the batches."""
    every = (r for b in rows for r in zip(*(b.column(k).to_pylist() for k in range(3)), strict=True))
    for share, some in groupby(every, lambda r: r[0]):
        yield share, [(batch, data) for _, batch, data in some]


def _report(doc_ids: list, copied: np.ndarray, texts: Batch, gone: np.ndarray) -> pa.RecordBatch:
    out = []
    for doc_id, copy, start, end in zip(doc_ids, copied.tolist(), texts.starts.tolist(), texts.ends.tolist(), strict=True):
        mask = np.full(end - start, True) if copy and end - start >= LENGTH else gone[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
        kept = texts.body[start:end][~mask].tobytes()
        out.append((doc_id, end - start, int(mask.sum()), len(edges) // 2, hashlib.sha256(kept).hexdigest(), edges[::2].tolist(), edges[1::2].tolist()))
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "ends"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
