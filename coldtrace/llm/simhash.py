"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within the allowed distance agree on at least one of
``max_bits + 1`` blocks of bits, and on one part of what remains.  They meet
under that block and part, which spreads the search over the cluster and loses
no link.  Those that meet are searched through a hierarchical index: sorted by
Gray rank, so neighbours share bits; the shared bits of a group are kept in its
node, each level holding only the bits that the one above does not have; and a
whole group is left as soon as the differences added up on the way down to it
exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coldtrace.operators.graph import connected_components
from coldtrace.session import materialize

FAN = 8  # children of an index node
GROUP = 2_000  # fingerprints under one key that are searched by one task at a time
BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), 42)
    hashes = [xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))]
    raw = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(raw[:, k], minlength=256) @ BIT_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long, by its bits) of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t or "", shingle) for t in b.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code sequence."""
    out = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Hierarchical index over distinct fingerprints (unsigned 64-bit)."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        every, some = values[self.order], values[self.order]  # bits set in all, and in any, of a group
        shared = [(every, np.full(len(every), ~np.uint64(0)))]
        while len(every) > 1:
            starts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            shared.append((every, every | ~some))
        # From the top: the bits of each node that its parent does not hold already.
        self.levels = [shared[-1]]
        for (_, above), (pattern, mask) in zip(shared[:0:-1], shared[-2::-1], strict=True):
            self.levels.append((pattern, mask & ~np.repeat(above, FAN)[: len(mask)]))

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, position in the indexed values) at most ``most`` bits apart."""
        query = np.arange(len(queries))
        node, differ = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        for depth, (pattern, mask) in enumerate(self.levels):
            if depth:
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, differ = np.repeat(query, FAN), np.repeat(differ, FAN)
                there = node < len(pattern)
                query, node, differ = query[there], node[there], differ[there]
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differ <= most
            query, node, differ = query[near], node[near], differ[near]
        return query, self.order[node]


def linked(values: np.ndarray, most: int) -> np.ndarray:
    """For each value the first position it is connected to by steps of at most ``most`` bits."""
    index, root = GrayIndex(values), np.arange(len(values))
    pairs = [(at + q, found) for at in range(0, len(values), 256) for q, found in [index.search(values[at : at + 256], most)]]
    one, other = (np.concatenate(x) for x in zip(*pairs, strict=True))
    while True:
        new = root.copy()
        np.minimum.at(new, one, root[other])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _keys(bits: Column, most: int) -> list[Column]:
    """A key for each block of bits and each part of the remaining bits."""
    n, keys = most + 1, []
    cuts = [64 * k // n for k in range(n + 1)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        width = end - start
        turned = F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, 64 - start)) if start else bits
        top, left = F.shiftrightunsigned(turned, 64 - width), 64 - width
        parts = [left * k // n for k in range(n + 1)]
        for a, b in zip(parts, parts[1:], strict=False):
            part = F.shiftrightunsigned(turned, left - b).bitwiseAND(F.lit((1 << (b - a)) - 1))
            keys.append((F.shiftleft(top, b - a).bitwiseOR(part)) * (n * n) + len(keys))
    return keys


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` holds ``id`` and ``fingerprint``, no fingerprint twice.  The
    links form a tree in each group that meets, not all of its pairs.
    """
    keyed = materialize(distinct.select("id", "fingerprint", F.explode(F.array(*_keys(F.col("fingerprint"), max_bits))).alias("key")), "fingerprint-keys")
    # A key with many fingerprints is cut into parts, and each pair of parts is searched on its own.
    large = materialize(keyed.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.ceil(F.col("count") / GROUP).cast("int").alias("parts")), "large-keys")
    part, other = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"), F.col("other")
    spread = keyed.join(large, "key", "left").withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    spread = spread.select("key", F.coalesce(F.least(part, other), F.lit(0)).alias("low"), F.coalesce(F.greatest(part, other), F.lit(0)).alias("high"), "id", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            columns = None if batch is None else [np.asarray(c) for c in batch.columns]
            rows = columns if held is None else held if columns is None else [np.concatenate(x) for x in zip(held, columns, strict=True)]
            if rows is None:
                return
            change = np.flatnonzero(np.any([np.diff(c) != 0 for c in rows[:3]], axis=0)) + 1
            starts, ends = np.concatenate(([0], change)), np.concatenate((change, [len(rows[0])]))
            if batch is not None:  # the last group may go on in the next batch
                held, starts, ends = [c[starts[-1] :] for c in rows], starts[:-1], ends[:-1]
            a, b = [], []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                ids, root = rows[3][start:end], linked(rows[4][start:end].view(np.uint64), max_bits)
                joined = root != np.arange(len(root))
                a.append(ids[joined])
                b.append(ids[root[joined]])
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    place = ["key", "low", "high"]
    return spread.repartition(*place).sortWithinPartitions(*place).mapInArrow(search, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints at most
    ``max_bits`` bits apart, itself included; one row per input row.  A null
    text counts as empty.  A row without doc_id gets the component of the
    documents with its fingerprint, or null if there are none.
    """
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    distinct = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    if max_bits:
        components = connected_components(fingerprint_links(distinct, max_bits))
        distinct = materialize(distinct.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("id")), "fingerprint-components")
    return prints.join(distinct, "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("id").alias("component_id"))


def one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, with all its columns.

    Groups are made of fingerprints, so unrelated texts under one doc_id all
    stay; of rows that repeat doc_id and fingerprint one stays.  Rows without
    doc_id belong to no group and all stay.
    """
    prints = fingerprints(documents, shingle).where("doc_id is not null")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    component = F.col("fingerprint")
    groups = distinct
    if max_bits:
        links = fingerprint_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
        groups = distinct.join(connected_components(links).withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
        component = F.coalesce("component", "fingerprint")
    first = groups.groupBy(component.alias("component")).agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
    first = materialize(first.select("first.doc_id", F.col("first.fingerprint").alias("_fingerprint")), "kept-documents")
    # In one column, the documents' columns cannot clash with those of this module.
    rows = documents.select("doc_id", F.struct("*").alias("document"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t or "", shingle) for t in b.column(1).field("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found.view(np.int64))], names=[*b.schema.names, "_fingerprint"])

    # Only rows whose doc_id is kept can stay, so only they are hashed again.
    likely = rows.join(first.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "document")
    likely = likely.mapInArrow(marked, StructType([*likely.schema, StructField("_fingerprint", LongType())]))
    kept = likely.join(first, ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["doc_id", "_fingerprint"]).select("document.*")
    return kept.unionByName(documents.where("doc_id is null"))
