"""Token ids of a corpus in compact binary files, in ascending document order.

File layout (little-endian)::

    8 bytes   magic "PFORIDS1"
    blocks    BLOCK ids each (the last may be shorter), see ``pack_blocks``
    index     start of each block in the file, u64
    documents id (i64) and number of tokens (u64) of each document; flag bytes
              (1 = the id is null)
    footer    u64 number of blocks, u64 number of documents, u64 number of ids,
              u64 start of the index, magic again

A block stores its smallest id, and each id less that minimum in ``width``
bits.  The width covers ``SHARE`` of the block's ids; the others are
exceptions, stored in full with their positions.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.llm.chunks import Numbers, groups
from coldtrace.llm.files import open_file, write_file
from coldtrace.session import materialize, work_dir

MAGIC = b"PFORIDS1"
BLOCK = 1024
SHARE = 0.9
HEAD = np.dtype([("low", "<u4"), ("n", "<u2"), ("width", "u1"), ("spare", "u1"), ("exceptions", "<u2")])
FILE_IDS = 4_000_000
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode White_Space
# Byte-level tokenizers also cut a run of letters from the punctuation after it.
LETTERS, PUNCTUATION = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
CHUNK = f"[{WHITE}]*+(?:[{LETTERS}]++(?=[{PUNCTUATION}])|[^{WHITE}]++)|[{WHITE}]++"


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of unsigned numbers as rows of bytes, ``width`` bits each, highest bit first."""
    kind = ">u1" if width <= 8 else ">u2" if width <= 16 else ">u4"
    size = np.dtype(kind).itemsize * 8
    raw = np.ascontiguousarray(values.astype(kind)).view(np.uint8)
    if width == size:
        return raw.reshape(len(values), -1)
    bits = np.unpackbits(raw.reshape(len(values), -1), axis=1).reshape(len(values), -1, size)
    return np.packbits(bits[:, :, size - width :].reshape(len(values), -1), axis=1)


def _numbers(raw: np.ndarray, n: int, width: int) -> np.ndarray:
    """The inverse of ``_bits``: rows of ``n`` numbers from rows of bytes."""
    kind = ">u1" if width <= 8 else ">u2" if width <= 16 else ">u4"
    size = np.dtype(kind).itemsize * 8
    if width == size:
        return np.ascontiguousarray(raw).view(kind).astype(np.uint32)
    bits = np.zeros((len(raw), n, size), dtype=np.uint8)
    bits[:, :, size - width :] = np.unpackbits(raw, axis=1, count=n * width).reshape(len(raw), n, width)
    return np.packbits(bits.reshape(len(raw), -1), axis=1).view(kind).astype(np.uint32)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Patched frame-of-reference blocks of ``ids`` (unsigned 32-bit), in order."""
    blocks: list[bytes] = [b""] * -(-len(ids) // BLOCK)
    full = len(ids) // BLOCK
    for first, rows in ((0, ids[: full * BLOCK].reshape(full, BLOCK)), (full, ids[full * BLOCK :].reshape(1, -1))):
        if not rows.size:
            continue
        low = rows.min(axis=1)
        above = rows - low[:, None]
        n = rows.shape[1]
        cover = np.partition(above, int(SHARE * (n - 1)), axis=1)[:, int(SHARE * (n - 1))]
        widths = np.ceil(np.log2(cover.astype(np.float64) + 1)).astype(int)
        for width in np.unique(widths):
            for at in np.array_split(np.flatnonzero(widths == width), 1 + (widths == width).sum() // 256):
                over = above[at] >> np.uint32(width) if width < 32 else np.zeros_like(above[at])
                packed = _bits(np.where(over > 0, 0, above[at]), int(width)) if width else np.zeros((len(at), 0), np.uint8)
                for row, block in enumerate(at):
                    odd = np.flatnonzero(over[row])
                    head = np.array([(low[block], n, width, 0, len(odd))], dtype=HEAD)
                    blocks[first + block] = b"".join(
                        (head.tobytes(), packed[row].tobytes(), odd.astype("<u2").tobytes(), rows[block][odd].astype("<u4").tobytes())
                    )
    return blocks


def unpack_blocks(raw: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``raw``."""
    out = np.empty(len(starts) * BLOCK, dtype=np.uint32)
    heads = np.array([np.frombuffer(raw, HEAD, 1, int(s))[0] for s in starts], dtype=HEAD)
    end = 0
    for n, width in np.unique(heads[["n", "width"]]):
        same = np.flatnonzero((heads["n"] == n) & (heads["width"] == width))
        size = -(-int(n) * int(width) // 8)
        for at in np.array_split(same, 1 + len(same) // 256):
            rows = np.zeros((len(at), n), dtype=np.uint32)
            if width:
                rows = _numbers(np.stack([np.frombuffer(raw, np.uint8, size, int(starts[b]) + HEAD.itemsize) for b in at]), int(n), int(width))
            rows += heads["low"][at][:, None]
            for row, block in zip(rows, at, strict=True):
                if k := int(heads["exceptions"][block]):
                    place = int(starts[block]) + HEAD.itemsize + size
                    row[np.frombuffer(raw, "<u2", k, place)] = np.frombuffer(raw, "<u4", k, place + 2 * k)
                out[block * BLOCK : block * BLOCK + n] = row
                end = max(end, block * BLOCK + int(n))
    return out[:end]


def file_parts(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> list[bytes]:
    """One whole file as parts to write in order."""
    blocks = pack_blocks(ids)
    starts = len(MAGIC) + np.cumsum([0, *map(len, blocks)], dtype=np.uint64)
    documents = np.array([0 if d is None else d for d in doc_ids], dtype="<i8").tobytes()
    nulls = bytes(d is None for d in doc_ids)
    footer = np.array([len(blocks), len(doc_ids), len(ids), starts[-1]], dtype="<u8").tobytes()
    return [MAGIC, *blocks, starts[:-1].tobytes(), documents, np.array(lengths, dtype="<u8").tobytes(), nulls, footer, MAGIC]


def read_file(raw: bytes) -> tuple[np.ndarray, list[int | None], np.ndarray]:
    """Ids, document ids and document lengths of one file; a damaged file fails."""
    if raw[:8] != MAGIC or raw[-8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    n_blocks, n_docs, n_ids, index = (int(x) for x in np.frombuffer(raw, "<u8", 4, len(raw) - 40))
    starts = np.frombuffer(raw, "<u8", n_blocks, index)
    ids = unpack_blocks(raw, starts)
    doc_ids = np.frombuffer(raw, "<i8", n_docs, index + 8 * n_blocks).tolist()
    lengths = np.frombuffer(raw, "<u8", n_docs, index + 8 * (n_blocks + n_docs)).astype(np.int64)
    nulls = raw[index + 8 * n_blocks + 16 * n_docs : len(raw) - 40]
    if len(ids) != n_ids or lengths.sum() != n_ids:
        raise ValueError(f"a token file holds {len(ids)} ids and names {n_ids}")
    return ids, [None if null else d for d, null in zip(doc_ids, nulls, strict=True)], lengths


class TextEncoder:
    """Encodes texts, each with ``end_id`` after it.

    Chunks of text that were met before are remembered, about ``limit`` of them;
    the new ones of several texts are encoded in one call.  A text that spells a
    special token is one chunk, since such a token may cross smaller ones.
    """

    def __init__(self, tokenizer: str, end_id: int, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(tokenizer)
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._cut, self._word = re.compile(CHUNK).findall, re.compile(r" \S+").fullmatch
        # A token of a byte-level tokenizer is spelled with one character for each byte.
        vocabulary = self._library.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._end, self._limit = end_id, limit
        self._forget()

    def _forget(self) -> None:
        """Start anew, with the end of a text as the only chunk."""
        self._numbers = Numbers()
        self._numbers[None] = 0
        self._ids, self._firsts, self._sizes = np.array([self._end], "<u4"), np.array([0]), np.array([1])

    def _chunks(self, text: str) -> list[str | None]:
        whole = any(special in text for special in self._special)
        return [*([text] if whole else self._cut(text)), None]

    def _encoded(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of chunks, one after another, and the number of ids of each."""
        found = [e.ids for e in self._library.encode_batch_fast(chunks, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64)

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space in front, which are encoded many at a time.

        No token joins a word to the space after it, so the tokens' bytes tell where
        each word ends.
        """
        ids, _ = self._encoded(["".join(words[k : k + 64]) for k in range(0, len(words), 64)])
        ends = np.cumsum(self._bytes[ids])
        wanted = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(ends, wanted)
        if len(ids) and last[-1] == len(ids) - 1 and np.array_equal(ends[last], wanted):
            return ids, np.diff(last, prepend=-1)
        return self._encoded(words)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the number of ids of each text."""
        if len(self._numbers) > self._limit:
            self._forget()
        number = self._numbers.__getitem__
        places = [np.fromiter(map(number, self._chunks(t)), np.int32) for t in texts]
        if new := self._numbers.new:
            self._numbers.new = []
            words = np.array([self._word(c) is not None for c in new])
            parts = self._encoded_words(list(compress(new, words))), self._encoded(list(compress(new, ~words)))
            # The chunks' ids lie in another order than their numbers.
            sizes, firsts = np.zeros((2, len(new)), np.int64)
            sizes[words], sizes[~words] = parts[0][1], parts[1][1]
            firsts[words], firsts[~words] = (np.cumsum(n) - n for _, n in parts)
            firsts[~words] += len(parts[0][0])
            self._firsts = np.concatenate((self._firsts, firsts + len(self._ids)))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._ids = np.concatenate((self._ids, parts[0][0], parts[1][0]))
        chunks = np.concatenate(places)
        sizes = self._sizes[chunks]
        ends = np.cumsum(sizes)
        # Place of every id: that of its chunk's first one, and how far it is from there.
        ids = self._ids[np.repeat(self._firsts[chunks] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([len(p) for p in places]) - 1], prepend=0)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str, end_id: int) -> TextEncoder:
    """The process's encoder, kept so that later tasks find frequent chunks already encoded."""
    return TextEncoder(tokenizer, end_id)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids in ascending doc_id order.

    ``tokenizer`` is the file of a byte-level byte-pair tokenizer that every
    executor can read.  Null texts count as empty, null ids come first, and
    repeated rows are each written.  Returns one row per file: ``part`` and
    ``seq`` (their order is the order of the ids), ``path``, ``n_tokens``.
    An empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        part = TaskContext.get().partitionId()
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        encoded = (([d for d, _ in some], *encoder.encode([t or "" for _, t in some])) for some in groups(rows, lambda r: len(r[1] or "") + 1, 1_000_000))
        for seq, some in enumerate(groups(encoded, lambda r: len(r[1]), FILE_IDS)):
            doc_ids, ids, lengths = zip(*some, strict=True)
            ids = np.concatenate(ids)
            path = write_file(folder, ".ids", file_parts(ids, list(chain.from_iterable(doc_ids)), np.concatenate(lengths).tolist()))
            yield pa.RecordBatch.from_pydict({"part": [part], "seq": [seq], "path": [path], "n_tokens": [len(ids)]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part long, seq long, path string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that ``write_token_files`` returned.

    Columns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).
    """
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, not per document
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with open_file(path) as f:
                    ids, doc_ids, lengths = read_file(f.read())
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(doc_ids, pa.int64()), "start": first + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}
                )

    tasks = max(1, min(files.count(), 10_000))
    return placed.select("path", "first").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the corpus as token files in the shared folder and list its documents from them."""
    return read_token_files(write_token_files(documents, tokenizer, work_dir(documents.sparkSession, "token-ids")))
