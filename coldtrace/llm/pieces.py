"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

The text is normalised here by the model's compiled character map: at each
position the longest prefix that the map knows is replaced, anything else is
copied, and the source position of every byte written is recorded.  The pieces
of the normalised text then project to byte spans of the original.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldtrace.llm.chunks import ChunkMemory, groups

SPACE = "▁"  # stands for a space inside pieces
BYTE, UNKNOWN = 6, 2  # piece types of the model file


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and what replaces it."""
        units, found = self.units, None
        if not units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(units) or units[node] & 0x800000FF != text[end]:
                break
            unit = units[node]
            node ^= step(unit)
            if unit & 0x100:
                start = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return found


class Normalizer:
    """Normalises texts as the model asks, with the source position of each byte written."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else " "

    def plain(self) -> bool:
        """Whether the model only marks spaces and replaces no characters."""
        return not self.map.units and not self.squeeze

    def text(self, text: str) -> str:
        if not self.plain():
            return self.aligned(text)[0].decode()
        return (self.space * self.prefix + text.replace(" ", self.space)) if text else ""

    def aligned(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and the end the source byte it came from."""
        raw, mark = text.encode(), self.space.encode()
        if self.plain():
            sizes = np.where(np.frombuffer(raw, np.uint8) == 0x20, len(mark), 1)
            source = np.append(np.repeat(np.arange(len(raw)), sizes), len(raw))
            return self.text(text).encode(), np.append(np.zeros(len(mark) * (self.prefix and bool(raw)), np.int64), source)
        out, source, at = bytearray(), [], 0
        while at < len(raw):
            size, new = self.map.longest(raw, at) or (0, b"")
            if not size:
                size = 1 + sum(raw[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = raw[at : at + size]
            for k, byte in enumerate(new):
                if byte != 0x20:
                    out.append(byte)
                    source.append(at + k if new == raw[at : at + size] else at)
                elif not self.squeeze or out and not out.endswith(mark):
                    out += mark
                    source += [at] * len(mark)
            at += size
        while self.squeeze and out.endswith(mark):
            at = source[-1]
            del out[-len(mark) :], source[-len(mark) :]
        if out and self.prefix:
            out[:0] = mark
            source[:0] = [source[0]] * len(mark)
        return bytes(out), np.array([*source, at], dtype=np.int64)


class PieceCodec:
    """Encodes texts to ids and source spans, and decodes ids."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as layout

        spec = layout.ModelProto()
        with open(model, "rb") as f:
            spec.ParseFromString(f.read())
        self.library = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.normalizer = Normalizer(spec.normalizer_spec)
        # The same pieces, for text that is already normalised.
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = spec.normalizer_spec.escape_whitespaces = False
        self._inner = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._sizes = np.array([1 if p.type == BYTE else 0 if p.type == UNKNOWN else len(p.piece.encode()) for p in spec.pieces])
        # Cutting in front of spaces is exact only if no merge reaches over one.
        joins = spec.trainer_spec.model_type != spec.trainer_spec.BPE or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
        self._cut = (lambda t: [t] if t else []) if joins else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._memory = ChunkMemory(lambda chunk: array("i", self._inner.encode(chunk)).tobytes())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return [array("i", b"".join(self._memory.values_of(self._cut(self.normalizer.text(t))))).tolist() for t in texts]

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end source byte of every piece of ``text``.

        A piece made only of an inserted leading space has an empty span.
        Pieces for single bytes cover that byte.
        """
        normal, source = self.normalizer.aligned(text)
        sizes = self._sizes[np.array(ids, dtype=np.int64)]
        if (sizes == 0).any():  # unknown pieces: their text tells their size
            sizes = np.array([len(p.encode()) if s == 0 else s for p, s in zip(self._inner.encode(normal.decode(), out_type=str), sizes, strict=True)])
        ends = np.cumsum(sizes)
        return source[ends - sizes], source[ends]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Rows of about 250,000 characters at a time; only a few hundred are turned into Python objects at once."""
    parts = (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500))
    rows = (row for b in parts for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    return groups(rows, lambda r: len(r[1] or ""), 250_000)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Ids and source spans of every text.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends`` (byte offsets in the
    UTF-8 text), one row per input row.  A null text counts as empty and has no
    pieces.  ``model`` is a SentencePiece file that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for rows in _rows(batches):
            texts = [t or "" for _, t in rows]
            ids = codec.encode(texts)
            spans = [codec.spans(t, i) for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in rows], pa.int64()), pa.array(ids, pa.list_(pa.int32())), *(pa.array([s[k] for s in spans], pa.list_(pa.int64())) for k in (0, 1))],
                names=["doc_id", "ids", "starts", "ends"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def tokenized(documents: DataFrame, model: str) -> DataFrame:
    """Ids and source spans of every text, and whether the ids decode to that very text.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends`` (byte offsets in the
    UTF-8 text) and ``lossless``, one row per input row.  A null text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for rows in _rows(batches):
            texts = [t or "" for _, t in rows]
            ids = codec.encode(texts)
            same = [a == b for a, b in zip(texts, codec.decode(ids), strict=True)]
            spans = [codec.spans(t, i) for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in rows], pa.int64()), pa.array(ids, pa.list_(pa.int32())), *(pa.array([s[k] for s in spans], pa.list_(pa.int64())) for k in (0, 1)), pa.array(same, pa.bool_())],
                names=["doc_id", "ids", "starts", "ends", "lossless"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>, ends array<long>, lossless boolean")


def piece_digests(documents: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text and return digests of both, to compare runs or tokenizer versions.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` and ``covered_bytes`` (source bytes that the
    pieces span), one row per input row; a null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for rows in _rows(batches):
            texts = [t or "" for _, t in rows]
            ids = codec.encode(texts)
            covered = [int((ends - starts).sum()) for starts, ends in map(codec.spans, texts, ids)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([d for d, _ in rows], pa.int64()),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": [hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids)],
                    "covered_bytes": pa.array(covered, pa.int64()),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
