"""Encode texts through a bounded memory of already encoded chunks.

Sub-word tokenizers of the byte-pair kind never join a character to white
space that follows it.  A text can therefore be cut in front of every run of
white space, and the encodings of its chunks put together give the encoding of
the whole text.  Most chunks are frequent words, so each is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator


class ChunkMemory(dict):
    """Remembers what ``encode`` made of each chunk, for about ``limit`` chunks.

    ``encode`` takes a chunk and returns its value.  When half of the memory is
    full, chunks that are not used again before the other half is full are
    forgotten; that costs time but changes no result.
    """

    def __init__(self, encode: Callable[[str], Hashable], limit: int = 200_000):
        super().__init__()
        self._encode, self._half, self._older = encode, limit // 2, {}

    def __missing__(self, chunk: str) -> Hashable:
        value = self._older.get(chunk)
        if value is None:
            value = self._encode(chunk)
        self[chunk] = value
        return value

    def values_of(self, chunks: Iterable[str]) -> Iterator[Hashable]:
        """The value of each chunk, in order."""
        if len(self) > self._half:
            self._older = dict(self)
            self.clear()
        return map(self.__getitem__, chunks)


class Numbers(dict):
    """Gives every new key the next number, and lists the new ones in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[Hashable] = []

    def __missing__(self, key: Hashable) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def groups(items: Iterable, size: Callable[[object], int], most: int) -> Iterable[list]:
    """Consecutive lists of ``items`` whose sizes add up to about ``most``."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= most:
            yield held
            held, total = [], 0
    if held:
        yield held
