"""Vectorised text kernels that run inside Spark tasks.

Word and character hashing for whole Arrow batches at once. Texts are handled as UTF-8 bytes and in blocks of about a
megabyte, cut between words, so that one very long text needs no more working memory than many short ones. Hashes are
64 bits wide, the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words that end only at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 9, 10, 11, 12, 13]] = False
#: Bytes of words made of digits, letters and everything beyond ASCII (texts are lower-cased first).
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen by this worker."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 4096)
            cls.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE_INVERSE))), dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of a batch of texts in reading order: their hashes, and ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and the offset of each text in them; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def _blocks(data: np.ndarray, begin: int, end: int, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``begin:end`` into blocks that end between words."""
    while begin < end:
        cut = min(begin + BLOCK_BYTES, end)
        while cut < end:
            ahead = data[cut : cut + 4096]
            outside = np.flatnonzero(~table[_LOWER[ahead]])
            if len(outside):
                cut += int(outside[0])
                break
            cut += len(ahead)
        yield begin, cut
        begin = cut


def hash_words(column: pa.Array | pa.ChunkedArray, table: np.ndarray = SPACED, beginning: int | None = None) -> Words:
    """Hash every word of every text, with A-Z lower-cased; ``table`` says which bytes belong to words.

    With ``beginning``, only so many first bytes of a word are hashed, and shorter words are left out.
    """
    data, offsets = as_bytes(column)
    found, starts = [], []
    for begin, end in _blocks(data, int(offsets[0]), int(offsets[-1]), table):
        block = _LOWER[data[begin:end]]
        inside = np.zeros(len(block) + 2, dtype=bool)
        inside[1:-1] = table[block]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[edges] = inside[1:-1][edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[1:-1][edges]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        if beginning is not None:
            start = start[stop - start >= beginning]
            stop = start + beginning
        up, down = _Powers.of(len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[block] * up, out=sums[1:])
        found.append(mix((sums[stop] - sums[start]) * down[start]))
        starts.append(start + begin)
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    at = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(hashes, np.searchsorted(at, offsets))


def hash_shingles(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words. A text with fewer words, but at least one, gives its whole sequence."""
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(n)))
    start = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    total = length.astype(np.uint64)
    for k in range(size):
        here = length > k
        if here.all():
            total = total * _BASE + hashes[start + k]
        else:
            total[here] = total[here] * _BASE + hashes[start[here] + k]
    return Words(mix(total), out)


def distinct(items: Words) -> Words:
    """The distinct hashes of each text, in ascending order."""
    text = items.text_of
    order = np.lexsort((items.hashes, text)) if len(items.bounds) > 2 else np.argsort(items.hashes)
    text, hashes = text[order], items.hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[new], np.searchsorted(text[new], np.arange(len(items.bounds))))


def as_lists(items: Words) -> pa.Array:
    """An Arrow column with one list of 64-bit integers per text."""
    return pa.ListArray.from_arrays(pa.array(items.bounds, pa.int32()), pa.array(items.hashes.view(np.int64)))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Re-cut incoming batches so that ``column`` holds at most ``max_bytes`` per batch, or one longer text."""
    for batch in batches:
        sizes = np.diff(as_bytes(batch.column(column))[1])
        begin = total = 0
        for i, size in enumerate(sizes):
            if i > begin and total + size > max_bytes:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)
