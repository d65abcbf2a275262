"""Words of whole Arrow text columns as numpy arrays: byte spans, documents and 64-bit hashes.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). All helpers work on
the column's UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words in Spark SQL or Python regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Text bytes that one numpy pass works on; a single longer text is taken whole.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Words beyond this many bytes are hashed one by one.
_LONG_WORD = 256


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _M2
    h = (h ^ (h >> np.uint64(32))) * _M2
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a text column, in order. ``first[d]`` is the index of document d's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    size = end - start
    out = size.astype(np.uint64) * _M1
    padded = np.zeros(len(data) // 8 * 8 + 24, np.uint8)
    padded[:len(data)] = data
    lanes = padded.view("<u8")
    todo = np.flatnonzero(size <= _LONG_WORD)
    at, left = start[todo], size[todo]
    h = out[todo]
    while len(todo):
        q, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        # eight bytes from any offset; a shift by 64 counts as none
        piece = (lanes[q] >> shift) | np.where(shift > 0, lanes[q + 1] << ((np.uint64(64) - shift)
                                                                           & np.uint64(63)), 0)
        keep = ((8 - np.minimum(left, 8)) << 3).astype(np.uint64)
        piece = (piece << keep) >> keep
        h = (h + piece) * _M1
        h ^= h >> np.uint64(29)
        more = left > 8
        out[todo[~more]] = h[~more]
        todo, at, left, h = todo[more], at[more] + 8, left[more] - 8, h[more]
    for i in np.flatnonzero(size > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return np.maximum(mix(out), 1)  # zero marks free slots of tables


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each, at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def ngrams(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the k words from each word on, and which of these lie within one document."""
    n = len(hashes)
    out = np.zeros(n, np.uint64)
    for j in range(min(k, n)):
        out[:n - j] = (out[:n - j] + hashes[j:]) * _M1 ^ (out[:n - j] >> np.uint64(31))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return mix(out), left >= k


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[i] .. starts[i] + lengths[i] - 1 for every i, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class HashIndex:
    """Numbers 64-bit hashes 0, 1, 2, ... in the order they are added (an open-addressing table)."""

    def __init__(self, slots: int = 1 << 16):
        self.keys, self.rows = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones. Zero is no valid hash."""
        mask = np.uint64(len(self.keys) - 1)
        slot = (hashes & mask).astype(np.int64)
        found = self.keys[slot]
        out = np.where(found == hashes, self.rows[slot], -1)
        left = np.flatnonzero((found != hashes) & (found != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & int(mask)
            found = self.keys[slot[left]]
            hit = found == hashes[left]
            out[left[hit]] = self.rows[slot[left[hit]]]
            left = left[~hit & (found != 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that are not yet known."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            order = np.argsort(self.rows[self.keys != 0])
            known, slots = self.keys[self.keys != 0][order], len(self.keys)
            while 2 * (self.size + len(hashes)) > slots:
                slots *= 2
            self.__init__(slots)
            self.add(known)
        mask = len(self.keys) - 1
        slot = (hashes & np.uint64(mask)).astype(np.int64)
        row = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = hashes[free]
            won = free[self.keys[slot[free]] == hashes[free]]
            self.rows[slot[won]] = row[won]
            left = left[self.keys[slot[left]] != hashes[left]]
            slot[left] = (slot[left] + 1) & mask
        self.size += len(hashes)
