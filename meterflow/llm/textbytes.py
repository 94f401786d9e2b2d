"""Whole columns of text as flat UTF-8 bytes, for vectorised work in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes hashed in one go; the power tables below have this length.
_SPAN = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15 | 1
_tables: dict[str, np.ndarray] = {}


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 places where texts begin and end.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of tab, line feed, vertical tab, form feed, return."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte stays."""
    return data + (((data - np.uint8(65)) < 26) * np.uint8(32))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``; slices are in order and don't overlap.

    The hash is a polynomial over the bytes modulo 2**64, read off running
    sums, then mixed; it is never 0.  Very long slices are hashed on their own.
    """
    if not _tables:
        powers = np.full(_SPAN, _FACTOR, np.uint64)
        powers[0] = 1
        inverse = np.full(_SPAN, pow(_FACTOR, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        _tables.update(up=np.cumprod(powers, dtype=np.uint64),
                       down=np.cumprod(inverse, dtype=np.uint64))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _SPAN, "right"))
        if j <= i:
            out[i] = xxhash.xxh64_intdigest(data[base:ends[i]].tobytes()) | 1
            i += 1
            continue
        part = data[base:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _tables["up"][:len(part)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * _tables["down"][np.minimum(s, _SPAN - 1)]
        i = j
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return np.maximum(out, np.uint64(1))


def words(data: np.ndarray, bounds: np.ndarray,
          black: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of ``black`` bytes, never across texts.

    Without ``black``, these are the bytes that aren't ASCII white space.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    black = ~is_space(data) if black is None else black
    fresh = np.zeros(len(data), bool)
    fresh[bounds[:-1][bounds[:-1] < len(data)]] = True
    begins = black.copy()
    begins[1:] &= ~black[:-1] | fresh[1:]
    stops = black.copy()
    stops[:-1] &= ~black[1:] | fresh[1:]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def row_ranges(texts: pa.Array, most: int = 1 << 22) -> list[tuple[int, int]]:
    """Ranges of rows whose texts have at most ``most`` bytes together, or one row."""
    sizes = np.diff(flat(texts)[1])
    cuts, held = [0], 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            cuts.append(i)
            held = 0
        held += size
    return list(zip(cuts, [*cuts[1:], len(sizes)])) if len(sizes) else []


class HashTable:
    """A fixed-size table of non-zero 64-bit keys, looked up many at a time."""

    def __init__(self, room: int):
        """``room`` is the largest number of keys that it must hold."""
        self.bits = max(8, (2 * room - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and whether the key is there; else the slot is free."""
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        there = self.keys[slot]
        found = there == keys
        left = np.flatnonzero(~found & (there != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[left]]
            found[left] = there == keys[left]
            left = left[(there != 0) & (there != keys[left])]
        return slot, found

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add different new keys; returns their slots."""
        slot = self.find(keys)[0]
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
        return slot
