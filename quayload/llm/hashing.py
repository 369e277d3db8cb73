"""Vectorized 64-bit hashing of byte spans and sliding windows, and a vectorized hash table."""

from __future__ import annotations

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail_blocks = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(mix64(tail_blocks) + offsets.astype(np.uint64)))
    return mix64(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` values by doubling."""
    if len(values) < width:
        return values[:0]
    hashes = values
    covered = 1
    modulus = 1 << 8 * values.itemsize
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * pow(_GOLDEN_RATIO_64, covered, modulus)
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * (_GOLDEN_RATIO_64 % modulus) + values[covered:]
            covered += 1
    return hashes


class HashTable:
    """Linear-probing hash table that maps up to ``capacity`` hashes to non-negative integers."""

    def __init__(self, capacity: int):
        bits = max(2 * capacity - 1, 1).bit_length()
        self._shift = 64 - bits
        self._mask = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must not already be in the table."""
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        result = self._values[slots]
        pending = np.flatnonzero((result >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            result[pending] = values = self._values[slots]
            is_collision = (values >= 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)
