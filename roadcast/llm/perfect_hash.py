"""Minimal perfect hashing of 64-bit keys with numpy.

Keys that are alone in their slot of a level's bit array are placed there; the
rest try the next, smaller level. A key's index is the rank of its bit over all
levels, so ``n`` keys get exactly the numbers 0..n-1 in about 3 bits a key plus
the rank table, and a lookup reads one bit per level.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit keys that differs by seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        total = 0
        for bits in levels:
            self.ranks.append(total + np.cumsum(bits, dtype=np.int64) - 1)
            total += int(bits.sum())
        self.size = total

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct; equal keys can never be told apart."""
        rest = keys.astype(np.uint64)
        if len(np.unique(rest)) != len(rest):
            raise ValueError("keys of a perfect hash must be distinct")
        levels: list[np.ndarray] = []
        while len(rest):
            slot = mix(rest, len(levels)) % np.uint64(len(rest))
            count = np.bincount(slot.astype(np.int64), minlength=len(rest))
            levels.append(count == 1)
            rest = rest[count[slot] != 1]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; unknown keys get -1 or the number of some other key."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slot = (mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            found = bits[slot]
            out[left[found]] = ranks[slot[found]]
            left = left[~found]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], dtype="<i8")
        return sizes.tobytes() + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<i8", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<i8", n, 8), 8 * (n + 1), []
        for size in sizes.tolist():
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)
