"""Minimal perfect hashing of integer keys, as vectorised numpy steps.

Keys are pairs of 64-bit integers. Every level hashes the keys that are left
into a bit array of twice their number; keys that stand alone in their place
stay there, the others go on to the next level. A key's slot is the number of
bits set before its own over all levels, so ``n`` distinct keys take the slots
0 to ``n - 1`` and a lookup reads about two levels, whatever ``n`` is.
"""

from __future__ import annotations

import numpy as np

ROOM = 2
_FINGERPRINT = 1 << 20


def mix(keys: np.ndarray, more: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each pair of keys (the finishing steps of the SplitMix64 generator, twice)."""
    value = more.astype(np.int64).view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for part in (None, keys.astype(np.int64).view(np.uint64)):
        value = value if part is None else value ^ part
        value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        value = value ^ (value >> np.uint64(31))
    return value


def fingerprints(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """32 bits of each pair of keys, independent of its slot; they tell unknown keys from known ones."""
    return (mix(keys, more, _FINGERPRINT) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray, more: np.ndarray) -> list[bytes]:
    """The bit arrays of a minimal perfect hash of distinct pairs of keys."""
    levels, left = [], np.arange(len(keys))
    while len(left):
        size = -(-ROOM * len(left) // 64) * 64
        place = (mix(keys[left], more[left], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        left = left[~alone[place]]
    return levels


def slots(levels: list[bytes], keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The slot of each pair of keys: its own if it was built in, else any slot or -1."""
    found, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for seed, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8))
        ranks = np.cumsum(bits, dtype=np.int64)
        place = (mix(keys[left], more[left], seed) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[place] == 1
        found[left[hit]] = before + ranks[place[hit]] - 1
        before += int(ranks[-1])
        left = left[~hit]
    return found
