"""A minimal perfect hash function over byte strings, using the hash-and-displace algorithm."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True, eq=False)
class PerfectHash:
    """Maps n known keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into n buckets. A bucket's pilot is the seed that maps all of its keys to free
    slots or, for a singleton bucket, the bitwise complement of its key's slot.
    """

    pilots: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> "PerfectHash":
        size, hashes = len(keys), _hash_keys(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError(
                "A perfect hash needs at least one key, and no two with the same 64-bit hash."
            )
        buckets = (hashes % size).astype(np.intp)
        is_singleton = np.bincount(buckets)[buckets] == 1
        pilots = np.zeros(size, np.int32)
        is_occupied = np.zeros(size, bool)
        pending = np.flatnonzero(~is_singleton)
        for pilot in count():
            slots = _compute_slots(hashes[pending], np.full(len(pending), pilot), size)
            has_collision = is_occupied[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
            pilots[buckets[pending[~needs_retry]]] = pilot
            is_occupied[slots[~needs_retry]] = True
            pending = pending[needs_retry]
            if not len(pending):
                break
        pilots[buckets[is_singleton]] = ~np.flatnonzero(~is_occupied)
        return cls(pilots)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        size, hashes = len(self.pilots), _hash_keys(keys)
        pilots = self.pilots[hashes % size]
        return np.where(pilots < 0, ~pilots, _compute_slots(hashes, pilots, size))


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _compute_slots(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    mixed = hashes + pilots.astype(np.uint64) * _GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return ((mixed ^ (mixed >> 31)) % size).astype(np.intp)
