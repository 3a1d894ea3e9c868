"""A minimal perfect hash over byte strings, with vectorized lookups."""

from collections.abc import Sequence
from itertools import count

import numpy as np

from lotline.llm.batches import hash_bytes

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 128

# The two multipliers of the SplitMix64 generator's output function.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, using hash-and-displace.

    Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (ESA 2009).
    Keys are hashed into small buckets. Each bucket, largest first, is assigned the first seed that
    maps all its keys to free slots.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = hash_bytes(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.uint64)

        buckets: dict[int, list[int]] = {}
        for key_index, bucket in enumerate((hashes % len(self._seeds)).tolist()):
            buckets.setdefault(bucket, []).append(key_index)
        is_free = np.ones(len(keys), bool)
        for bucket in sorted(buckets, key=lambda bucket: -len(buckets[bucket])):
            self._seeds[bucket] = self._place(hashes[buckets[bucket]], is_free)

        self._numbers = np.argsort(self.slots(keys))
        self._keys = np.array(keys, object)[self._numbers]

    def slots(self, values: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each value. Unknown values map to an arbitrary key's slot."""
        hashes = hash_bytes(values)
        return self._displaced(hashes, self._seeds[hashes % len(self._seeds)])

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each `bytes` value in the original key sequence, or -1 if absent."""
        slots = self.slots(values)
        return np.where(self._keys[slots] == values, self._numbers[slots], -1)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            (hashes ^ seeds * _HASH_MULTIPLIERS[0]) * _HASH_MULTIPLIERS[1] >> 32
        ) % self._size

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Reserve free slots for one bucket and return the seed that maps its keys to them."""
        for first_seed in count(0, _SEEDS_PER_TRY):
            seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRY, dtype=np.uint64)
            slots = self._displaced(hashes, seeds[:, None])
            for attempt in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[attempt].tolist())) == len(hashes):
                    is_free[slots[attempt]] = False
                    return first_seed + attempt
