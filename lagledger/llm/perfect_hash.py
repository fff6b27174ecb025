"""A minimal perfect hash over 128-bit keys, based on BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level is a bit array. A key that hashes to a position without a collision sets that bit, and colliding keys fall
through to the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it. This takes
a little over three bits per key.
"""

import numpy as np

from lagledger.llm.arrays import mix_hash, lengths_to_offsets

SLOTS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash:
    """Maps the n keys it was built from one-to-one onto 0 to n - 1. Each key is a row of two uint64 halves."""

    def __init__(self, bits: np.ndarray, level_sizes: np.ndarray):
        self.bits = bits
        self.level_sizes = level_sizes
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys must be distinct")
        levels = []
        while len(keys):
            size = -(-len(keys) * SLOTS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(bits, np.array([len(level) for level in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word, bit = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), _WORD_BITS
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            hit = (self.bits[word] & mask) != 0
            slots[pending[hit]] = (
                self._set_before[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            )[hit]
            pending = pending[~hit]
            level_start = level_start + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix_hash(keys[:, 0] ^ mix_hash(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
