"""Convert documents to sets of hashed word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lagledger.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    row_sums,
    rows_of,
)
from lagledger.llm.words import as_list, split_words

SIGNATURE_WORDS = 8

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Sets(NamedTuple):
    """One set of 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the shingles in each set that are selected by a per-shingle boolean mask."""
        return row_sums(mask, self.offsets)

    def filter(self, mask: np.ndarray) -> "Sets":
        """Return the sets selected by a per-set boolean mask."""
        return Sets(
            self.hashes[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def digests(self) -> pa.Array:
        return pa.array(map(xxh3_128_digest, rows_of(*self)), pa.binary())

    def signatures(self) -> pa.Array:
        """Return a bitmap signature for each set, packed into 64-bit words, in which each shingle flips one bit.

        The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
        This distinguishes sets of up to one or two thousand shingles.
        """
        n_bits = 64 * SIGNATURE_WORDS
        n_sets = len(self.sizes)
        bit_indices = (
            n_bits * offsets_to_row_indices(self.offsets)
            + self.hashes.view(np.int64) % n_bits
        )
        parity = (
            np.bincount(bit_indices, minlength=n_bits * n_sets).astype(np.uint8) & 1
        )
        return pa.ListArray.from_arrays(
            SIGNATURE_WORDS * np.arange(n_sets + 1), np.packbits(parity).view(np.int64)
        )

    def by_rarity(
        self, levels: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Sets":
        """Return the ``[start, end)`` slice of each set after sorting its shingles by frequency level, then hash."""
        sort_keys = levels.astype(np.uint64) << np.uint64(32) | np.arange(
            len(self.hashes), dtype=np.uint64
        )
        for row in rows_of(sort_keys, self.offsets):
            row.sort()
        indices = sort_keys[
            expand_ranges(self.offsets[:-1] + starts, ends - starts)
        ].astype(np.uint32)
        return Sets(self.hashes[indices], lengths_to_offsets(ends - starts))


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Sets:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_words`` words, after ASCII lowercasing.

    A text with fewer words produces a single shingle containing all of them, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_list(words.distinct.cast(pa.binary()))), np.uint64
    )
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.codes]

    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO + padded[shift : shift + len(window_hashes)]
        )
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    hashes = mix_hash(window_hashes[expand_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)

    for row in rows_of(hashes, offsets):
        row.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return Sets(
        hashes[is_first_occurrence],
        lengths_to_offsets(row_sums(is_first_occurrence, offsets)),
    )
