"""Candidate filters for the grouped prefix join, applied to batches of sorted postings.

A posting pairs a group of sets with one ``token`` of their common prefix. It holds the sets' ``size``, the token's
``position`` in their sort order, the ``previous`` token that another document could share, and the ``members``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lagledger.llm.arrays import lengths_to_offsets, expand_ranges
from lagledger.llm.batches import Batches, runs
from lagledger.llm.shingles import SIGNATURE_WORDS

PAIRS_PER_BATCH = 200_000
CANDIDATES_SCHEMA = "one long, other long, both_sizes long"

Number = int | np.ndarray | Column


def meets_jaccard_threshold(
    overlap: Number, size_sum: Number, threshold_percent: int
) -> Number:
    """Return whether two sets sharing ``overlap`` shingles have Jaccard similarity of at least ``threshold_percent``."""
    return overlap * (100 + threshold_percent) >= size_sum * threshold_percent


def generate_pivot_pairs(
    batch: pa.RecordBatch, threshold_percent: int
) -> pa.RecordBatch:
    """Pair the members of each token with its pivot: a set with the fewest shingles rarer than that token.

    Returns the ``CANDIDATES_SCHEMA`` columns with the pivot as ``one``, plus the pivot's ``position`` and ``crowd``,
    the number of members it was chosen from.
    """
    postings = _Postings(batch, threshold_percent)
    group_offsets = _find_group_offsets(batch, ["token"])
    group_ids = np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))
    pivots = np.lexsort(
        [postings.members[postings.offsets[:-1]], postings.positions, group_ids]
    )[group_offsets[:-1]][group_ids]
    candidate_rows = np.flatnonzero(postings.have_room(pivots, np.arange(len(batch))))
    pairs, pair_rows = postings.expanded(
        postings.offsets[pivots[candidate_rows]], candidate_rows
    )
    member_counts = np.diff(postings.offsets[group_offsets])[group_ids[pair_rows]]
    pairs = pairs.append_column(
        "position", pa.array(postings.positions[pivots[pair_rows]])
    )
    return pairs.append_column("crowd", pa.array(member_counts))


def generate_cross_side_pairs(
    batches: Batches, tile_keys: Sequence[str], threshold_percent: int
) -> Batches:
    """Yield the candidate pairs (``CANDIDATES_SCHEMA``) in each tile that differ in both ``side`` and ``component``.

    The postings must be sorted by ``tile_keys`` and ``side``.
    """
    for batch in _rebatch_by_key(batches, tile_keys):
        postings = _Postings(batch, threshold_percent)
        components = batch["component"].to_numpy()
        previous_tokens = (
            batch["previous"].dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        starts, ends = (
            _find_group_ends(batch, keys) for keys in ([*tile_keys, "side"], tile_keys)
        )
        n_pairs = postings.n_members * (
            postings.offsets[ends] - postings.offsets[starts]
        )
        for chunk in (
            slice(*run)
            for run in runs(lengths_to_offsets(n_pairs)[:-1] // PAIRS_PER_BATCH)
        ):
            lengths = ends[chunk] - starts[chunk]
            left = np.repeat(np.arange(chunk.start, chunk.stop), lengths)
            right = expand_ranges(starts[chunk], lengths)
            # Skip duplicate pairs: groups that also share the previous token were already compared on that token.
            is_first_match = (previous_tokens[left] != previous_tokens[right]) | (
                previous_tokens[left] < 0
            )
            is_candidate = (
                is_first_match
                & (components[left] != components[right])
                & postings.have_room(left, right)
            )
            left = left[is_candidate]
            right = right[is_candidate]
            member_indices = expand_ranges(
                postings.offsets[left], postings.n_members[left]
            )
            yield postings.expanded(
                member_indices, np.repeat(right, postings.n_members[left])
            )[0]


class _Postings:
    """A batch as NumPy arrays. Postings are indexed by row, and members by position in the flattened member lists."""

    def __init__(self, batch: pa.RecordBatch, threshold_percent: int):
        flat_members = batch["members"].flatten()
        self._percent = threshold_percent
        self.sizes = batch["size"].to_numpy()
        self.positions = batch["position"].to_numpy()
        self.n_members = pc.list_value_length(batch["members"]).to_numpy()
        self.offsets = lengths_to_offsets(self.n_members)
        self.members = flat_members.field("member").to_numpy()
        self._member_sizes = np.repeat(self.sizes, self.n_members)
        self._signatures = (
            flat_members.field("signature")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SIGNATURE_WORDS)
        )

    def have_room(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether two groups can meet the threshold if this is their first shared token (positional filter)."""
        max_overlap = np.minimum(
            *(self.sizes[rows] - self.positions[rows] for rows in (left, right))
        )
        return meets_jaccard_threshold(
            max_overlap, self.sizes[left] + self.sizes[right], self._percent
        )

    def expanded(
        self, member_indices: np.ndarray, posting_rows: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Pair each member with the members of the corresponding posting that pass the signature filter.

        Returns the pairs and the posting row of each pair.
        """
        lengths = self.n_members[posting_rows]
        left = np.repeat(member_indices, lengths)
        right = expand_ranges(self.offsets[posting_rows], lengths)
        size_sums = self._member_sizes[left] + self._member_sizes[right]
        hamming_distances = np.bitwise_count(
            self._signatures[left] ^ self._signatures[right]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = (left != right) & meets_jaccard_threshold(
            (size_sums - hamming_distances) // 2, size_sums, self._percent
        )
        pairs = [
            self.members[left[is_candidate]],
            self.members[right[is_candidate]],
            size_sums[is_candidate],
        ]
        return (
            pa.record_batch(pairs, ["one", "other", "both_sizes"]),
            np.repeat(posting_rows, lengths)[is_candidate],
        )


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    values = np.column_stack([batch[key].to_numpy() for key in keys])
    return np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1), True])


def _find_group_ends(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return, for each row, the end offset of its run of equal keys."""
    group_offsets = _find_group_offsets(batch, keys)
    return np.repeat(group_offsets[1:], np.diff(group_offsets))


def _rebatch_by_key(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no run of equal keys is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        if last_start := int(_find_group_offsets(rows, keys)[-2]):
            yield rows[:last_start]
        buffered = [rows[last_start:]]
    yield from buffered
