"""Bounded-space online bin packing of documents into training sequences.

Each partition keeps a fixed number of windows open and assigns each incoming document to the best-fitting one. If
the document fits in none, the fullest window is emitted and a new one is opened. Only the windows still open at the
end are shuffled, to be merged with the leftovers of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    struct,
    when,
)

from lagledger.llm.batches import (
    Batches,
    map_batches,
    steps,
    select_sanitized_texts,
    worker_state,
)
from lagledger.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    TokenizerCodec,
    TokenizerFile,
    broadcast_tokenizer,
)
from lagledger.llm.words import as_list
from lagledger.sinks.scratch import materialize

# Number of partitions whose leftovers are merged together. Each merge task leaves one partially filled sequence.
PARTITIONS_PER_MERGE = 4
WINDOWS_PER_BATCH = 256

_LONG_COLUMNS = ("sequence_id", "offset", "doc_id", "doc_tokens", "start")
_SCHEMA = f"{', '.join(f'{name} long' for name in _LONG_COLUMNS)}, ids binary, leftover boolean"
_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _LONG_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
# A sequence id encodes the partition id, a flag bit for merged leftovers, and a counter.
_PARTITION_SHIFT, _MERGED_BIT = 32, 1 << 31


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class PackingWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass
class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` windows, sorted in ``open`` from fullest to emptiest."""

    capacity: int
    max_open: int
    max_padding: int
    open: list[PackingWindow] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[PackingWindow]:
        """Assign pieces to windows, yielding each window as it is closed."""
        for piece in pieces:
            for start in range(0, piece.length, self.capacity):
                yield from self._place(piece.part(start, start + self.capacity))

    def drain(self) -> Iterator[PackingWindow]:
        """Repack and flush the open windows, so that only the last one can exceed ``max_padding``."""
        final_packer = BestFitPacker(self.capacity, 1, self.max_padding)
        yield from final_packer.pack(
            piece for window in self.open for piece in window.pieces
        )
        yield from final_packer.open
        self.open = []

    def _place(self, piece: Piece) -> Iterator[PackingWindow]:
        best_index = bisect_left(self.open, piece.length, key=attrgetter("room"))
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else PackingWindow(self.capacity)
        )
        if len(self.open) == self.max_open and piece.length < self.capacity:
            fullest = self.open.pop(0)
            if (free_slots := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
            yield fullest
        window.add(piece)
        if window.room:
            insort(self.open, window, key=attrgetter("room"))
        else:
            yield window


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile = None,
    *,
    capacity: int = 4096,
    eos_id: int = 2,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (see :mod:`lagledger.llm.vocabulary`), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Every
    token belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0. Sequence ids are unique
    but not consecutive; the layout depends on the input partitioning.

    A document is split only if it is longer than a sequence, or to fill a window that would otherwise be emitted with
    more than ``max_padding`` free slots. Set ``max_padding`` to ``capacity`` to split only oversized documents. Null
    or empty text encodes to just ``eos_id``. Every row is treated as a document, including duplicates and rows with a
    null id. Empty input returns no rows.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Batches) -> Iterator[Piece]:
        codec = worker_state(TokenizerCodec, tokenizer_broadcast.value)
        for batch in steps(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), as_list(codec.encode(batch["text"]))
            ):
                yield Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes)

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        sequence_ids = _generate_sequence_ids(0)
        yield from _windows_to_batches(
            packer.pack(tokenize_batches(batches)), sequence_ids
        )
        yield from _windows_to_batches(packer.open, sequence_ids, leftover=True)

    def merge_leftovers(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        sequence_ids = _generate_sequence_ids(_MERGED_BIT)
        pieces = (
            Piece(**row)
            for batch in steps(batches, "ids")
            for row in batch.select(Piece._fields).to_pylist()
        )
        yield from _windows_to_batches(packer.pack(pieces), sequence_ids)
        yield from _windows_to_batches(packer.drain(), sequence_ids)

    # Materialize so that both consumers see the same layout, even if a task is retried with a different row order.
    packed = materialize(
        map_batches(
            select_sanitized_texts(documents), pack_partition, _SCHEMA, keeps_state=True
        )
    )
    merge_group = floor(
        shiftright("sequence_id", _PARTITION_SHIFT) / PARTITIONS_PER_MERGE
    )
    leftovers = packed.filter("leftover").repartition(merge_group)
    merged = map_batches(
        leftovers.sortWithinPartitions(F.length("ids").desc(), "doc_id", "start"),
        merge_leftovers,
        _SCHEMA,
    )
    length = (F.length("ids") / ID_BYTES).cast("long").alias("length")
    pieces = packed.filter(~col("leftover")).unionByName(merged)
    return pieces.select(
        "doc_id", "start", length, "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces from :func:`pack_documents` into ``sequence_id``, ``ids``, ``n_tokens`` and piece ``offsets``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. Pieces must have no duplicates or nulls,
    as returned by that function. Extra columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(np.array([padding_id], ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _generate_sequence_ids(start: int) -> Iterator[int]:
    return count(TaskContext.get().partitionId() << _PARTITION_SHIFT | start)


def _windows_to_batches(
    windows: Iterable[PackingWindow],
    sequence_ids: Iterator[int],
    leftover: bool = False,
) -> Batches:
    windows_with_ids = zip(windows, sequence_ids)
    while chunk := list(islice(windows_with_ids, WINDOWS_PER_BATCH)):
        rows = []
        for window, sequence_id in chunk:
            offset = 0
            for piece in window.pieces:
                rows.append((sequence_id, offset, *piece, leftover))
                offset += piece.length
        yield pa.record_batch([list(column) for column in zip(*rows)], _ARROW_SCHEMA)
