"""Tests that sequence packing is lossless and adds little padding."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lagledger.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from lagledger.llm.queries import packed_pieces, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    reference_token_ids,
    random_prose,
    unpack,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_prose(seed, seed * 7 % 90) for seed in range(200)),
    random_prose(0, 4000),
]


def sequence_lengths(pieces) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def layout(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = BestFitPacker(capacity=10, max_open=2, max_padding=10)
    assert layout(packer.pack(make_pieces(5, 7, 2, 6))) == [[7, 2]]
    assert layout(packer.open) == [[6], [5]]


def test_packer_splits_piece_to_fill_window_exceeding_max_padding():
    packer = BestFitPacker(capacity=10, max_open=2, max_padding=2)
    assert layout(packer.pack(make_pieces(5, 7, 6))) == [[7, 3]]
    assert layout(packer.drain()) == [[5, 3]]


def naive_packer(
    lengths: list[int], capacity: int, max_open: int, max_padding: int
) -> tuple[list, list]:
    """Return the emitted and open windows. Among equally full windows, the least recently updated ranks first."""
    emitted, windows = [], []
    for length in (
        min(capacity, doc_length - start)
        for doc_length in lengths
        for start in range(0, doc_length, capacity)
    ):
        windows.sort(key=sum, reverse=True)
        candidates = [
            i for i, window in enumerate(windows) if sum(window) + length <= capacity
        ]
        if not candidates and len(windows) == max_open and length < capacity:
            emitted.append(windows.pop(0))
            if (free_capacity := capacity - sum(emitted[-1])) > max_padding:
                emitted[-1].append(free_capacity)
                length -= free_capacity
        window = [*(windows.pop(candidates[0]) if candidates else []), length]
        (emitted if sum(window) == capacity else windows).append(window)
    return emitted, sorted(windows, key=sum, reverse=True)


@given(
    st.lists(st.integers(1, 45), max_size=60),
    st.integers(1, 20),
    st.integers(1, 4),
    st.integers(0, 20),
)
def test_packer_matches_naive_implementation(lengths, capacity, max_open, max_padding):
    packer = BestFitPacker(capacity, max_open, max_padding)
    emitted = layout(packer.pack(make_pieces(*lengths)))
    assert (emitted, layout(packer.open)) == naive_packer(
        lengths, capacity, max_open, max_padding
    )


@pytest.mark.parametrize("max_padding", [0, 4, 256])
def test_packed_pieces_reconstruct_every_document(spark, spread_out, max_padding):
    df = documents(spark, enumerate(TEXTS))
    pieces = pack_documents(
        df, capacity=256, open_windows=4, max_padding=max_padding
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += unpack(piece.ids)
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    assert reconstructed == {
        doc_id: [*reference_token_ids(tokenizer, text), 2]
        for doc_id, text in enumerate(TEXTS)
    }
    assert all(piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces)

    lengths = sorted(sequence_lengths(pieces).values())
    assert lengths[-1] <= 256 and lengths[1] >= 256 - max_padding
    if max_padding == 256:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= 256
        )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (None, None)])
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 3): 2,
        (None, 2): 1,
        (None, 1): 1,
    }
    assert list(sequence_lengths(pieces).values()) == [9]
    assert pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = pack_documents(documents(spark, [(1, text)]), capacity=16)
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(["pieces", "n_tokens", "offsets"], lit("extra"))
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=16, padding_id=7).collect()
    assert assemble_sequences(pieces_df.limit(0)).count() == 0
    assert unpack(sequence.ids) == [
        *reference_token_ids(Tokenizer.from_file(str(WORD_BPE)), text),
        2,
        *[7] * padding,
    ]


def test_job_packs_sample_data_with_under_one_percent_padding(spark, data_dir):
    pieces = packed_pieces(spark, data_dir / "sf0.01").collect()
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    rows = read_table(spark, data_dir / "sf0.01", "documents").collect()
    token_ids = {
        row.doc_id: np.array([*reference_token_ids(tokenizer, row.text), 2], "<u4")
        for row in rows
    }
    assert all(
        piece.ids_crc32 == crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lengths = sequence_lengths(pieces).values()
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
