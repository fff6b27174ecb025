"""Compare encoding, decoding and token counting with the tokenizers library."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lagledger.llm.bpe import (
    EncodedText,
    merge_leaf_encodings,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from lagledger.llm.queries import bpe_round_trip, document_token_counts, read_table
from lagledger.llm.token_counts import MergeTable, TokenCounter, count_tokens
from lagledger.llm.vocabulary import TokenizerCodec
from lagledger.llm.words import WordCache
from tests.llm.corpora import (
    BYTE_BPE,
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    random_fragment_text,
    reference_token_ids,
    random_prose,
    unpack,
)

NON_WHITESPACE_FRAGMENTS = [
    fragment for fragment in FRAGMENTS if not fragment.isspace()
]
SENTENCE_EDGES = [
    " ",
    " J",
    "\u030c",
    "a",
    ".",
    ",",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
ADVERSARIAL_TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *(random_fragment_text(seed, 600) for seed in range(20)),
    *(random_fragment_text(seed, 600, NON_WHITESPACE_FRAGMENTS) for seed in range(20)),
    *(random_fragment_text(seed, 900, ["'", "s", "l", "!"]) for seed in range(5)),
    *(random_prose(seed, 400).replace(" ", "") for seed in range(5)),
    "e" + "́" * 1500 + "̣" + "x" * 50,
    *(random_fragment_text(seed, 9, SENTENCE_EDGES) for seed in range(300)),
    "x" + " " * 2000 + "y",
    "<|endoftext|>" * 150,
]
LONG_TEXT = random_prose(1, 3000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (20, LONG_TEXT),
    (20, random_prose(2, 900)),
    (None, LONG_TEXT),
    (None, "short"),
]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["word", "byte"])
def file(request):
    return request.param


@pytest.fixture(scope="module")
def tokenizer(file):
    return Tokenizer.from_file(str(file))


@pytest.mark.parametrize("leaf_chars", [37, 700])
def test_merged_leaf_encodings_match_full_text_encoding(tokenizer, leaf_chars):
    codec = TokenizerCodec(tokenizer.to_str())
    for text in ADVERSARIAL_TEXTS:
        leaves = [
            EncodedText(leaf, codec.encode_one(leaf))
            for leaf in split_into_leaves(text, leaf_chars)
        ]
        assert merge_leaf_encodings(leaves, codec).ids.tolist() == reference_token_ids(
            tokenizer, text
        )


def test_merging_text_without_spaces_reencodes_only_a_small_window(
    tokenizer, monkeypatch
):
    codec = TokenizerCodec(tokenizer.to_str())
    text = LONG_TEXT.replace(" ", "")
    leaves = [
        EncodedText(leaf, codec.encode_one(leaf))
        for leaf in split_into_leaves(text, len(text) - 1)
    ]
    encode_one, window_lengths = codec.encode_one, []
    monkeypatch.setattr(
        codec,
        "encode_one",
        lambda window: window_lengths.append(len(window)) or encode_one(window),
    )
    assert merge_leaf_encodings(leaves, codec).ids.tolist() == reference_token_ids(
        tokenizer, text
    )
    assert max(window_lengths) <= 512


def test_batch_encoding_and_counting_match_per_text_results(tokenizer):
    expected = [reference_token_ids(tokenizer, text) for text in ADVERSARIAL_TEXTS]
    codec = TokenizerCodec(tokenizer.to_str())
    counter = TokenCounter(tokenizer.to_str())
    for _ in ("new words", "remembered words"):
        assert (
            list(map(unpack, codec.encode(pa.array(ADVERSARIAL_TEXTS)).to_pylist()))
            == expected
        )
        assert counter(pa.array(ADVERSARIAL_TEXTS)).tolist() == list(map(len, expected))


def test_overlapping_pairs_merge_from_the_left_and_never_across_sequences():
    merges = MergeTable(np.array([[0, 0, 1], [1, 0, 2]]))
    lengths = np.array([1, 0, 2, 3, 4, 5, 1])
    assert merges.surviving(np.zeros(lengths.sum(), np.int64), lengths).tolist() == [
        1,
        0,
        1,
        1,
        2,
        2,
        1,
    ]


def test_word_cache_returns_all_results_when_full():
    cache = WordCache(lambda words: [word.upper() for word in words], capacity=4)
    for seed in range(5):
        words = [*set(random_prose(seed, 30).split()), "x" * 100]
        assert cache(pa.array(words)) == [word.upper() for word in words]


def test_encodes_and_decodes_edge_case_rows(spark, spread_out, file, tokenizer):
    decoded = encode_documents(
        documents(spark, ROWS), file, leaf_chars=500, decode=True
    ).collect()
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in ROWS]
    assert Counter(
        (row.doc_id, tuple(unpack(row.ids)), row.n_tokens, row.text) for row in decoded
    ) == Counter(
        (doc_id, tuple(ids), len(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_null_and_unknown_ids_decode_to_empty_strings(spark, file, tokenizer):
    ids = [5, 4_000_000_000, 700]
    df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(), "old"), (None, "old")],
        "ids binary, text string",
    )
    assert [row.text for row in decode_documents(df, file).collect()] == [
        tokenizer.decode(ids),
        "",
    ]


def test_counts_tokens_in_edge_case_rows(spark, spread_out, file, tokenizer):
    assert Counter(
        map(tuple, count_tokens(documents(spark, ROWS), file).collect())
    ) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in ROWS
    )


def test_counts_tokens_in_single_long_word(spark, file, tokenizer):
    word = random_fragment_text(1, 30_000, list("abcdefghijklmnopqrstuvwxyz"))
    assert count_tokens(documents(spark, [(1, word)]), file).first().n_tokens == len(
        reference_token_ids(tokenizer, word)
    )


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(encode_documents(documents(spark, []))).count() == 0
    assert count_tokens(documents(spark, [])).count() == 0


def test_jobs_match_tokenizers_library_on_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    document_rows = read_table(spark, source_dir, "documents").collect()
    expected = {
        row.doc_id: len(reference_token_ids(tokenizer, row.text))
        for row in document_rows
    }
    counts = document_token_counts(spark, source_dir).collect()
    assert {row.doc_id: row.n_tokens for row in counts} == expected
    assert {row.doc_id for row in counts if row.over_limit} == {
        doc_id for doc_id, n in expected.items() if n > 2048
    }

    def summarize_encoding(ids: list[int]) -> tuple[int, str, str]:
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    actual = {
        row.doc_id: tuple(row[1:])
        for row in bpe_round_trip(spark, source_dir).collect()
    }
    assert actual == {
        row.doc_id: summarize_encoding(reference_token_ids(tokenizer, row.text))
        for row in document_rows
    }
