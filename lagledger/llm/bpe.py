"""Distributed BPE encoding using a tree merge, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded by separate tasks. The
encodings are then merged bottom-up. Only tokens near a split boundary can be wrong, so a window around the boundary
is re-encoded and doubled in size until its tokens match those of both halves.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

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

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 128
# A token sequence is a valid BPE encoding if every adjacent pair is, so one shared token would be enough to splice
# two encodings. The extra tokens ensure that the pre-tokenization boundaries are aligned as well.
MIN_MATCHING_TOKENS = 16


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile = None,
    *,
    leaf_chars: int = LEAF_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Encode each document exactly as the ``tokenizers`` library does without special tokens.

    Returns ``doc_id``, ``ids`` (see :mod:`lagledger.llm.vocabulary`) and ``n_tokens``, one row per input row,
    including duplicates and null ids. Null or empty text produces no tokens. Texts of up to ``leaf_chars`` characters
    form a single leaf and are encoded map-side; only longer texts are shuffled. Empty input produces empty output.

    If ``decode`` is set, the result also includes the ``text`` column that :func:`decode_documents` would add. This
    avoids a second Python worker per task, with its own copy of the tokenizer.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def apply_encoder(
        df: DataFrame, encode: Callable[[Batches, TokenizerCodec], Batches]
    ) -> DataFrame:
        def encode_partition(batches: Batches) -> Batches:
            codec = worker_state(TokenizerCodec, tokenizer_bc.value)
            return (
                _decode_batches(encode(batches, codec), codec)
                if decode
                else encode(batches, codec)
            )

        return map_batches(
            df,
            encode_partition,
            f"doc_id long, ids binary{', text string' if decode else ''}",
            keeps_state=True,
        )

    texts_df = select_sanitized_texts(documents)
    is_long = F.length("text") > leaf_chars
    leaves_df = _encode_leaves_distributed(
        texts_df.filter(is_long), tokenizer_bc, leaf_chars
    )
    encoded_df = apply_encoder(texts_df.filter(~is_long), _encode_batches).union(
        apply_encoder(leaves_df, _merge_leaf_batches)
    )
    return encoded_df.withColumn("n_tokens", (F.length("ids") / ID_BYTES).cast("long"))


def decode_documents(
    encoded_df: DataFrame, tokenizer: TokenizerFile = None
) -> DataFrame:
    """Decode ``ids`` into ``text`` as the ``tokenizers`` library does, including special tokens.

    Other columns pass through. Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer)

    def decode_partition(batches: Batches) -> Batches:
        return _decode_batches(
            batches, worker_state(TokenizerCodec, tokenizer_bc.value)
        )

    df = encoded_df.drop("text")
    return map_batches(
        df, decode_partition, f"{df.schema.toDDL()}, text string", keeps_state=True
    )


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively split a text in half, yielding leaves of at most ``leaf_chars`` characters in order."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from split_into_leaves(text[: len(text) // 2], leaf_chars)
        yield from split_into_leaves(text[len(text) // 2 :], leaf_chars)


def merge_leaf_encodings(
    leaves: Sequence[EncodedText], codec: TokenizerCodec
) -> EncodedText:
    """Merge leaf encodings into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_leaf_encodings(leaves[:middle], codec)
    right = merge_leaf_encodings(leaves[middle:], codec)
    window_chars = INITIAL_WINDOW_CHARS
    while (ids := _splice_encodings(left, right, window_chars, codec)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _splice_encodings(
    left: EncodedText, right: EncodedText, window_chars: int, codec: TokenizerCodec
) -> np.ndarray | None:
    """Splice two encodings by re-encoding ``window_chars`` characters on each side of the boundary.

    Returns ``None`` if the window is too small.
    """
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    window_ids, tail_ids, head_ids = map(codec.encode_one, (tail + head, tail, head))
    min_overlap = MIN_MATCHING_TOKENS + codec.longest_added_token

    def count_stable_tokens(
        part: str, part_ids: np.ndarray, joined_ids: np.ndarray, half: EncodedText
    ) -> int | None:
        """Count the tokens at the window's edge that the merge leaves unchanged.

        All id arrays are ordered from that edge inwards. Returns ``None`` if the window is too small.
        """
        count = _common_prefix_length(part_ids, joined_ids)
        if len(part) == len(half.text):
            return count
        overlap = (
            count
            + _common_prefix_length(part_ids[::-1], half.ids[::-1])
            - len(part_ids)
        )
        # Unicode normalization reorders a run of combining marks as a whole, so the window must include its end.
        is_all_marks = all(
            unicodedata.category(character).startswith("M") for character in part
        )
        return count if overlap >= min_overlap and not is_all_marks else None

    n_prefix = count_stable_tokens(tail, tail_ids, window_ids, left)
    if n_prefix is None:
        return None
    n_suffix = count_stable_tokens(
        head,
        head_ids[::-1],
        window_ids[n_prefix:][::-1],
        EncodedText(right.text, right.ids[::-1]),
    )
    if n_suffix is None:
        return None
    left_ids = left.ids[: len(left.ids) - len(tail_ids) + n_prefix]
    return np.concatenate(
        [
            left_ids,
            window_ids[n_prefix : len(window_ids) - n_suffix],
            right.ids[len(head_ids) - n_suffix :],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _encode_leaves_distributed(
    texts_df: DataFrame, tokenizer_bc: Broadcast, leaf_chars: int
) -> DataFrame:
    """Split texts into leaves, encode them in parallel, then repartition by document and sort by leaf index."""
    # The digest distinguishes rows that share an id. Unlike a row number, it is deterministic across task retries.
    leaf_schema = "doc_id long, digest long, leaf long, text string"

    def split_texts(batches: Batches) -> Batches:
        for chunk in steps(batches):
            indexed_texts = enumerate(chunk["text"].to_pylist())
            row_indices, leaf_indices, leaves = zip(
                *(
                    (i, *leaf)
                    for i, text in indexed_texts
                    for leaf in enumerate(split_into_leaves(text, leaf_chars))
                )
            )
            keys = chunk.select(["doc_id", "digest"]).take(list(row_indices))
            yield keys.append_column("leaf", pa.array(leaf_indices)).append_column(
                "text", pa.array(leaves)
            )

    def encode_leaves(batches: Batches) -> Batches:
        codec = worker_state(TokenizerCodec, tokenizer_bc.value)
        for chunk in steps(batches):
            yield chunk.append_column("ids", codec.encode(chunk["text"]))

    # Salt the digest with the partition id so that one task doesn't merge every copy of a heavily duplicated row.
    leaves_df = map_batches(
        texts_df.withColumn("digest", xxhash64("text", spark_partition_id())),
        split_texts,
        leaf_schema,
    )
    repartitioned_df = leaves_df.repartition("doc_id", "digest", "leaf")
    encoded_df = map_batches(
        repartitioned_df, encode_leaves, f"{leaf_schema}, ids binary", keeps_state=True
    )
    return encoded_df.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "leaf"
    )


def _merge_leaf_batches(batches: Batches, codec: TokenizerCodec) -> Batches:
    rows = (row for chunk in steps(batches) for row in chunk.to_pylist())
    for (doc_id, _), group in groupby(rows, itemgetter("doc_id", "digest")):
        leaves, n_copies = {}, 0
        for row in group:
            leaves[row["leaf"]] = EncodedText(
                row["text"], np.frombuffer(row["ids"], ID_TYPE)
            )
            n_copies += row["leaf"] == 0
        ids = merge_leaf_encodings(list(leaves.values()), codec).ids.tobytes()
        yield from repeat(
            pa.record_batch({"doc_id": pa.array([doc_id], pa.int64()), "ids": [ids]}),
            n_copies,
        )


def _encode_batches(batches: Batches, codec: TokenizerCodec) -> Batches:
    for chunk in steps(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": codec.encode(chunk["text"])}
        )


def _decode_batches(batches: Batches, codec: TokenizerCodec) -> Batches:
    for chunk in steps(batches, "ids"):
        yield chunk.append_column("text", codec.decode(chunk["ids"].fill_null(b"")))
