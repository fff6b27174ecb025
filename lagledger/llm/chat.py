"""Format conversations as training text, with the spans used to compute the loss."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagledger.llm.batches import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    sanitize_text,
    steps,
)
from lagledger.llm.templates import compile_template
from lagledger.operators.lookups import lookup
from lagledger.operators.ordered import OrderedRows, running_sum
from lagledger.sinks.scratch import materialize

TURNS_PER_PART = 1000
ROWS_PER_BATCH = 256

_FORMATTED_SCHEMA = (
    "conv_id long, part long, n_parts long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see :mod:`lagledger.llm.templates`) with its constants and reserved control strings.

    Control strings must have at least two characters and no backslash. Each message has a ``role`` and a ``text``.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters, and must not have a backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control string."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :meth:`ChatFormat.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT = ChatFormat(
    """
    {{- begin }}
    {%- for message in messages %}
        {%- if message.role == "user" -%}
            [INST]{{ message.text }}[/INST]
        {%- elif message.role == "assistant" -%}
            [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ end }}
        {%- else -%}
            [ROLE]{{ message.role }}[/ROLE]{{ message.text }}{{ end }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
    ),
    constants={"begin": "<s>", "end": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_TURN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[ANSWER](?P<assistant>.*?)</s>|\[ROLE](?P<role>.*?)\[/ROLE](?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``: the zero-based ``start`` and
    ``end`` code point offsets of the template's generation blocks. Each conversation produces one row (part 0) unless
    it has more than ``turns_per_part`` turns. Longer conversations are split into parts and rendered in parallel;
    concatenating the parts in order gives the full text.

    Roles and texts are escaped before rendering, and nulls become empty strings. Turns are ordered by ``turn``, nulls
    last, then by role and text. Duplicate rows are kept as separate turns. Rows with a null id form one conversation.
    Empty input returns no rows.
    """
    compile_template(chat_format.template, chat_format.constants)
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_parts(batches: Batches) -> Iterator[tuple]:
        render = compile_template(chat_format.template, chat_format.constants)
        for batch in batches:
            for conv_id, part, total, part_turns in zip(
                *(column.to_pylist() for column in batch.columns[:3]), batch["turns"]
            ):
                messages = [
                    {key: chat_format.escape(turn[key]) for key in ("role", "text")}
                    for turn in part_turns.as_py()
                ]
                n_parts = -(-total // turns_per_part)
                yield conv_id, part, n_parts, len(messages), *render(
                    messages, part * turns_per_part, total
                )

    return map_batches(
        _split_into_parts(turns, turns_per_part),
        lambda batches: _rows_to_batches(render_parts(batches), schema),
        _FORMATTED_SCHEMA,
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a text rendered with ``INSTRUCT``."""
    for turn in _INSTRUCT_TURN.finditer(text):
        yield (
            turn.lastgroup if turn["role"] is None else unescape(turn["role"])
        ), unescape(turn[turn.lastgroup])


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse and hash ``INSTRUCT`` conversations, to audit that formatting neither lost nor leaked any text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars``. Text is
    shuffled only for multi-part conversations. SHA-256 is sequential, so each of those streams through a single task,
    which holds only a few parts in memory at a time.
    """
    shuffle_ddl = f"conv_id long, part long, digests struct<{_DIGESTS_SCHEMA}>, unread struct<{_FORMATTED_SCHEMA}>"
    shuffle_schema, result_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (shuffle_ddl, _DIGESTS_SCHEMA)
    )

    def digest_single_part(batches: Batches) -> Iterator[tuple]:
        for row in (row for chunk in steps(batches) for row in chunk.to_pylist()):
            payload = (
                (_digest_conversation(row["conv_id"], [row]), None)
                if row["n_parts"] == 1
                else (None, row)
            )
            yield row["conv_id"], row["part"], *payload

    def digest_multi_part(batches: Batches) -> Iterator[tuple]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for (conv_id, digests), parts in groupby(
            rows, itemgetter("conv_id", "digests")
        ):
            yield (
                tuple(digests.values())
                if digests
                else _digest_conversation(conv_id, (part["unread"] for part in parts))
            )

    partial_df = map_batches(
        formatted,
        lambda batches: _rows_to_batches(digest_single_part(batches), shuffle_schema),
        shuffle_ddl,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: _rows_to_batches(digest_multi_part(batches), result_schema),
        _DIGESTS_SCHEMA,
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for part in parts:
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        n_chars = n_chars + len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part: ``conv_id``, ``part``, the conversation's ``total`` turn count and sorted ``turns``."""
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(sanitize_text(col(name)).alias(name) for name in ("role", "text")),
    )
    # Wrap the id in a struct for a null-safe join key: null struct fields compare equal.
    rows = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        turn.alias("turn"),
    )
    sorted_turns = sort_array(collect_list("turn")).alias("turns")

    def aggregate_single_part(short_turns: DataFrame) -> DataFrame:
        conversations = short_turns.groupBy("key").agg(
            count("*").alias("total"), sorted_turns
        )
        return conversations.select(
            "key.conv_id", lit(0).cast("long").alias("part"), "total", "turns"
        )

    totals = rows.groupBy("key").agg(count("*").alias("total"))
    long_totals = materialize(totals.where(col("total") > turns_per_part))
    if long_totals.isEmpty():
        return aggregate_single_part(rows)
    joined_df = lookup(rows, long_totals, ["key"], "left")
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is enough.
    long_turns = joined_df.where(col("total").isNotNull()).withColumn(
        "copy", spark_partition_id()
    )
    indexed_df = (
        OrderedRows.of(long_turns, ["key"], ["turn", "copy"])
        .before(index=running_sum(lit(1)))
        .rows
    )
    parts = indexed_df.groupBy(
        "key.conv_id", floor(col("index") / turns_per_part).alias("part"), "total"
    )
    return aggregate_single_part(joined_df.where(col("total").isNull())).union(
        parts.agg(sorted_turns)
    )


def _rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Yield record batches, flushing at ``ROWS_PER_BATCH`` rows or ``CHUNK_BYTES`` characters of text."""
    while True:
        buffer, n_chars = [], 0
        while (
            len(buffer) < ROWS_PER_BATCH
            and n_chars < CHUNK_BYTES
            and (row := next(rows, None))
        ):
            buffer.append(row)
            n_chars += _count_chars(row)
        if not buffer:
            return
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema)


def _count_chars(values: Iterable) -> int:
    nested_chars = sum(
        _count_chars(value.values()) for value in values if isinstance(value, dict)
    )
    return nested_chars + sum(len(value) for value in values if isinstance(value, str))
