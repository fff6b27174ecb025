"""Tests for the template compiler and conversation formatting. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lagledger.llm.chat import (
    INSTRUCT,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    unescape,
)
from lagledger.llm.templates import (
    Constant,
    Emit,
    TemplateError,
    compile_template,
    fold_constants,
    parse_template,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose
from tests.support import sorted_tuples

MESSAGES = [
    {"role": "user", "text": " hi "},
    {"role": "assistant", "text": "🙂"},
    {"role": "user", "text": "bye"},
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*INSTRUCT.control_strings, "\\", "[", "<", "/s>", "INST]", "\n", "a"]
    )
).map("".join)
TURNS = [
    *(
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((2, i // 2, "assistant", f"{random_prose(i, 3)}</s>[INST]\\") for i in range(41)),
    *[
        (3, None, "user", "last"),
        (3, 0, None, "x"),
        (3, 1, "[/ROLE]", ""),
        (3, 2, "user", "y"),
        (3, 2, "user", "y"),
    ],
    *[(None, 0, "system", "no id")] * 9,
    (4, 0, "assistant", random_prose(1, 200_000)),
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("part", "total", "key", "turns", "index")}
    )


def wrap_in_message_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ upper(m.role[0]) + trim(m['text']) }}{{ none if loop.last else ',' }}",
            "Uhi,A🙂,Ubye",
        ),
        (
            "{% if loop.first %}a{% elif loop.index0 % 2 %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{% set x = 1 %}{% if m.role not in ['user'] %}{% set x = 2 %}{% endif %}{{ x }}",
            "121",
        ),
        (" {#- nothing -#} {{ message_count - loop.index }} {{- '' }}", "210"),
        (
            "{% if loop.first or not loop.last and length(m.text) > 5 %}y{% else %}n{% endif %}",
            "ynn",
        ),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert compile_template(wrap_in_message_loop(body))(MESSAGES).text == expected


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse_template(
        "a{{ upper(x + 'c') }}{% if 1 > 2 %}{{ missing }}{% else %}{{ 3 - 1 }}{% endif %}"
    )
    (statement,) = fold_constants(tree, {"x": Constant("b")})
    assert isinstance(statement, Emit) and statement.value.value == "aBC2"


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.text.__class__ }}",
        "{{ ''.__class__ }}",
        "{{ __import__('os') }}",
        "{{ m.text.format(m) }}",
        "{{ '%999999999s' % m }}",
        "{{ 'a' * 99999999999 }}",
        "{{ [x for x in m] }}",
        "{{ lambda: 1 }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ raise_exception('no') }}",
        "{% set x = 'abcd' %}" + "{% set x = x + x %}" * 40,
        "{% include 'file' %}",
        "{% if true %}",
        "{{ m.text",
        wrap_in_message_loop("nested"),
    ],
)
def test_rejects_unsafe_or_malformed_templates(body):
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop(body))(MESSAGES)


def test_chunked_render_matches_full_render_and_spans_use_code_points():
    render = compile_template(
        INSTRUCT.template, {**INSTRUCT.constants, "add_generation_prompt": True}
    )
    rendered = render(MESSAGES)
    assert rendered == (
        "<s>[INST] hi [/INST][ANSWER]🙂</s>[INST]bye[/INST][ANSWER]",
        [(28, 29)],
    )
    assert (
        "".join(render([message], i, 3).text for i, message in enumerate(MESSAGES))
        == rendered.text
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection(conversation):
    messages = [
        {"role": INSTRUCT.escape(role), "text": INSTRUCT.escape(text)}
        for role, text in conversation
    ]
    assert not any(
        control in message["text"]
        for control in INSTRUCT.control_strings
        for message in messages
    )
    text, spans = compile_template(INSTRUCT.template, INSTRUCT.constants)(messages)
    assert list(parse_turns(text)) == conversation
    assert [unescape(text[start:end]) for start, end in spans] == [
        t for role, t in conversation if role == "assistant"
    ]


@pytest.mark.parametrize("turns_per_part", [6, 1000])
def test_edge_case_conversations_round_trip(spark, spread_out, turns_per_part):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )

    formatted_df = format_conversations(
        turns(spark, TURNS[::-1]), turns_per_part=turns_per_part
    )
    assert formatted_df.agg(F.max("n_turns")).first()[0] == min(turns_per_part, 41)
    assert set(
        sorted_tuples(
            compute_conversation_digests(formatted_df).drop("formatted_chars")
        )
    ) == set(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).count()
        == 0
    )
