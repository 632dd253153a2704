"""Tests for chat layout detection and format/parse round trips. All chats are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.llm.made_up import table, with_conflicting_columns
from wattvane.llm.chat import format_conversations, extract_masked_texts, parse_turns
from wattvane.llm.chat_layouts import (
    Layout,
    ArrayTurnSource,
    canonical_turns,
    detect_layouts,
)

RECORDS_SCHEMA = "conv_id LONG, record_no LONG, record STRING"
TURNS_SCHEMA = "conv_id LONG, record_no LONG, turn INT, role STRING, text STRING"
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]


def messages(*turns, role="role", text="content") -> list[dict]:
    return [{role: speaker, text: content} for speaker, content in turns]


CASES = [
    ({"messages": messages(*EXCHANGE)}, "messages", EXCHANGE),
    ({"id": {"nested": [1]}, "messages": messages(*EXCHANGE)}, "messages", EXCHANGE),
    ({"messages": messages(("tool", None))}, "messages", [("tool", None)]),
    (
        {
            "messages": messages(
                ("user", [{"text": "H"}, {"text": "i"}]), ("assistant", "Yo")
            )
        },
        "message_parts",
        EXCHANGE,
    ),
    (
        {
            "conversations": messages(
                ("human", "Hi"), ("gpt", "Yo"), role="from", text="value"
            )
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Yo"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"output": "4", "input": "2 2", "instruction": "Add", "system": "Be brief"},
        "instruction_output",
        [("system", "Be brief"), ("user", "Add\n\n2 2"), ("assistant", "4")],
    ),
    ({"prompt": "Hi", "completion": None}, "prompt_completion", EXCHANGE[:1]),
    ({"question": "Hi", "answer": "Yo"}, "question_answer", EXCHANGE),
    ({"messages": messages(*EXCHANGE, role="speaker")}, None, None),
    ({"prompt": "Hi"}, None, None),
    ([1, 2], None, None),
]


def test_parses_each_layout_into_canonical_turns(spark):
    texts = [*(json.dumps(record) for record, _, _ in CASES), '{"prompt": ', "", None]
    records = table(
        spark,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
        RECORDS_SCHEMA,
    )

    actual = (
        detect_layouts(with_conflicting_columns(records, "layout turns"))
        .orderBy("conv_id")
        .collect()
    )

    expected = [(layout, turns) for _, layout, turns in CASES] + [(None, None)] * 3
    assert [(row.layout, row.turns) for row in actual] == expected
    assert actual[0].fingerprint == actual[1].fingerprint != actual[3].fingerprint


def test_supports_custom_layouts(spark):
    layout = Layout(
        "log", (ArrayTurnSource("log", "who", "said", roles={"bot": "assistant"}),)
    )
    record = json.dumps({"log": messages(("bot", "Yo"), role="who", text="said")})
    turns = canonical_turns(
        detect_layouts(table(spark, [(1, 4, record)], RECORDS_SCHEMA), [layout])
    )
    assert turns.collect() == [(1, 4, 0, "assistant", "Yo")]


def test_applies_chat_template_and_loss_mask(spark):
    turns = table(
        spark,
        [(1, 0, 1, "assistant", "😀</turn>"), (1, 0, 0, "user", "Hi")],
        TURNS_SCHEMA,
    )
    formatted = format_conversations(turns)

    (row,) = formatted.collect()

    assert (
        row.formatted
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>😀<\\/turn></turn>\n"
    )
    assert row.loss_spans == [(47, 9)]
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "/turn>",
        "turn>",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    input_turns = [
        (
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(500)
    ]
    input_turns.append(("assistant", "<" + "\\" * 300_000 + "text>"))
    rows = [(1, i // 2, i % 2, *turn) for i, turn in enumerate(input_turns)]
    edge_cases = [
        (0, 0, "a", "y"),
        (0, 0, "a", "x"),
        (0, 0, "a", "x"),
        (None, 0, None, "z"),
        (0, None, "b"),
    ]
    turns = table(spark, rows + [(None, *row) for row in edge_cases], TURNS_SCHEMA)

    parts = format_conversations(
        with_conflicting_columns(turns, "part head start"), records_per_part=16
    )

    formatted = F.col("formatted")
    parsed = parts.orderBy(F.asc_nulls_last("part")).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        extract_masked_texts(formatted, F.col("loss_spans")).alias("masked"),
    )
    conv_rows = parsed.where("conv_id = 1").collect()
    null_id_rows = parsed.where("conv_id IS NULL").collect()
    assert max(len(row.turns) for row in conv_rows) == 32
    assert [turn for row in conv_rows for turn in row.turns] == input_turns
    assistant_texts = [text for role, text in input_turns if role == "assistant"]
    assert [text for row in conv_rows for text in row.masked] == assistant_texts
    expected_null_id_turns = [("a", "x"), ("a", "x"), ("a", "y"), ("b", ""), ("", "z")]
    assert [
        turn for row in null_id_rows for turn in row.turns
    ] == expected_null_id_turns


def test_empty_input_returns_no_rows(spark):
    turns = canonical_turns(detect_layouts(table(spark, [], RECORDS_SCHEMA)))
    assert format_conversations(turns).collect() == []
