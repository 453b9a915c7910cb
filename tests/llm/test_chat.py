"""Tests for turn ordering, loss masking and format/parse round trips. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import table, with_conflicting_columns
from tillhouse.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
    parse_turns,
)


def format_and_parse(spark, rows, template=INSTRUCT):
    examples_df = format_conversations(
        with_conflicting_columns(table(spark, "conversations", rows)), template
    )
    return {
        row.conv_id: row
        for row in examples_df.withColumn(
            "turns", parse_turns(col("text"), template)
        ).collect()
    }


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Say </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    example = format_and_parse(spark, rows)[1]
    assert (
        example.text == "<s><<SYS>>Be brief<</SYS>>[INST]Hi[/INST][REPLY]Say <\\/s></s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Say <\\/s>"
    ]


def test_role_validation_reports_first_violation(spark):
    cases = {
        "system user assistant tool tool assistant": None,
        "assistant user": "starts with assistant",
        "user user assistant": "user after user",
        "user assistant system": "system after assistant",
        "user assistant user": "ends with user",
        "user robot": "unknown role 'robot'",
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    actual = format_and_parse(spark, rows)
    assert [(actual[n].violation, actual[n].valid) for n in sorted(actual)] == [
        (error, not error) for error in cases.values()
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(cluster):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "\U0001f600",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    expected = {
        n: [
            (rng.choice([*INSTRUCT.roles, random_text()]), random_text())
            for _ in range(1 + n % 9)
        ]
        for n in range(150)
    }
    actual = format_and_parse(
        cluster,
        [(n, 1500 * i, *turn) for n in expected for i, turn in enumerate(expected[n])],
    )
    assert {n: list(map(tuple, row.turns)) for n, row in actual.items()} == expected


def test_validation_state_carries_across_conversation_chunks(cluster):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(-5000, 5000)
    ]
    example = format_and_parse(cluster, rows)[1]
    assert example.valid and [turn.text for turn in example.turns] == [
        row[3] for row in rows
    ]
    turns = (
        format_turns(table(cluster, "conversations", [*rows, (1, None, None, None)]))
        .orderBy("position")
        .collect()
    )
    assert [
        segment for turn in turns[:-1] for segment in turn.segments
    ] == example.segments
    assert [(turn.position, turn.violation) for turn in turns if turn.violation] == [
        (10_000, "unknown role ''")
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "a<" * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", long_text),
        *[(None, 0, None, None)] * 2,
        (None, 1, "tool", ""),
    ]
    turns = format_and_parse(spark, rows)[None].turns
    assert list(map(tuple, turns)) == [
        ("", ""),
        ("", ""),
        ("tool", ""),
        ("user", long_text),
        ("user", "last"),
    ]
    assert format_and_parse(spark, []) == {}


def test_supports_custom_templates_and_rejects_ambiguous_markers(spark):
    poet = Role(
        "{poet}",
        "{end}",
        then=("poet",),
        may_start=True,
        may_end=True,
        loss=True,
        loss_on_closing=True,
    )
    example = format_and_parse(
        spark, [(1, 0, "poet", "{end}")], ChatTemplate({"poet": poet})
    )[1]
    assert example.valid and [
        segment.text for segment in example.segments if segment.loss
    ] == ["{\\end}", "{end}"]
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate({"user": Role("##", "{end}", then=())})
