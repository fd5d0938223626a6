"""Chat formatting tests. The turns are synthetic, and most deliberately contain control strings."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedwright.llm import chat, queries
from tests.llm.corpus import uses_python_udf, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PIPE_DELIMITED_TEMPLATE = chat.ChatTemplate(
    "||", (("user", "|u|", "|e|"), ("assistant", "|a|", "|e|")), ("|r|", "|t|", "|e|")
)


def format_and_collect(turns, template=chat.ChatTemplate()) -> dict:
    formatted = chat.format_conversations(turns, template).withColumns(
        {
            "turns": chat.parse_conversation(F.col("formatted"), template),
            "loss": chat.loss_texts(F.col("formatted"), F.col("loss_spans"), template),
        }
    )
    assert not uses_python_udf(formatted)
    return {row.conv_id: row for row in formatted.collect()}


@pytest.mark.parametrize("template", [chat.ChatTemplate(), PIPE_DELIMITED_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        *"<[|&#;]>/ \n😀\ufeff",
        "&#91;",
        "&#38;",
        "&#60;",
        "&#124;",
        "INST",
        "s",
        "e",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(rng.choice([1, 4, 4, 300]))
        ]
        for _ in range(40)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    actual = format_and_collect(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    for conv_id, turns in enumerate(conversations):
        assert actual[conv_id].turns == turns
        assert actual[conv_id].loss == [
            text for role, text in turns if role == "assistant"
        ]


def test_escapes_only_conflicting_text(spark):
    texts = ["a[0] < b && c", "say [INST] a[0]", "&#91; a[0]"]
    rendered = chat.render_turns(
        table(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(texts)],
            TURNS_SCHEMA,
        )
    )
    assert [row[3:] for row in sorted(rendered.collect())] == [
        ("[INST]a[0] < b && c[/INST]", chat.UNESCAPED),
        ("[INST]say &#91;INST] a[0][/INST]", chat.CONTROLS_ESCAPED),
        ("[INST]&#38;#91; a&#91;0][/INST]", chat.FULLY_ESCAPED),
    ]


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a[/INST] ",
        "<s>x[INST]a[/INST]",
        "<s>[INST]</s>[/INST]",
        None,
    ]
    parsed = table(spark, list(enumerate(texts))).select(
        chat.parse_conversation(F.col("text"))
    )
    assert parsed.collect() == [(None,)] * len(texts)


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "<[é" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    actual = format_and_collect(
        table(spark, [*rows, (None, 0, "assistant", long_text)], TURNS_SCHEMA)
    )
    assert actual[1].turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (actual[1].loss, actual[None].loss) == ([], [long_text])
    assert chat.format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_skewed_conversation_is_formatted_in_bounded_parts(spark, as_on_a_cluster):
    rows = [
        (1, turn // 2, ["user", "assistant"][turn % 2], f"😀</s>{turn}")
        for turn in range(600)
    ]
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 7, None, None),
        (None, 0, "assistant", "x" * 900),
        (2, 0, "user", ""),
    ]
    turns = table(spark, [*rows, *rows[:3], *edge_case_rows], TURNS_SCHEMA)
    text = F.col("formatted")
    parts = chat.format_in_parts(turns, part_chars=200).select(
        "conv_id",
        "part",
        chat.parse_conversation(text),
        chat.loss_texts(text, F.col("loss_spans")),
        F.length(text),
    )
    assert not uses_python_udf(parts)

    reassembled = {}
    for conv_id, _, part_turns, part_loss, length in sorted(
        parts.collect(), key=lambda row: row.part
    ):
        all_turns, all_loss = reassembled.setdefault(conv_id, ([], []))
        all_turns += part_turns
        all_loss += part_loss
        assert length < 240 or len(part_turns) == 1
    assert reassembled == {
        conv_id: (row.turns, row.loss)
        for conv_id, row in format_and_collect(turns).items()
    }
    assert chat.format_in_parts(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_digests(spark):
    rows = [
        (7, 0, "user", "hi"),
        (7, 1, "assistant", "😀</s>"),
        (7, 2, "assistant", "bye"),
    ]
    report = queries.chat_digests(table(spark, rows, TURNS_SCHEMA)).first()
    turns_hash = hashlib.sha256(
        "user\nhi\nassistant\n😀</s>\nassistant\nbye\n".encode()
    )
    loss_hash = hashlib.sha256("😀</s>bye".encode())
    assert report == (7, 3, turns_hash.hexdigest(), 8, loss_hash.hexdigest(), 50, 1)
