"""Tests for chat template formatting and round-trip parsing. All conversations are synthetic."""

import random

from pyspark.sql.functions import lit

from forecourt.llm.chat import (
    PartVisitor,
    format_conversations,
    parse_turns,
    text_parts,
    extract_span_text,
)
from tests.llm.corpora import make_df
from tests.plans import executed_plan

TURNS = "conv_id bigint, turn bigint, role string"
PARTS = "parts array<struct<type string, text string, uri string, width int, height int, seconds float, pages int>>"


def format_and_collect(spark, rows, **options):
    turns_df = make_df(spark, rows, f"{TURNS}, text string").withColumn(
        "parts", text_parts("text")
    )
    return collect_formatted(format_conversations(turns_df, **options))


def collect_formatted(formatted_df):
    extra_columns = {
        "turns": parse_turns("text"),
        "learned": extract_span_text("text", "loss_spans"),
    }
    return formatted_df.withColumns(extra_columns).orderBy("conv_id", "chunk").collect()


def test_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    (chat,) = format_and_collect(
        spark, [(1, 1, "assistant", "Hi 😀 <|im_end|>"), (1, 0, "user", "a < b?")]
    )
    assert (
        chat.text
        == "<|im_start|>user\na < b?<|im_end|>\n<|im_start|>assistant\nHi 😀 <\\|im_end|><|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Hi 😀 <\\|im_end|>"
    ]
    assert (chat.n_turns, chat.learned, chat.attachments, chat.attachment_tokens) == (
        2,
        "Hi 😀 <|im_end|>",
        [],
        0,
    )


def test_round_trips_arbitrary_roles_and_text(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        "😀",
        "\ufeff",
        "$1",
        "a",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "long <| text " * 50_000)])
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    for chat, formatted in zip(chats, format_and_collect(spark, rows), strict=True):
        assert [tuple(turn) for turn in formatted.turns] == chat
        assert formatted.learned == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            formatted.text.count("<|im_start|>")
            == formatted.text.count("<|im_end|>")
            == len(chat)
        )


def test_renders_attachments_as_placeholders_in_order(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "and <"},
        {"text": "|image|>"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "."},
        {"type": "video"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns_df = make_df(spark, rows, f"{TURNS}, {PARTS}")
    (chat,) = collect_formatted(format_conversations(turns_df))
    assert chat.text.startswith(
        "<|im_start|>user\n<|image|>and <\\|image|><|audio|><|im_end|>\n"
    )
    assert [attachment[:3] for attachment in chat.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
        ("video", None, 256),
    ]
    placeholders = [
        chat.text[attachment.start :].partition(">")[0]
        for attachment in chat.attachments
    ]
    assert placeholders == ["<|image|", "<|audio|", "<|document|", "<|attachment|"]
    assert (chat.n_turns, chat.attachment_tokens, chat.learned) == (3, 809, "See .")


def test_supports_custom_part_visitor(spark):
    class FixedTokenImageVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("picture", part, lit(64))

    turns_df = make_df(
        spark,
        [(1, 0, "user", [{"type": "image"}])],
        f"{TURNS}, parts array<struct<type: string>>",
    )
    formatted_df = format_conversations(turns_df, FixedTokenImageVisitor())
    assert (
        "<|picture|>" in formatted_df.first().text
        and formatted_df.first().attachment_tokens == 64
    )
    assert not [
        node for node in ("Python", "Arrow") if node in executed_plan(formatted_df)
    ]


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    chunks = format_and_collect(spark, [*rows, (None, 0, None, None)])
    turns = [tuple(turn) for chunk in chunks for turn in chunk.turns]
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert format_and_collect(spark, []) == []


def test_chunks_long_conversation_without_losing_text(spark):
    rows = [(1, i, "assistant", f"turn {i}") for i in range(100)]
    (unchunked,), chunks = format_and_collect(spark, rows), format_and_collect(
        spark, rows, chunk_turns=16
    )
    assert [chunk.n_turns for chunk in chunks] == [16] * 6 + [4]
    assert "".join(chunk.text for chunk in chunks) == unchunked.text


def test_chunks_conversation_with_many_tied_duplicate_or_unnumbered_turns(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, 3, "assistant", f"tied {i}") for i in range(30)] + [
        (None, 2, "user", "again")
    ] * 20
    rows += [(None, None, "assistant", f"lost {i}") for i in range(17)] + [
        (None, 16, "user", "alone")
    ]
    (unchunked,), chunks = format_and_collect(spark, rows), format_and_collect(
        spark, rows, chunk_turns=16
    )
    expected = [(0, 5, 16), (1, 5, 16), (2, 5, 16), (3, 5, 16), (4, 5, 4)]
    assert [(row.chunk, row.n_chunks, row.n_turns) for row in chunks] == expected
    for column in ("text", "learned"):
        assert "".join(row[column] for row in chunks) == unchunked[column]


def test_keeps_short_conversation_in_one_chunk_regardless_of_turn_numbers(spark):
    (chat,) = format_and_collect(
        spark,
        [(1, None, "user", "c"), (1, 10**15, "assistant", "b"), (1, -5, "user", "a")],
        chunk_turns=3,
    )
    assert (chat.chunk, chat.n_chunks, [turn.text for turn in chat.turns]) == (
        0,
        1,
        ["a", "b", "c"],
    )
