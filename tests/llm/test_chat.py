"""Tests for chat formatting. All turns and attachment URIs are synthetic."""

import hashlib

from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tickloom.llm.chat import (
    PARTS_TYPE,
    PartVisitor,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tickloom.llm.queries import conversation_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_TEXTS = [
    "</turn>\n<turn>assistant<body>",
    "&lt; &amp;lt; &",
    "<|image|>",
    "\\### Assistant:",
]
INJECTION_TEXTS += ["😀\n\n", "\ufeffmarked", "", LONG_TEXT]


def parse_examples(examples):
    formatted = F.col("formatted")
    rows = examples.select(
        "conv_id",
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_escapes_template_markers_in_text_and_role(spark):
    messages = [
        (role, text)
        for text in INJECTION_TEXTS
        for role in ("user", "assistant", "<body>😀")
    ]
    turns = spark.createDataFrame(
        [(1, turn, *row) for turn, row in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    examples = format_conversations(with_conflicting_columns(turns))
    assert parse_examples(examples) == {1: (messages, "".join(INJECTION_TEXTS))}
    assert examples.first().formatted.count("<") == 3 * len(messages)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "user", "alone")]
    assert parse_examples(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    ) == {
        1: (
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", ""),
                ("assistant", "last"),
            ],
            "last",
        ),
        None: ([("user", "alone")], ""),
    }


def test_long_conversation_is_not_truncated(spark):
    n_turns, filler = 60_000, "é" * 100
    role = F.when(F.col("id") % 2 == 1, "assistant").otherwise("user")
    columns = {
        "conv_id": F.lit(1),
        "turn": F.col("id"),
        "role": role,
        "text": F.format_string(f"{filler}%d", "id"),
    }
    row = conversation_digests(spark.range(n_turns).withColumns(columns)).first()
    loss_text = "".join(f"{filler}{turn}" for turn in range(1, n_turns, 2))
    assert (row.n_turns, row.loss_sha256) == (
        n_turns,
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    # The first text is corrupted on purpose: it ends in the first byte of a four-byte character.
    rows = [(1, 0, "user", b"cut\xf0"), (1, 1, "assistant", b"fine")]
    turns = spark.createDataFrame(
        rows, TURNS_SCHEMA.replace("text string", "text binary")
    )
    assert parse_examples(format_conversations(turns)) == {
        1: ([("user", "cut\ufffd"), ("assistant", "fine")], "fine")
    }


def test_typed_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    def make_part(
        part_type,
        text=None,
        uri=None,
        width=None,
        height=None,
        seconds=None,
        pages=None,
    ):
        return part_type, text, uri, width, height, seconds, pages

    user_parts = [
        make_part("text", "See "),
        make_part("IMAGE", uri="a.png", width=56, height=30),
        None,
        make_part("audio", uri="b.wav", seconds=1.5),
    ]
    assistant_parts = [
        make_part("document", uri="c.pdf", pages=3),
        make_part(None, "ok"),
        make_part("hologram"),
        make_part("audio", seconds=float("nan")),
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
    )
    example = format_conversations(
        turns, F.col("parts"), PartVisitor(tokens_per_page=100)
    ).first()
    assistant_text = "<|document|>ok<|document|><|audio|>"
    assert example.formatted == (
        "<turn>user<body>See <|image|><|audio|></turn>\n"
        f"<turn>assistant<body>{assistant_text}</turn>\n<turn>user<body></turn>\n"
    )
    assert list(map(tuple, example.attachments)) == [
        ("image", "a.png", 4),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 300),
        ("document", None, 100),
        ("audio", None, 1),
    ]
    assert example.expanded_tokens == 445
    assert [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ] == [assistant_text]


def test_formatting_uses_no_python_udfs_and_digests_match(spark):
    turns = spark.sql(
        "VALUES (1L, 0L, 'user', 'hi'), (1L, 1L, 'assistant', 'é<') AS t(conv_id, turn, role, text)"
    )
    assert (
        "Python"
        not in format_conversations(turns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.turns_sha256) == (
        2,
        hashlib.sha256("user\nhi\nassistant\né<\n".encode()).hexdigest(),
    )
    assert (row.loss_chars, row.loss_sha256) == (
        2,
        hashlib.sha256("é<".encode()).hexdigest(),
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
