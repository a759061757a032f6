"""Chat formatting with typed content parts, using only column expressions.

A turn is rendered as `<turn>ROLE<body>CONTENT</turn>` followed by a newline. In roles and text, `&` is escaped as
`&amp;` and `<` as `&lt;`, so every `<` in the output comes from the template and input text cannot inject a turn or a
placeholder.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.expressions import let

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_PLACEHOLDER = r"<\|[a-z]+\|>"
_UTF32_BYTES = 4


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered and how many tokens it expands to. Subclass it for other models.

    A missing or negative dimension, duration or page count defaults to the minimum for that attachment type.
    """

    characters_per_token: float = 4.0
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a part's `content`, `kind`, `uri` and `tokens`. Unknown types are treated as documents."""
        kind = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = _sanitize_utf8(part["text"])
        return _part_struct(
            escape_markup(text),
            "text",
            F.lit(None),
            _ceil_at_least(0, F.length(text) / self.characters_per_token),
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_at_least(1, part[dim] / self.image_patch_pixels)
            for dim in ("width", "height")
        )
        return _attachment_struct("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return _attachment_struct(
            "audio",
            part,
            _ceil_at_least(1, part["seconds"] * self.audio_tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment_struct(
            "document", part, _ceil_at_least(1, part["pages"]) * self.tokens_per_page
        )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    null_fields = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text.cast("string"), *null_fields)).cast(
        PARTS_TYPE
    )


def format_turns(
    turns_df: DataFrame, parts: Column, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Flatten each row's `parts`, a column of `PARTS_TYPE`, without a shuffle.

    Returns `conv_id`, `turn`, `role`, `body` (with a placeholder per attachment), `attachments` (`kind`, `uri` and
    `tokens`, in placeholder order) and `expanded_tokens`. Null roles become empty; null parts and text are ignored.
    """
    role = _sanitize_utf8(F.col("role").cast("string"))
    rendered_parts = F.transform(
        F.coalesce(parts, F.array().cast(PARTS_TYPE)), lambda part: visitor.visit(part)
    )
    parts_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), rendered_parts.alias("visited")
    )
    attachments = F.filter("visited", lambda part: part["kind"] != "text")
    return parts_df.select(
        "conv_id",
        "turn",
        "role",
        F.array_join("visited.content", "").alias("body"),
        F.transform(attachments, lambda part: part.dropFields("content")).alias(
            "attachments"
        ),
        _array_sum(F.col("visited.tokens")).alias("expanded_tokens"),
    )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one training example per `conv_id` from rows with `turn`, `role` and either `parts` or plain `text`.

    Returns `formatted`; `loss_spans`, the `start` (zero-based, in code points) and `length` of each `trained_role` body;
    `attachments` in placeholder order; and `expanded_tokens`, where text tokens are estimated from text length.

    Rows are ordered by `turn` (nulls last), then by role and content. Duplicate rows are kept. Null roles and text
    become empty, invalid UTF-8 becomes the replacement character, and rows with a null id form one conversation. Text
    is never truncated. Each example is a single row and must fit in memory; use `format_turns` for larger logs.
    """
    bodies_df = format_turns(
        turns_df, text_parts(F.col("text")) if parts is None else parts, visitor
    )
    turn_prefix = F.concat(
        F.lit(TURN_START), escape_markup(F.col("role")), F.lit(BODY_START)
    )
    rendered_df = bodies_df.withColumn(
        "written", F.concat(turn_prefix, "body", F.lit(TURN_END))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "body", "attachments"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(F.length("written")).over(cumulative_window).cast("int")
    )
    body_length = F.length("body")
    span = F.struct(
        (F.col("end") - len(TURN_END) - body_length).alias("start"),
        body_length.alias("length"),
    )
    conversations_df = offsets_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("end", "written", "attachments"))).alias(
            "turns"
        ),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )
    return conversations_df.select(
        "conv_id",
        F.array_join("turns.written", "").alias("formatted"),
        "loss_spans",
        F.flatten("turns.attachments").alias("attachments"),
        "expanded_tokens",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's `role` and unescaped `text`, with placeholders removed."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, BODY_START, 1), TURN_START, -1)
        return F.struct(
            unescape_markup(role).alias("role"),
            _to_plain_text(F.substring_index(turn, BODY_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return all text covered by the loss mask, unescaped and with placeholders removed."""

    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes,
                _UTF32_BYTES * span["start"] + 1,
                _UTF32_BYTES * span["length"],
            )
            # Prepend a byte order mark for the decoder to consume, so a leading one in the text is preserved.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.transform(loss_spans, extract_span)

    # UTF-32 is fixed-width. With UTF-8, locating each span would require a scan from the start of the conversation.
    return _to_plain_text(
        F.array_join(let(F.encode(formatted, "UTF-32"), extract_spans), "")
    )


def escape_markup(text: Column) -> Column:
    for character, entity in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape_markup(text: Column) -> Column:
    for character, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _to_plain_text(body: Column) -> Column:
    return unescape_markup(F.regexp_replace(body, _PLACEHOLDER, ""))


def _part_struct(content: Column, kind: str, uri: Column, tokens: Column) -> Column:
    return F.struct(
        content.alias("content"),
        F.lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
        tokens.alias("tokens"),
    )


def _attachment_struct(kind: str, part: Column, tokens: Column) -> Column:
    return _part_struct(F.lit(f"<|{kind}|>"), kind, part["uri"], tokens)


def _ceil_at_least(minimum: int, value: Column) -> Column:
    return F.greatest(F.lit(minimum), F.when(value < 2**31, F.ceil(value))).cast("long")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
