"""Chat formatting: render turns of typed content parts as one string with a loss mask.

A turn is rendered as ``<|im_start|>role``, a newline, its parts in order, ``<|im_end|>`` and a
newline. A visitor flattens each part: text is escaped so that it cannot be mistaken for a special
token, and an image, audio clip or document becomes a placeholder with metadata recording its URI
and how many tokens it expands to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.llm.frames import text_or_empty
from fleetgauge.operators.scans import with_running_aggregates, sum_before

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
SEGMENT_CHARS = 2**18

_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>\n"
_LINE_BREAK_IN_ROLE = "<|line|>"


def escape(text: str | Column) -> Column:
    """Add a backslash after each ``<`` that is last or could start a special token or an escape."""
    return F.regexp_replace(text_or_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped texts."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: str | Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part to its ``text``, plus ``kind``, ``uri`` and ``tokens`` for attachments.

    The fields configure the token cost of attachments. Missing or non-positive sizes fall back to
    the default. Null parts and parts of unknown type are treated as text. Override a ``visit_``
    method for a model that expands attachments differently.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_part_struct(escape(part["text"]), None, F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(
                _size_or_default(part[dimension], self.default_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = _size_or_default(part["seconds"], self.default_seconds)
        return self.placeholder("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        pages = _size_or_default(part["pages"], 1).cast("long")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, kind: str, part: Column, token_count: Column) -> Column:
        return _build_part_struct(F.lit(f"<|{kind}|>"), kind, part["uri"], token_count)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (a :data:`PART_SCHEMA` array).

    Returns ``conv_id``, ``segment``, ``n_turns``, ``text``, ``loss_spans`` (``start``, ``length``),
    ``attachments`` (``start``, ``kind``, ``uri``, ``tokens``) and ``attachment_tokens``. Starts are
    zero-based code point offsets into ``text``. The loss mask covers text parts of ``loss_roles``.

    Each turn is assigned to the segment in which it starts, so a conversation shorter than
    ``segment_chars`` yields one row, and no conversation has to fit in one task. Null roles, texts
    and parts are treated as empty, null turn numbers sort last, and rows with a null id form one
    conversation. Rows with duplicate turn numbers are all retained, ordered by role and content.
    Other columns are ignored.
    """
    role = F.replace(escape("role"), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE))
    parts = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part)), F.array()
    )
    flat_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("is_last"), "turn").alias("place"),
        F.coalesce(F.col("role").isin(list(loss_roles)), F.lit(False)).alias(
            "is_learnt"
        ),
        F.concat(F.lit(_TURN_START), role, F.lit("\n")).alias("header"),
        parts.alias("parts"),
    )
    offset = sum_before(F.length(_render_turn(F.struct("header", "parts"))))
    offsets_df = with_running_aggregates(
        flat_df, ["conversation"], ["place", "header", "parts"], {"start": offset}
    )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("start", "header", "parts", "is_learnt"))
    )
    segment = floor_div(F.col("start"), segment_chars).alias("segment")
    segments_df = offsets_df.groupBy("conversation", segment).agg(
        sorted_turns.alias("turns"), F.min("start").alias("origin")
    )
    segments_df = segments_df.withColumn(
        "parts", F.flatten(F.transform("turns", _parts_with_offsets))
    )

    def select_parts(condition: str, *fields: str) -> Column:
        projection = ", ".join(f"p.{field} AS {field}" for field in fields)
        return F.expr(
            f"transform(filter(parts, p -> {condition}), p -> struct({projection}))"
        )

    return segments_df.select(
        "conversation.conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        select_parts("p.is_learnt AND p.length > 0", "start", "length").alias(
            "loss_spans"
        ),
        select_parts("p.kind IS NOT NULL", "start", "kind", "uri", "tokens").alias(
            "attachments"
        ),
        F.expr("aggregate(parts, 0L, (sum, p) -> sum + p.tokens)").alias(
            "attachment_tokens"
        ),
    )


def parse_turns(text: str | Column) -> Column:
    """Parse a formatted string into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(rendered: Column) -> Column:
        lines = F.split(F.left(rendered, F.length(rendered) - len(_TURN_END)), "\n", 2)
        role = F.replace(lines[0], F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(lines[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{_TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(text: str | Column, loss_spans: str | Column) -> Column:
    """Concatenate and unescape the spans of a formatted string that the loss mask covers."""
    span_texts = F.transform(
        loss_spans, lambda s: F.substr(text, s["start"] + 1, s["length"])
    )
    return unescape(F.array_join(span_texts, ""))


def _build_part_struct(
    text: Column, kind: str | None, uri: Column, token_count: Column
) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(kind).cast("string").alias("kind"),
        uri.cast("string").alias("uri"),
        token_count.cast("long").alias("tokens"),
    )


def _size_or_default(size: Column, default: float) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(default)


def _render_turn(turn: Column) -> Column:
    return F.concat(
        turn["header"], F.array_join(turn["parts"]["text"], ""), F.lit(_TURN_END)
    )


def _parts_with_offsets(turn: Column) -> Column:
    """Return a turn's parts with offsets relative to the segment start, ``origin``."""
    base = turn["start"] - F.col("origin") + F.length(turn["header"])

    def add_offset(part: Column, index: Column) -> Column:
        preceding = F.slice(turn["parts"], 1, index)
        return F.struct(
            F.aggregate(
                preceding, base, lambda acc, p: acc + F.length(p["text"])
            ).alias("start"),
            F.length(part["text"]).cast("long").alias("length"),
            (turn["is_learnt"] & part["kind"].isNull()).alias("is_learnt"),
            *[part[name].alias(name) for name in ("kind", "uri", "tokens")],
        )

    return F.transform(turn["parts"], add_offset)
