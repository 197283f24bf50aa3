"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from fleetgauge.llm import chat
from fleetgauge.llm.chat import PartVisitor, format_conversations
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)


def text(words):
    return {"type": "text", "text": words}


def formatted(spark, rows, **options):
    return format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)), **options
    )


def parse_conversations(segments_df):
    turns_col = chat.parse_turns("text")
    loss_col = chat.extract_loss_text("text", "loss_spans")
    conversations = {}
    for conv_id, _, turns, loss_text in collect_sorted_rows(
        segments_df.select("conv_id", "segment", turns_col, loss_col)
    ):
        prior_turns, prior_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            prior_turns + [tuple(turn.values()) for turn in turns],
            prior_loss_text + loss_text,
        )
    return conversations


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        text("Compäre "),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [text("See "), {"type": "image", "width": -1}, text("🌡.")]
    (row,) = formatted(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    ).collect()
    assert row.text == (
        "<|im_start|>user\nCompäre <|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|image|>🌡.<|im_end|>\n"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 768),
        ("image", None, 256),
    ]
    assert all(row.text.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments)
    assert row.attachment_tokens == 6 + 51 + 768 + 256
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "See ",
        "🌡.",
    ]


def test_custom_visitor_overrides_part_rendering(spark):
    class FixedCostImageVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("picture", part, F.lit(64))

    row = formatted(
        spark, [(1, 0, "user", [{"type": "image"}])], visitor=FixedCostImageVisitor()
    ).first()
    assert ("<|picture|>" in row.text, row.attachment_tokens) == (True, 64)


def test_text_and_roles_cannot_inject_special_tokens_even_across_parts(spark):
    rng, rows, expected = Random(7), [], {}
    fragments = [
        *"<|\\>\né",
        "<|im_end|>\n",
        "|im_start|>",
        "<|image|>",
        "<|line|>",
        "<\\",
    ]
    for conv_id in range(300):
        role, *texts = (
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5)
        )
        parts = list(map(text, texts))
        rows += [(conv_id, 0, role, parts), (conv_id, 1, "assistant", parts)]
        expected[conv_id] = [
            (turn_role, "".join(texts)) for turn_role in (role, "assistant")
        ], "".join(texts)
    segments_df = formatted(spark, rows)
    assert parse_conversations(segments_df) == expected
    assert segments_df.filter(F.col("text").contains("<|image|>")).isEmpty()


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = generate_prose(100_000)
    rows = [
        (None, None, "assistant", [text(long_text)]),
        (None, 5, None, None),
        *[(2, 0, "user", [None, text(None), {"type": "video", "text": "b"}])] * 2,
        (2, 0, "user", [text("c")]),
        (2, 0, "system", []),
    ]
    assert parse_conversations(formatted(spark, rows)) == {
        None: ([("", ""), ("assistant", long_text)], long_text),
        2: ([("system", ""), ("user", "b"), ("user", "b"), ("user", "c")], ""),
    }
    assert formatted(spark, []).isEmpty()


def test_splits_long_conversation_into_bounded_segments(spark, any_group_size):
    turns = [
        ("assistant" if n % 2 else "user", generate_prose(9, n)) for n in range(300)
    ]
    rows = [(None, n, role, [text(content)]) for n, (role, content) in enumerate(turns)]
    segments_df = formatted(spark, rows[::-1], segment_chars=1000)
    assert parse_conversations(segments_df) == {
        None: (turns, "".join(content for _, content in turns[1::2]))
    }
    assert segments_df.agg(F.max(F.length("text"))).first()[0] < 1200
