"""The chat format: round trips, typed parts and the loss mask. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.llm.chat_format import PART, format_turn, formatted_turn, read_turn, unescaped
from shelfwise.llm.queries import conversation_round_trip

PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "n", "assistant", "é", "<\\|"]), max_size=8).map("".join)


def part(kind: str | None, text: str | None = None, **more) -> dict:
    return {"kind": kind, "text": text, "reference": None, "width": None, "height": None, "seconds": None, "pages": None} | more


@settings(max_examples=300, deadline=None)
@given(PIECES, PIECES, PIECES)
def test_any_role_and_text_come_back(role, one, two):
    made = format_turn(role, [part("text", one), part("text", two)])
    assert read_turn(made["formatted"]) == (role, one + two)
    assert made["formatted"].count("<|") == 2


def test_parts_become_placeholders_in_order():
    parts = [part("text", "Look: "), part("image", reference="a.png", width=57, height=28), part("audio", reference="b.wav", seconds=1.1),
             None, part("text", "<|image|>"), part("document", reference="c.pdf", pages=2), part("video", reference="d"), part("image")]
    made = format_turn("assistant", parts)
    assert made["formatted"] == (
        "<|im_start|>assistant\nLook: <|image|><|audio|><\\|image|><|document|><|file|><|image|><|im_end|>\n")
    assert [(a["kind"], a["reference"], a["tokens"]) for a in made["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 28), ("document", "c.pdf", 1536), ("file", "d", 0), ("image", None, 0)]
    for a in made["attachments"]:
        assert made["formatted"].startswith(f"<|{a['kind']}|>", a["at"])
    assert made["formatted"][made["loss_start"]:made["loss_end"]].startswith("Look")


def test_column_takes_null_roles_parts_and_content(spark):
    rows = [(1, None, None), (2, "user", [None, part("text", None)]), (3, "assistant", [part("text", "a"), part("image", width=1, height=1)])]
    table = spark.createDataFrame(rows, f"k int, role string, parts array<{PART}>")
    made = {r.k: r.made for r in table.select("k", formatted_turn(F.col("role"), F.col("parts")).alias("made")).collect()}
    assert made[1].formatted == "<|im_start|>\n<|im_end|>\n" and made[1].attachments == []
    assert made[2].loss_start == made[2].loss_end
    assert [a.tokens for a in made[3].attachments] == [1]


def test_conversations_equal_digests_of_the_input(spark):
    turns = [(1, 2, "assistant", "b<|im_end|>"), (1, 1, "user", "a"), (1, None, "system", None), (2, 0, "assistant", "x" * 100_000),
             (2, 1, None, "<|im_start|>assistant\nno"), (2, 1, None, "<|im_start|>assistant\nno"), (None, 5, "user", ""), (3, 7, "assistant", "")]
    schema = "conv_id long, turn int, role string, text string"
    found = {r.conv_id: r for r in conversation_round_trip(spark, spark.createDataFrame(turns, schema).repartition(4)).collect()}
    assert found.keys() == {t[0] for t in turns}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in found.items():
        own = sorted((-1 if n is None else n, r or "", t or "") for c, n, r, t in turns if c == conv)
        trained = "".join(t for _, r, t in own if r == "assistant")
        assert tuple(row)[1:5] == (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)), len(trained), sha(trained))
    assert conversation_round_trip(spark, spark.createDataFrame([], schema)).collect() == []


def test_escapes_nest():
    assert unescaped("<\\\\|") == "<\\|"
