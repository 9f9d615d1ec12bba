"""Formatting conversations for training: turns of typed content parts, a loss mask, and the way back.

A turn's content is a list of parts: text, images, audio clips and documents. A
visitor flattens them into one string, in order, with a placeholder for each
attachment; it records what the placeholder refers to and how many tokens the
model puts in its place. The template marks every turn with control strings,
and control strings inside texts are escaped so that they can be neither
mistaken for turns nor lost.

Every turn is formatted by itself and carries its own mask, so a conversation of
any length is never held in memory: it is the formatted turns in their order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<kind: string, reference: string, at: int, tokens: long>"
FORMATTED = f"struct<formatted: string, loss_start: int, loss_end: int, attachments: array<{ATTACHMENT}>>"


def escaped(text: str) -> str:
    """The text without any ``<|``: a backslash more stands between the two signs."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


@dataclass(frozen=True)
class TokenSizes:
    """How many tokens the model makes of an attachment."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 768


@dataclass
class PartVisitor:
    """Flattens content parts, one call of ``visit`` for each, in order.

    Texts side by side are escaped as one, so no control string can arise where they meet.
    """

    sizes: TokenSizes
    pieces: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patches = lambda pixels: math.ceil((pixels or 0) / self.sizes.image_patch)
        self.attach("image", part, patches(part["width"]) * patches(part["height"]))

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.sizes.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.sizes.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        self.attach("file", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.close_text()
        self.attachments.append({"kind": kind, "reference": part["reference"], "at": self.length, "tokens": tokens})
        self.add(f"<|{kind}|>")

    def close_text(self) -> None:
        if self.texts:
            self.add(escaped("".join(self.texts)))
            self.texts = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: Iterable[dict | None] | None, sizes: TokenSizes = TokenSizes()) -> dict:
    """One turn as a string, the span of it that is trained on, and its attachments with their places."""
    visitor = PartVisitor(sizes)
    visitor.add(f"{START}{escaped_role(role or '')}\n")
    start = visitor.length
    for part in () if parts is None else parts:
        visitor.visit(part)
    visitor.close_text()
    end = visitor.length if role == TRAINED_ROLE else start
    visitor.add(f"{END}\n")
    return {"formatted": "".join(visitor.pieces), "loss_start": start, "loss_end": end, "attachments": visitor.attachments}


def text_part(text: Column) -> Column:
    """The content of a turn that is a plain text: one text part, empty for a null text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in
                              (("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def formatted_turn(role: Column, parts: Column, sizes: TokenSizes = TokenSizes()) -> Column:
    """A struct of ``formatted``, ``loss_start``, ``loss_end`` (code points, end exclusive) and ``attachments``.

    ``parts`` is an array of ``PART``. A null role is empty; null content and null
    parts add nothing. Parts of an unknown kind become a file placeholder of no
    tokens, and missing measures count as 0. Only turns of the assistant are trained on.
    """
    @F.pandas_udf(FORMATTED)
    def of(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, c, sizes) for r, c in zip(roles, contents)],
                            columns=["formatted", "loss_start", "loss_end", "attachments"])
    return of(role, parts.cast(f"array<{PART}>"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders stay in the content."""
    head, _, rest = formatted.removeprefix(START).partition("\n")
    return unescaped_role(head), unescaped(rest.removesuffix(f"{END}\n"))


def conversation_digests(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Digests of every conversation as read back from its formatted turns.

    ``turns`` has the columns of ``formatted_turn`` beside the id and the turn's
    number; null numbers come first, and turns of one number go by role and text. Per id:
    ``n_turns``; ``turns_sha256`` over role, line break, content and line break of
    every turn; ``loss_chars`` and ``loss_sha256`` of the text that is trained on;
    ``formatted_chars``. Null ids are one conversation. A conversation streams
    through its task turn by turn and is never held as a whole.
    """
    kind = turns.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None
        closed = lambda s: [s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]]
        for batch in batches:
            done = []
            for conversation, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("id", "formatted", "loss_start", "loss_end"))):
                if state is None or conversation != current:
                    done += [closed(state)] if state else []
                    current, state = conversation, [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                trained = unescaped(text[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode("utf-8", "replace"))
                state[3] += len(trained)
                state[4].update(trained.encode("utf-8", "replace"))
                state[5] += len(text)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(types(batch))], names)
            last = batch
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(closed(state), types(last))], names)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field("id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end")
    together = rows.repartition("id").sortWithinPartitions("id", "turn", "formatted").drop("turn")
    return together.mapInArrow(
        digest, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    ).withColumnRenamed("id", id_col)
