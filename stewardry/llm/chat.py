"""Formatting conversations for training, with typed content parts and a loss mask.

A visitor flattens the parts of each turn into text with ordered placeholders for what isn't text,
and records what the placeholders stand for. Control strings inside the content are escaped, so the
turns can be read back from the formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.llm.rows import column

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The template's own control strings and those of common chat models.
CONTROLS = (TURN, TEXT, END, "<|image|>", "<|audio|>", "<|document|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_OPEN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_REST})")


def escape(text: str) -> str:
    """Put one more backslash into everything that reads like a control string, escaped or not."""
    return _OPEN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens content parts in order; each kind of part has a method of its own.

    Neighbouring text parts are escaped as one text, as a control string may be split over them.
    """

    def __init__(self) -> None:
        self.done: list[str] = []
        self.open: list[str] = []
        self.attachments: list[tuple[str, str | None, int]] = []

    def body(self) -> str:
        """Everything visited so far."""
        self._close_text()
        return "".join(self.done)

    def _close_text(self) -> None:
        self.done.append(escape("".join(self.open)))
        self.open.clear()

    def visit(self, part: dict[str, Any]) -> None:
        method = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown kind of content part: {part['type']!r}")
        method(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self.open.append(part.get("text") or "")

    def _attach(self, kind: str, part: dict[str, Any]) -> None:
        self._close_text()
        self.done.append(f"<|{kind}|>")
        tokens = part.get("tokens")
        self.attachments.append((kind, part.get("ref"), 1 if tokens is None else tokens))

    def visit_image(self, part: dict[str, Any]) -> None:
        self._attach("image", part)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self._attach("audio", part)

    def visit_document(self, part: dict[str, Any]) -> None:
        self._attach("document", part)


def format_turns(turns: list[dict[str, Any]]) -> dict[str, Any]:
    """The formatted text, the spans that count for the loss, and the attachments of its placeholders."""
    out, loss, attachments, at = [], [], [], 0
    for turn in turns:
        visitor = PartVisitor()
        for part in turn["parts"] or []:
            visitor.visit(part)
        head, body = f"{TURN}{escape(turn['role'] or '')}{TEXT}", visitor.body()
        if turn["role"] == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{END}")
        at += len(out[-1])
        attachments += visitor.attachments
    return {"formatted": "".join(out), "loss": loss, "attachments": attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    turns = formatted.split(TURN)[1:]
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(TEXT, 1)) for turn in turns]


_FORMATTED = pa.struct(
    [
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
    ]
)
_FORMATTED_DDL = (
    "struct<formatted:string,loss:array<struct<start:bigint,end:bigint>>,attachments:array<struct<kind:string,ref:string,tokens:bigint>>>"
)


def text_part(text: Column) -> Column:
    """A single text part, for tables whose turns hold plain text."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("bigint").alias("tokens"))
    return F.array(part)


def format_chats(messages: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role") -> DataFrame:
    """(conv_id, n_turns, formatted, loss, attachments) of each conversation.

    ``parts`` is an array of (type, text, ref, tokens). A null type means text, and null tokens count as
    one; a type other than text, image, audio and document fails the job. Turns are put in order of ``turn_col``, null
    first, ties by role and content; repeated rows are turns of their own. A null role or text is
    empty. Each conversation becomes one row, so it has to fit into one.
    """

    @F.arrow_udf(_FORMATTED_DDL)
    def formatted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for turns in columns:
            yield pa.array([format_turns(turn.as_py()) for turn in turns], _FORMATTED)

    turn = F.struct(column(turn_col).alias("turn"), F.coalesce(column(role_col), F.lit("")).alias("role"), parts.alias("parts"))
    chats = messages.groupBy(column(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.withColumn("chat", formatted("turns")).select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), "chat.*")


def read_back(chats: DataFrame) -> DataFrame:
    """Add the turns (role, text) and the text under the loss mask, both read from the formatted text."""

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])))
    def turns(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([read_turns(t.as_py()) for t in texts], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    @F.arrow_udf("string")
    def masked(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, loss in columns:
            pairs = ((t.as_py(), m.as_py()) for t, m in zip(texts, loss))
            yield pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in m) for t, m in pairs], pa.string())

    return chats.withColumns({"read_turns": turns("formatted"), "learnt": masked("formatted", "loss")})
