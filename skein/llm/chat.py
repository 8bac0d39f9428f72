"""Formats conversations as training text with typed content parts, and reads that text back.

Each turn is marked with control strings. The same strings inside a text are escaped, so a text can neither open
nor close a turn, and reading back restores it exactly. Only what the assistant says is under the loss mask.

A turn's content is a list of typed parts. A visitor flattens them in order: text stays text, other parts
become a placeholder and an attachment record with the number of tokens the placeholder expands to.

Turns are formatted on their own, one row each. A conversation's text is its chunks in order, which can be
streamed from sorted partitions, so a conversation of any length needs no more memory than one turn.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of a turn by role; other roles are named in the header.
OPEN = {"user": "[INST] ", "assistant": "[ANS] ", "system": "[SYS] "}
CLOSE = {"user": " [/INST]", "assistant": "</s>", "system": " [/SYS]"}
OTHER_OPEN, OTHER_NAME_END, OTHER_CLOSE = "[ROLE] ", " [:] ", " [/ROLE]"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
CONTROLS = sorted(
    {s.strip() for s in [*OPEN.values(), *CLOSE.values(), OTHER_OPEN, OTHER_NAME_END, OTHER_CLOSE]} | {"<s>", *PLACEHOLDERS.values()}
)
ESCAPE = "\\"

_CONTROL = re.compile("|".join(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile(r"\\(\\?)", re.DOTALL)

#: Pixels of an image patch side, audio tokens a second and tokens a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 14, 25, 512

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
CHUNK = (
    "struct<chunk:string,loss_start:int,loss_end:int,"
    "attachments:array<struct<type:string,ref:string,position:int,tokens:int>>>"
)


def escape(text: str) -> str:
    """Double each backslash and break each control string by one after its first character."""
    return _CONTROL.sub(lambda m: m[0] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens typed parts into one text with placeholders; ``attachments`` lists what they stand for."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self._put(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("width") or 0) / PATCH) * math.ceil((part.get("height") or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        kind = part["type"]
        self.attachments.append({"type": kind, "ref": part.get("ref"), "position": self.size, "tokens": max(1, tokens)})
        self._put(PLACEHOLDERS[kind])

    def _put(self, text: str) -> None:
        self.out.append(text)
        self.size += len(text)


def format_turn(role: str | None, parts: list[dict]) -> dict:
    """One turn's text, the bounds of what the loss covers in it (code points), and its attachments."""
    role = role or ""
    head = OPEN.get(role) or f"{OTHER_OPEN}{escape(role)}{OTHER_NAME_END}"
    visitor = PartVisitor()
    visitor.size = len(head)
    for p in parts:
        visitor.visit(p)
    chunk = head + "".join(visitor.out)
    learned = role == "assistant"
    bounds = (len(head), len(chunk)) if learned else (0, 0)
    return {
        "chunk": chunk + CLOSE.get(role, OTHER_CLOSE), "loss_start": bounds[0], "loss_end": bounds[1], "attachments": visitor.attachments,
    }


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in formatted text; placeholders stay as they are."""
    at = 0
    while at < len(text):
        role = next((r for r, s in OPEN.items() if text.startswith(s, at)), None)
        if role is None:
            if not text.startswith(OTHER_OPEN, at):
                raise ValueError(f"no turn starts at {at}")
            named = text.index(OTHER_NAME_END, at)
            role, at, close = unescape(text[at + len(OTHER_OPEN) : named]), named + len(OTHER_NAME_END), OTHER_CLOSE
        else:
            at, close = at + len(OPEN[role]), CLOSE[role]
        end = text.index(close, at)
        yield role, unescape(text[at:end])
        at = end + len(close)


def format_turns(turns: DataFrame, role: str = "role", content: str = "text") -> DataFrame:
    """Add ``chunk``, ``loss_start``, ``loss_end`` and ``attachments`` to each turn.

    ``content`` is a string or a list of typed parts (see ``PART``); null is empty. A null role is the role ''.
    All other columns stay; ordering the chunks by turn gives a conversation's text.
    """
    plain = turns.schema[content].dataType.typeName() == "string"

    @F.pandas_udf(CHUNK)
    def chunks(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, contents in batches:
            yield pd.DataFrame(
                [
                    format_turn(r, [{"type": "text", "text": c}] if plain else [dict(p) for p in (c if c is not None else []) if p is not None])
                    for r, c in zip(roles, contents, strict=True)
                ],
                columns=["chunk", "loss_start", "loss_end", "attachments"],
            )

    made = turns.withColumn("_made", chunks(F.col(f"`{role}`"), F.col(f"`{content}`")))
    names = ["chunk", "loss_start", "loss_end", "attachments"]
    return made.select(*[F.col(f"`{c}`") for c in turns.columns if c not in names], *[F.col(f"_made.{c}") for c in names])
