"""Chat turns as training text, with the assistant's words marked for the loss.

A turn is written as

    <|start|>role
    text<|end|>

Control strings inside a role or text get a backslash after their first
character, and backslashes are doubled, so that no text can end its turn or
open another, and reading back gives the text unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"

#: A place inside a control string, of this template or of others in common use.
_CONTROL = re.compile(r"(?<=<)(?=\||/?s>|<?/?SYS>)|(?<=\[)(?=/?INST\])")

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|)", r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the typed parts of a turn into text.

    Each attachment becomes a placeholder, numbered within its turn, which the
    model later replaces by `tokens` tokens."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def _attach(self, part: dict) -> None:
        self.pieces.append(f"<|{part['type']}:{len(self.attachments)}|>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": part["tokens"] or 0})

    visit_image = visit_audio = _attach

    def visit_document(self, part: dict) -> None:
        """A document keeps its text, if it has any, behind its placeholder."""
        self._attach(part)
        self.visit_text(part)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']}")


def format_turns(turns: DataFrame) -> DataFrame:
    """Write each row of `conv_id, turn, role, parts` as text.

    Adds `formatted`, `loss_start` and `loss_end` (the span of an assistant's
    words in it, in characters; equal for other roles), `attachments` (type, ref
    and tokens of each, in order) and `expanded_tokens` (their sum).  Null roles,
    texts and part lists count as empty.  A line feed in a role becomes a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(part)
                head = f"{START}{escape(role or '').replace(chr(10), ' ')}\n"
                body = "".join(visitor.pieces)
                start = len(head) if role == "assistant" else 0
                end = start + len(body) if role == "assistant" else 0
                rows.append((head + body + END + "\n", start, end, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], names)

    names = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "expanded_tokens"]
    attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())])
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.list_(attachment), pa.int64()]
    keys = ", ".join(f"{n} {turns.schema[n].dataType.simpleString()}" for n in names[:2])
    schema = f"{keys}, formatted string, loss_start int, loss_end int, attachments array<struct<type: string, ref: string, tokens: int>>, expanded_tokens long"
    return turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS)).mapInArrow(run, schema)


def text_turns(conversations: DataFrame) -> DataFrame:
    """Plain rows of `conv_id, turn, role, text` as turns with one text part."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


@dataclass
class _Reader:
    """Digests of one conversation, taken turn by turn from its formatted text."""

    turns: int = 0
    chars: int = 0
    loss_chars: int = 0
    all_text: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    loss_text: "hashlib._Hash" = field(default_factory=hashlib.sha256)

    def read(self, formatted: str, loss_start: int, loss_end: int) -> None:
        self.chars += len(formatted)
        for turn in _TURN.finditer(formatted):
            self.turns += 1
            self.all_text.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
        learned = unescape(formatted[loss_start:loss_end])
        self.loss_chars += len(learned)
        self.loss_text.update(learned.encode())


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the output of `format_turns`.

    `n_turns`, `turns_sha256` (role and text of each turn, each closed by a line
    feed), `loss_chars` and `loss_sha256` (the text to learn) and
    `formatted_chars`.  Turns stream by in order, ties by their text, so a
    conversation of any length needs little memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv, r: _Reader) -> dict:
            return {
                "conv_id": conv, "n_turns": r.turns, "turns_sha256": r.all_text.hexdigest(), "loss_chars": r.loss_chars,
                "loss_sha256": r.loss_text.hexdigest(), "formatted_chars": r.chars,
            }

        current, reader = None, None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if reader is None or conv != current:
                    if reader:
                        done.append(row(current, reader))
                    current, reader = conv, _Reader()
                reader.read(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if reader:
            yield pa.RecordBatch.from_pylist([row(current, reader)], schema)

    ids = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema(
        [("conv_id", pa.string() if ids == "string" else pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        run, f"conv_id {ids}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
