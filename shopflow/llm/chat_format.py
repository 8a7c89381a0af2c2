"""Turning conversations into training text with marked turns, a loss mask and attachments.

The content of a turn is a list of typed parts. Text stands in the output with
its control strings escaped; images, sounds and documents become placeholders,
and what they refer to is recorded beside the text in the same order, with the
number of tokens that a model puts in each placeholder's place.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: Tokens that stand for media: one per square of pixels, per part of a second, and so many per page.
PIXELS_PER_SIDE, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024

#: Speaker whose text a model learns to write.
LEARNED_ROLE = "assistant"

PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
ATTACHMENTS = "array<struct<kind:string,ref:string,tokens:long>>"
FORMATTED = f"formatted string, loss_start int, loss_end int, attachments {ATTACHMENTS}, media_tokens long"

ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` and backslashes get a backslash."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_name(name: str) -> str:
    """A role, which ends at the first line break and so may hold none."""
    return escape(name).replace("\n", "\\n")


def unescape(text: str) -> str:
    """The text that :func:`escape` or :func:`escape_name` was given."""
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


@dataclass
class Flattener:
    """Visits the parts of one turn in order and gathers its text and attachments."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        """A part without a type is text; a missing part adds nothing."""
        if part is not None:
            getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 1) / PIXELS_PER_SIDE) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * TOKENS_PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content type {part['type']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces.append(PLACEHOLDERS[part["type"]])
        self.attachments.append({"kind": part["type"], "ref": part["ref"], "tokens": tokens})


def format_turn(role: str | None, parts: list[dict] | None) -> tuple:
    """The turn's text, start and end of what a model learns from it, its attachments and their tokens."""
    flat = Flattener()
    for part in parts or []:
        flat.visit(part)
    content = "".join(flat.pieces)
    head = f"{START}{escape_name(role or '')}\n"
    start = len(head)
    end = start + len(content) if role == LEARNED_ROLE else start
    return f"{head}{content}{END}\n", start, end, flat.attachments, sum(a["tokens"] for a in flat.attachments)


def format_turns(df: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """``df`` (one row per turn) with its training text, loss mask and attachments.

    ``parts`` is an array of structs as in ``PARTS``. ``loss_start`` and
    ``loss_end`` are positions in ``formatted``. A null role or content counts
    as empty. A conversation's text is its turns' ``formatted`` in order, so no
    rows need to be brought together. Clashing columns are replaced.
    """
    added = _parse_datatype_string(FORMATTED)
    names = added.names
    kept = [c for c in df.columns if c not in names and c != parts]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(role).alias("__role"), F.col(parts).cast(PARTS).alias("__parts"))
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("__role").to_pylist(), batch.column("__parts").to_pylist(), strict=True)
            made = list(zip(*(format_turn(*row) for row in rows), strict=True)) or [[]] * len(names)
            columns = [batch.column(c) for c in kept] + [pa.array(x, t) for x, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    return source.mapInArrow(run, StructType([source.schema[c] for c in kept] + added.fields))


def text_parts(text: Column) -> Column:
    """The content of a turn that is nothing but text."""
    other = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in other.items()]
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *missing))


class ConversationDigest:
    """Reads formatted turns back and sums up one conversation, without keeping its text."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all_turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, content = TURN.fullmatch(formatted).groups()
        learned = unescape(formatted[loss_start:loss_end])
        self.turns += 1
        self.all_turns.update(f"{unescape(role)}\n{unescape(content)}\n".encode("utf-8", "replace"))
        self.loss.update(learned.encode("utf-8", "replace"))
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation that tells two formatted corpora apart without storing either.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns
    come in order, nulls first, and equal ones by role and text. The digests
    cover what is read back from the formatted text: all turns, and the text
    under the loss mask. A conversation passes through its task turn by turn.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    formatted = format_turns(turns).select("conv_id", "turn", "role", "formatted", "loss_start", "loss_end")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = ConversationDigest(conv_id)
                current.add(*turn)
            yield _rows(done, names)
        if current:
            yield _rows([current.row()], names)

    return ordered.mapInArrow(run, columns)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
