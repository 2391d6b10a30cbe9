"""Conversations as template text that can be read back exactly.

A turn is rendered as ``<s>[INST]role[/INST]text</s>``. Control strings inside a
role or text get a backslash behind their bracket; since that rule also covers
control strings that already carry backslashes, it can be undone. A turn is
first rendered as it is, read back by the parser, and escaped only if what comes
back differs, until it is identical.

Turns are rendered where they lie. Only then are a conversation's turns brought
together, in order, as a stream: one conversation of any length is read piece by
piece and never held whole.

* A null role or text is an empty one; a null ``turn`` comes first. Turns with a null
  ``conv_id`` make one conversation.
* Turns with equal numbers are ordered by role, then text; repeated rows all stay.
* An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import map_arrow

BEGIN, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[]\\*)\\(/?(?:s>|INST\]))")
# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a rendered text holds; anything outside a turn is an error."""
    turns, at = [], 0
    opening = BEGIN + ROLE
    while at < len(rendered):
        role = at + len(opening)
        middle = rendered.find(TEXT, role) if rendered.startswith(opening, at) else -1
        text = middle + len(TEXT)
        end = rendered.find(END, text) if middle >= 0 else -1
        if end < 0:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape(rendered[role:middle]), unescape(rendered[text:end])))
        at = end + len(END)
    return turns


def _reads_back(rendered: str, turn: tuple[str, str]) -> bool:
    try:
        return parse(rendered) == [turn]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn as template text, escaped only where it would not read back."""
    rendered = f"{BEGIN}{ROLE}{role}{TEXT}{text}{END}"
    shown = role, text
    while not _reads_back(rendered, (role, text)):
        escaped = escape(role), escape(text)
        if escaped == shown:
            raise ValueError("a turn doesn't read back from its escaped form")
        shown = escaped
        rendered = f"{BEGIN}{ROLE}{shown[0]}{TEXT}{shown[1]}{END}"
    return rendered


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``rendered``; a conversation is its turns' ``rendered`` end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
            rendered = pa.array([render(role, text) for role, text in pairs], type=pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rendered], names=[*batch.schema.names, "rendered"])

    chosen = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return map_arrow(chosen, run, "conv_id long, turn long, role string, text string, rendered string")


class _Digest:
    """Running digests of one conversation, fed with its rendered turns."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.learned, self.characters = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str) -> None:
        self.characters += len(rendered)
        for role, text in parse(rendered):
            raw = text.encode("utf-8", "surrogatepass")
            self.turns += 1
            self.all.update(role.encode("utf-8", "surrogatepass") + b"\n" + raw + b"\n")
            if role == LEARNED_ROLE:
                self.learned += len(text)
                self.loss.update(raw)

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.characters


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from the rendered turns: their number and digest, and what the loss mask covers."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, rendered in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conversation != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conversation)
                current.add(rendered)
            if done:
                yield table(done)
        if current is not None:
            yield table([current.row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "rendered")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_arrow(ordered, run, schema)


def round_trips(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    return conversation_digests(format_turns(turns))
