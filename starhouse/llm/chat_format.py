"""Chat formatting with per-segment loss flags, from a declarative template.

A template names the control string that opens each role's turns, the one that ends every turn,
the roles that are trained on, and the moves of a finite-state machine over roles. Formatting
turns every conversation into text segments; joined, they are its training text. Control strings
that stand inside a turn's text are escaped, so the original turns can be read back exactly.

Turns are streamed through tasks in order, one at a time. A conversation of any length needs only
the memory of its longest turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id long, position long, part int, segment string, loss boolean, in_order boolean"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and allowed turn order.

    ``moves`` gives the state after a role, by (state, role). A role without a move is out of
    order; it is formatted all the same, and leads to the state named in ``after``.
    """

    opens: dict[str, str] = field(default_factory=lambda: {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"})
    other_role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end: str = "</s>"
    escape: str = "\\"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked", ("asked", "assistant"): "answered", ("answered", "user"): "asked"}
    )
    after: dict[str, str] = field(default_factory=lambda: {"system": "briefed", "user": "asked", "assistant": "answered"})

    def __post_init__(self) -> None:
        controls = [*self.opens.values(), *self.other_role, self.end]
        if len(set(controls)) < len(controls) or any(len(c) < 2 or self.escape in c for c in controls):
            raise ValueError("control strings must differ, have two characters at least and not hold the escape character")
        for a in controls:
            for b in controls:
                if a != b and a in b or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                    raise ValueError(f"control strings must not overlap: {a!r} and {b!r}")

    @cached_property
    def controls(self) -> regex.Pattern:
        """Any control string, with any number of escape characters behind its first character."""
        strings = [*self.opens.values(), *self.other_role, self.end]
        mark = regex.escape(self.escape)
        # A branch reset: the groups of every alternative are numbered 1 to 3.
        return regex.compile("(?|" + "|".join(f"({regex.escape(c[0])})({mark}*)({regex.escape(c[1:])})" for c in strings) + ")")

    def escaped(self, text: str) -> str:
        return self.controls.sub(lambda m: m[1] + m[2] + self.escape + m[3], text)

    def unescaped(self, text: str) -> str:
        return self.controls.sub(lambda m: m[1] + m[2][len(self.escape) :] + m[3], text)

    def segments(self, role: str, text: str) -> tuple[tuple[str, bool], ...]:
        """Opening mark, text and end mark of a turn, each with its loss flag."""
        opening = self.opens.get(role)
        if opening is None:
            opening = self.other_role[0] + self.escaped(role) + self.other_role[1]
        return (opening, False), (self.escaped(text), role in self.loss_roles), (self.end, False)

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn without its end mark."""
        for role, opening in self.opens.items():
            if formatted.startswith(opening):
                return role, self.unescaped(formatted[len(opening) :])
        opening, closing = self.other_role
        role, _, text = formatted[len(opening) :].partition(closing)
        return self.unescaped(role), self.unescaped(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            yield from batch.slice(low, 500).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("segment") or "")
        if len(held) >= 2000 or size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Text segments of all conversations (conv_id, turn, role, text), three for each turn.

    ``position`` counts the turns of a conversation from 0, ``part`` the segments of a turn;
    ``in_order`` says whether the template allows the turn there. Turns are ordered by turn
    number, nulls first, and equal numbers by role and text, so repeated rows stay and follow
    each other. A null role or text counts as empty; rows with a null conv_id form one
    conversation. Other columns are ignored; no rows give no rows.
    """
    template = template or ChatTemplate()
    ordered = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("part", pa.int32()), ("segment", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def segments(rows: Iterator[dict]) -> Iterator[dict]:
        current, position, state = object(), 0, template.start
        for row in rows:
            if row["conv_id"] != current:
                current, position, state = row["conv_id"], 0, template.start
            following = template.moves.get((state, row["role"]))
            state = following or template.after.get(row["role"], state)
            for part, (text, loss) in enumerate(template.segments(row["role"], row["text"])):
                yield {"conv_id": current, "position": position, "part": part, "segment": text, "loss": loss, "in_order": following is not None}
            position += 1

    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(segments(_rows(batches)), schema), SEGMENT_SCHEMA)


def digest_formatted(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    ``turns_sha256`` is over role, newline, text and newline of every turn; ``loss_chars`` and
    ``loss_sha256`` over the unescaped text under the loss flag; ``formatted_chars`` counts the
    formatted text; ``in_order`` says whether every turn was.
    """
    template = template or ChatTemplate()
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        current = summary = None
        for row in rows:
            if summary is None or row["conv_id"] != current:
                if summary is not None:
                    yield summary.row(current)
                current, summary = row["conv_id"], _Summary(template)
            summary.add(row)
        if summary is not None:
            yield summary.row(current)

    return ordered.select("conv_id", "segment", "loss", "in_order").mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema), DIGEST_SCHEMA)


class _Summary:
    """Running digests of one conversation, fed segment by segment."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.unread: list[str] = []
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True

    def add(self, row: dict) -> None:
        segment = row["segment"]
        self.formatted_chars += len(segment)
        self.in_order &= row["in_order"]
        if row["loss"]:
            text = self.template.unescaped(segment)
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.unread.append(segment)
        if segment.endswith(self.template.end):
            role, text = self.template.read_turn("".join(self.unread).removesuffix(self.template.end))
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
            self.unread.clear()

    def row(self, conv_id: int | None) -> dict:
        return {"conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars, "in_order": self.in_order}
