"""Conversations written as training text by a template, with a mask of what the loss counts.

A finite-state machine walks over the roles of a conversation: its state is the
role that spoke last, and the template says which roles may speak next. Each
turn becomes three segments, the marks around its text and the text itself,
and each segment says whether the loss counts it.

Marks written inside a text would end its turn early, so they are broken up by
a backslash, which ``ChatTemplate.read`` takes out again: formatted text gives
back the very turns it was made from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""  # the state before the first turn


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which may follow each other, and whose text is learned.

    ``marks`` has the text before and after a turn of each role, ``follows``
    the roles that may speak after each role (``START``: first). Turns of other
    roles are written with ``other``: before the role, between role and text,
    and after the text. The first letter of a mark must not come up again in
    any mark.
    """

    marks: dict[str, tuple[str, str]]
    follows: dict[str, tuple[str, ...]]
    learned: tuple[str, ...]
    other: tuple[str, str, str]

    def __post_init__(self):
        firsts = {mark[0] for mark in self._all_marks}
        if any(firsts & set(mark[1:]) or "\\" in mark for mark in self._all_marks):
            raise ValueError("a mark holds a backslash or another mark's first letter")

    @cached_property
    def _all_marks(self) -> list[str]:
        return [mark for pair in (*self.marks.values(), self.other) for mark in pair]

    @cached_property
    def _plain(self) -> re.Pattern:
        """The first letter of a mark, whole or already broken up."""
        return re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in self._all_marks))

    @cached_property
    def _broken(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in self._all_marks))

    def escape(self, text: str) -> str:
        """``text`` without whole marks: each gets a backslash, or one more, after its first letter."""
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._broken.sub("", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of a turn, and whether the loss counts them."""
        before, after = self.marks.get(role) or (self.other[0] + self.escape(role) + self.other[1], self.other[2])
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of every turn in a formatted text."""
        turns, at = [], 0
        while at < len(formatted):
            for role, (before, after) in self.marks.items():
                if formatted.startswith(before, at):
                    start = at + len(before)
                    break
            else:
                between = formatted.index(self.other[1], at)
                role, after = self.unescape(formatted[at + len(self.other[0]) : between]), self.other[2]
                start = between + len(self.other[1])
            end = formatted.index(after, start)
            turns.append((role, self.unescape(formatted[start:end])))
            at = end + len(after)
        return turns


INSTRUCTIONS = ChatTemplate(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    learned=("assistant",),
    other=("[TURN]", "[SAYS]", "[/TURN]"),
)


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """``conv_id, place, role, in_order, segments`` for every row of ``turns`` (``conv_id, turn, role, text``).

    ``place`` counts a conversation's turns from 0, in the order of ``turn``
    (null first; ties by role and text, so repeated rows follow each other).
    ``segments`` holds ``text`` and ``loss``; joined over all turns, the texts
    are the formatted conversation. Null roles and texts count as empty. A turn
    that the template doesn't allow at its place is formatted all the same,
    with ``in_order`` false.

    A conversation's rows lie together in one partition, in order, and pass
    through one by one, so its length doesn't matter.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, state = None, -1, START
        for batch in batches:
            ids, roles, texts = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            places, fits, segments = [], [], []
            for conv_id, role, text in zip(ids, roles, texts):
                if place < 0 or conv_id != now:
                    now, place, state = conv_id, -1, START
                place += 1
                places.append(place)
                fits.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                state = role
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            columns = [batch.column("conv_id"), pa.array(places, pa.int64()), batch.column("role"), pa.array(fits, pa.bool_()), pa.array(segments, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "in_order", "segments"])

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    together = turns.select(F.col("conv_id").cast("long"), "turn", *filled).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(write, "conv_id long, place long, role string, in_order boolean, segments array<struct<text: string, loss: boolean>>")
