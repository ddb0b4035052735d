"""Chat conversations as single training texts that can be read back exactly, with the spans a model learns from.

Each turn stands between two marks of its role. A text may itself hold marks. So every rendered conversation is parsed
again. Where the parser finds a mark that begins or ends inside a text, that place is escaped, until the parser returns
the turns that went in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.llm.words import tidy

Turn = tuple[str, str]
OUTPUT_CHARACTERS = 1 << 20
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FORMATTED = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("loss_spans", pa.list_(SPAN))])


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around the texts of each role, and around name and text of any other role.

    `escape` makes the character after it plain text. No mark may hold it, and all marks differ.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    other: tuple[str, str, str] = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
    escape: str = "␛"

    def __post_init__(self):
        every = self.every_mark()
        if len(self.escape) != 1 or len(set(every)) < len(every) or any(not m or self.escape in m for m in every):
            raise ValueError("marks must differ and hold characters other than the escape character")

    def every_mark(self) -> list[str]:
        return [*(m for pair in self.marks.values() for m in pair), *self.other]


class ChatGrammar:
    """Writes turns as one text and reads them back. A chat is a series of turns: opening mark, text, closing mark."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        marks = sorted(template.every_mark(), key=len, reverse=True)
        escape = re.escape(template.escape)
        self.tokens = re.compile("|".join([f"{escape}.", *map(re.escape, marks)]), re.DOTALL)
        self.escaped = re.compile(f"{escape}(.)", re.DOTALL)
        self.role_of = {opening: role for role, (opening, _) in template.marks.items()}

    def plain(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def marks_in(self, text: str) -> Iterator[tuple[int, int]]:
        for token in self.tokens.finditer(text):
            if text[token.start()] != self.template.escape:
                yield token.span()

    def parse(self, text: str) -> list[tuple[str, int, int]] | None:
        """Role and text span of every turn, or None if the text breaks the grammar."""
        turns, end, marks = [], 0, self.marks_in(text)
        for start, inner in marks:
            if start != end:
                return None
            role = self.role_of.get(text[start:inner])
            if role is None:
                if text[start:inner] != self.template.other[0]:
                    return None
                named, name_end = next(marks, (0, 0))
                if text[named:name_end] != self.template.other[1]:
                    return None
                role, inner, closing = self.plain(text[inner:named]), name_end, self.template.other[2]
            else:
                closing = self.template.marks[role][1]
            outer, end = next(marks, (0, 0))
            if text[outer:end] != closing:
                return None
            turns.append((role, inner, outer))
        return turns if end == len(text) else None

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[str, int, int]]]:
        """The turns as one text that parses back to them, with the role and text span of each."""
        pieces, contents = [], []
        for role, text in turns:
            marks = self.template.marks.get(role, self.template.other)
            for mark, content in zip(marks, [text] if len(marks) == 2 else [role, text]):
                pieces += [mark, content]
                contents.append(len(pieces) - 1)
            pieces.append(marks[-1])
        escape = self.template.escape
        for at in contents:
            pieces[at] = pieces[at].replace(escape, escape * 2)
        while True:
            text = "".join(pieces)
            found = self.parse(text)
            if found is not None and [(role, self.plain(text[a:b])) for role, a, b in found] == turns:
                return text, found
            if not self._escape_conflicts(text, pieces, contents):
                raise ValueError("the template's own marks run into each other")

    def _escape_conflicts(self, text: str, pieces: list[str], contents: list[int]) -> int:
        """Escape the first character of a text that each mark found in or across it covers; returns how many."""
        marks, mark, at, inner, escaped = list(self.marks_in(text)), 0, 0, set(contents), 0
        for i, piece in enumerate(pieces):
            end = at + len(piece)
            if i in inner:
                while mark < len(marks) and marks[mark][1] <= at:
                    mark += 1
                cuts = []
                while mark < len(marks) and marks[mark][0] < end:
                    cuts.append(max(marks[mark][0], at) - at)
                    mark += 1
                escaped += len(cuts)
                edges = [0, *cuts, len(piece)]
                pieces[i] = self.template.escape.join(piece[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))
            at = end
        return escaped


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[Turn]]]:
    """The turns of one conversation after the other, from sorted rows."""
    current, turns = None, []
    for batch in batches:
        for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if turns and conversation != current:
                yield current, turns
                turns = []
            current = conversation
            turns.append(tuple(turn))
    if turns:
        yield current, turns


def _formatter(template: ChatTemplate, learned: str) -> Callable:
    """An Arrow function from rows in conversation order to one text for each conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ChatGrammar(template)
        written, size = [], 0
        for conversation, turns in _conversations(batches):
            text, found = grammar.render(turns)
            spans = [{"start": a, "end": b} for role, a, b in found if role == learned]
            written.append({"conv_id": conversation, "text": text, "loss_spans": spans})
            size += len(text)
            if size > OUTPUT_CHARACTERS:
                yield pa.RecordBatch.from_pylist(written, FORMATTED)
                written, size = [], 0
        yield pa.RecordBatch.from_pylist(written, FORMATTED)

    return run


def format_chats(
    conversations: DataFrame, template: ChatTemplate | None = None, learned: str = "assistant"
) -> DataFrame:
    """Write each conversation as one text that parses back to exactly its turns.

    Reads `conv_id`, `turn`, `role` and `text`; other columns are ignored. Returns `conv_id`, `text` and `loss_spans`, the
    start and end (in characters) of every text of the `learned` role within `text`.

    Turns are ordered by `turn`, those without one last, and equal ones by role and text. A null role or text counts as
    empty, repeated rows are repeated turns, and rows without a conv_id form one conversation. An empty table gives an
    empty result. A task streams over its sorted rows and holds one conversation at a time.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        tidy(_formatter(template or ChatTemplate(), learned)),
        "conv_id LONG, text STRING, loss_spans ARRAY<STRUCT<start: LONG, end: LONG>>",
    )


def _reader(template: ChatTemplate) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ChatGrammar(template)
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                found = grammar.parse(text) if text is not None else None
                turns.append(None if found is None else [{"role": r, "text": grammar.plain(text[a:b])} for r, a, b in found])
                learned.append([grammar.plain((text or "")[s["start"] : s["end"]]) for s in spans or []])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("text"), pa.array(turns, turn), pa.array(learned, pa.list_(pa.string()))],
                ["conv_id", "text", "turns", "learned"],
            )

    return run


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Parse texts of `format_chats` back into `turns` (role and text) and `learned`, the texts under the loss spans.

    Keeps `conv_id` and `text`. A text that is null or breaks the template's grammar has null turns.
    """
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        tidy(_reader(template or ChatTemplate())),
        "conv_id LONG, text STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>, learned ARRAY<STRING>",
    )
