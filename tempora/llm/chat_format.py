"""Conversations as training text that can be read back turn by turn.

A user's turn stands between ``[INST]`` and ``[/INST]``, an assistant's runs up
to ``</s>``, and any other role is named between ``<<SYS>>`` and ``<s>``, its
text ending with ``<</SYS>>``:

    <<SYS>>system<s>Be brief.<</SYS>>[INST] Hello [/INST]Hi!</s>

Texts can hold such marks themselves.  Every rendered conversation is therefore
parsed again and compared with its source; what doesn't come back as it was is
escaped.  Escaping puts a backslash behind a mark's first character, or one
more where there are some, and reading takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.turns import conversation_blocks, ordered_turns
from tempora.llm.word_pieces import parts_of

USER, ASSISTANT = "user", "assistant"
USER_START, USER_END = "[INST] ", " [/INST]"
ASSISTANT_END = "</s>"
OTHER_START, OTHER_TEXT, OTHER_END = "<<SYS>>", "<s>", "<</SYS>>"
#: The marks, with any backslashes behind their first character.
MARK = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|</?SYS>>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>|</?SYS>>)")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def render(role: str, text: str) -> str:
    """One turn between its marks, as it stands."""
    if role == USER:
        return USER_START + text + USER_END
    if role == ASSISTANT:
        return text + ASSISTANT_END
    return OTHER_START + role + OTHER_TEXT + text + OTHER_END


def parse(formatted: str) -> Iterator[tuple[str, int, int]]:
    """Each turn's role and the place of its text, still escaped; ValueError if the marks don't fit."""
    at = 0
    while at < len(formatted):
        if formatted.startswith(USER_START, at):
            role, begin, mark = USER, at + len(USER_START), USER_END
        elif formatted.startswith(OTHER_START, at):
            named = formatted.index(OTHER_TEXT, at)
            role, begin, mark = unescape(formatted[at + len(OTHER_START) : named]), named + len(OTHER_TEXT), OTHER_END
        else:
            role, begin, mark = ASSISTANT, at, ASSISTANT_END
        end = formatted.index(mark, begin)
        yield role, begin, end
        at = end + len(mark)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, as they were."""
    return [(role, unescape(formatted[a:b])) for role, a, b in parse(formatted)]


def comes_back(formatted: str, turns: list[Turn]) -> bool:
    try:
        return read_turns(formatted) == turns
    except ValueError:
        return False


def format_turns(turns: list[Turn]) -> str:
    """The turns as one text from which ``read_turns`` gets exactly them back."""
    rendered = [render(*t) for t in turns]
    formatted = "".join(rendered)
    if not comes_back(formatted, turns):
        safe = [r if comes_back(r, [t]) else render(*map(escape, t)) for r, t in zip(rendered, turns, strict=True)]
        formatted = "".join(safe)
        if not comes_back(formatted, turns):
            raise ValueError("a conversation can't be told from its marks")
    return formatted


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, part, block, whole, formatted, loss) for the turns ``rows`` (conv_id, turn, role, text).

    A conversation is one row, or, where it reaches over the rows that one
    task holds, several in order of ``part`` and ``block``; their texts joined
    are the whole conversation's.  ``whole`` marks those that are certainly
    complete.  ``loss`` lists the places in ``formatted``, as start and end,
    that a model should learn to say: the assistant's texts without their mark.

    Turns go by number, null first; those of one number by role and text.
    Null roles and texts are empty ones, repeated rows are turns of their own,
    null ids make one conversation, and an empty table gives no rows.  Other
    columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(conversation_blocks(batches)):
            texts, loss = [], []
            for turns in batch.column("turns").to_pylist():
                formatted = format_turns([(t["role"] or "", t["text"] or "") for t in turns])
                texts.append(formatted)
                loss.append([{"start": a, "end": b} for role, a, b in parse(formatted) if role == ASSISTANT])
            same = ["conv_id", "part", "block", "whole"]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, same), pa.array(texts, pa.string()), pa.array(loss, span)], names=[*same, "formatted", "loss"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    ordered = ordered_turns(rows.select("conv_id", "turn", "role", "text")).drop("turn")
    return ordered.mapInArrow(write, f"conv_id {kind}, part int, block int, whole boolean, formatted string, loss array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The rows of ``format_conversations`` with what their text holds.

    ``turns`` lists the role and text of each turn, ``learned`` the texts that
    ``loss`` covers, both without escapes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            texts = batch.column("formatted").to_pylist()
            turns = [read_turns(t) for t in texts]
            learned = [[unescape(t[s["start"] : s["end"]]) for s in spans] for t, spans in zip(texts, batch.column("loss").to_pylist(), strict=True)]
            offsets = [0]
            for t in turns:
                offsets.append(offsets[-1] + len(t))
            columns = list(zip(*chain.from_iterable(turns), strict=True)) or [(), ()]
            listed = pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=["role", "text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), pa.array(learned, pa.list_(pa.string()))],
                names=[*batch.schema.names, "turns", "learned"],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInArrow(read, f"{fields}, turns array<struct<role: string, text: string>>, learned array<string>")
