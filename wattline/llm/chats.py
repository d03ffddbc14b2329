"""Chat formatting with any template, and the place of every turn in the result.

A template is a function from a list of (role, text) turns to a string.  It is
called on one turn more each time; what a call adds is that turn's span.  If a
longer conversation doesn't begin with the output for the shorter one, the
template has rewritten history, and no span can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Turns rendered together if the template is known to append only.
STRETCH = 32


def escape(text: str) -> str:
    """Break control strings by a backslash after `<`, one more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(role: str) -> str:
    """Write line breaks as `\\n` and backslashes twice."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def lines_again(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def marked_turns(turns: list[Turn]) -> str:
    """The template `<|im_start|>role`, line break, text, `<|im_end|>`, line break."""
    return "".join(f"<|im_start|>{escape(one_line(role))}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` was given."""
    found = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(lines_again(unescape(role)), unescape(text)) for role, text in found]


def text_edges(template: Template, before: list[Turn], role: str) -> tuple[int, int]:
    """Characters before and after the last turn's text, found by two one-letter texts."""
    a, b = template([*before, (role, "a")]), template([*before, (role, "b")])
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return head, len(a) - head - 1


def turn_spans(template: Template, turns: list[Turn], learned: str = "assistant", appends: bool = False) -> tuple[str, list[dict], int | None]:
    """Formatted text, the span of every turn, and the first turn that rewrote history.

    Spans have start and end, and for turns of the `learned` role also the
    place of their text.  After a rewrite there are no spans.

    Every prefix of the conversation is rendered, so the work grows with the
    square of its turns.  With `appends`, the caller states that the template
    never looks at the number of turns.  A stretch of turns is then rendered
    after one turn of context, which keeps the work proportional.  Its pieces
    must be found in the whole output; if not, every prefix is rendered.
    """
    whole = template(turns)
    spans = stretch_spans(template, turns, learned, whole, STRETCH)[0] if appends else None
    if spans is None:
        spans, rewritten = stretch_spans(template, turns, learned, whole, len(turns))
        if spans is None:
            return whole, [], rewritten
    return whole, spans, None


def stretch_spans(template: Template, turns: list[Turn], learned: str, whole: str, stretch: int) -> tuple[list[dict] | None, int | None]:
    spans, at = [], 0
    for first in range(0, len(turns), max(1, stretch)):
        context = turns[max(0, first - 1) : first]
        before = template(context) if context else ""
        for k in range(first, min(len(turns), first + stretch)):
            history = [*context, *turns[first:k]]
            now = template([*history, turns[k]])
            piece = now[len(before) :]
            if not now.startswith(before) or (stretch < len(turns) and whole[at : at + len(piece)] != piece):
                return None, k
            span = {"role": turns[k][0], "start": at, "end": at + len(piece), "text_start": None, "text_end": None}
            if turns[k][0] == learned:
                head, tail = text_edges(template, history, learned)
                span["text_start"], span["text_end"] = at + head - len(before), at + len(piece) - tail
            spans.append(span)
            before, at = now, at + len(piece)
    return spans, None


SPANS = pa.list_(pa.struct([
    ("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text_start", pa.int64()), ("text_end", pa.int64())
]))
SPANS_DDL = "array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"


def format_chats(df: DataFrame, template: Template = marked_turns, learned: str = "assistant", appends: bool = False) -> DataFrame:
    """Format every conversation of `df` (conv_id, turn, role, text).

    `appends` may be set for a template, such as `marked_turns`, that writes
    each turn without regard to how many there are; see `turn_spans`.

    Returns one row per conversation: conv_id, formatted, spans (in
    characters; `text_start` to `text_end` of the `learned` role's turns is
    what a model is trained on) and rewritten_at, the first turn, from 0, at
    which the template changed earlier output, else null.

    Turns follow their number, equal numbers role and text; repeated rows are
    repeated turns.  A null role or text is empty, a null turn number comes
    first, and rows with a null conv_id form a conversation.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv, turns = None, []
        for batch in batches:
            for c, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
                if turns and c != conv:
                    done.append((conv, *turn_spans(template, turns, learned, appends)))
                    turns = []
                conv = c
                turns.append((role, text))
            yield as_rows(done)
            done = []
        if turns:
            yield as_rows([(conv, *turn_spans(template, turns, learned, appends))])

    turns = df.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(render, f"conv_id long, formatted string, spans {SPANS_DDL}, rewritten_at long")


def as_rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [[], [], [], []]
    kinds = (pa.int64(), pa.string(), SPANS, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "formatted", "spans", "rewritten_at"])
