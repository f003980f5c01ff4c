"""Conversations as one training text each, with the spans of every turn.

The template is a black box, ``render(turns) -> str``. Each conversation is
rendered turn by turn; comparing consecutive outputs shows which characters a turn
added, and two probe texts in its place show where inside them its own text
lies. A template that changes earlier output when a turn is added has no stable
spans; the first such turn is reported and nothing of that conversation is
put under the loss mask.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: How control characters are written inside roles and texts.
ESCAPES = {"\\": "\\\\", "<": "\\(", ">": "\\)"}
PLAIN = {written: plain for plain, written in ESCAPES.items()}
MARKED_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")

SPANS = "array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
FORMATTED = f"struct<formatted: string, turns: {SPANS}, rewritten_turn: int>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\(").replace(">", "\\)")


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: PLAIN[m[0]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``<turn role>text</turn>``, one line break after each turn."""
    return "".join([f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns])


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns of a text that the default template made."""
    return [(unescape(role), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def locate(turns: list[Turn], render: Template) -> dict:
    """The rendered conversation with a span for each turn, or the first turn that rewrites earlier output."""
    before, spans = render([]), []
    for k, (role, text) in enumerate(turns):
        after = render(turns[:k + 1])
        probes = [render([*turns[:k], (role, probe)]) for probe in "ab"]
        size = len(before)
        if not all(out.startswith(before) for out in (after, *probes)):
            return {"formatted": render(turns), "turns": None, "rewritten_turn": k}
        start = size + len(os.path.commonprefix([out[size:] for out in probes]))
        end = len(after) - (len(probes[0]) - start - 1)
        spans.append({"role": role, "start": size, "end": len(after), "text_start": start, "text_end": end})
        before = after
    return {"formatted": before, "turns": spans, "rewritten_turn": None}


def format_conversations(turns: DataFrame, render: Template = marked_turns) -> DataFrame:
    """One row per conv_id: formatted, turns (spans in code points) and rewritten_turn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    sorted by number, then role and text; repeated rows are repeated turns, null
    roles and texts are empty, and rows with a null conv_id form one conversation.
    A conversation is one text in the end, so its turns are brought together in one row.
    """
    @arrow_udf(FORMATTED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            yield pa.array([locate([(t["role"], t["text"]) for t in c.as_py()], render) for c in conversations],
                           formatted_type)

    span = pa.struct([("role", pa.string()), *[(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")]])
    formatted_type = pa.struct([("formatted", pa.string()), ("turns", pa.list_(span)), ("rewritten_turn", pa.int32())])
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
            .select("conv_id", run("said").alias("out")).select("conv_id", "out.*"))


def loss_parts(formatted: Column, turns: Column, role: str = "assistant") -> Column:
    """The formatted pieces under the loss mask: the texts of one role's turns, in order."""
    learned = F.filter(F.coalesce(turns, F.array().cast(SPANS)), lambda t: t["role"] == role)
    return F.transform(learned, lambda t: F.substring(formatted, t["text_start"] + 1, t["text_end"] - t["text_start"]))


@arrow_udf(T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])))
def read_turns(formatted: pa.Array) -> pa.Array:
    """Column function: the turns read back from texts of the default template."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.array([[{"role": r, "text": t} for r, t in read_marked_turns(f.as_py() or "")] for f in formatted], kind)


@arrow_udf(T.StringType())
def plain_text(escaped: pa.Array) -> pa.Array:
    """Column function: escaped pieces of the default template, joined and unescaped."""
    return pa.array(["".join(map(unescape, parts.as_py() or [])) for parts in escaped], pa.string())
