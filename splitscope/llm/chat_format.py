"""Chat formatting by incremental rendering of a black-box template.

A template turns a list of messages into text, and nothing is known of how. Rendering the
first one, two, three ... turns and comparing successive outputs shows where each turn
lies. If an output does not begin with the one before, the template rewrites history, and
positions in it mean nothing: such conversations are flagged and get no spans.

Where an assistant turn's own text lies within its span is found by rendering that turn
with two different probe texts: what stays the same around them is the template's.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Breaks up the start of every control string; :func:`unescape` restores the text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def marked_turns(messages: list[Message]) -> str:
    """A template that marks turns with control strings and escapes those inside texts."""
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}<|im_end|>\n" for role, text in messages)


def read_turns(formatted: str) -> list[Message]:
    """The roles and texts that :func:`marked_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def shared_end(a: str, b: str) -> int:
    return len(os.path.commonprefix([a[::-1], b[::-1]]))


def turn_spans(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation, and per turn where it and its own text start and end.

    The spans are None if the template rewrites history.
    """
    before, spans = template([]) if messages else "", []
    for k in range(1, len(messages) + 1):
        now = template(messages[:k])
        if not now.startswith(before):
            return template(messages), None
        role = messages[k - 1][0]
        probes = [template([*messages[: k - 1], (role, probe)])[len(before) :] for probe in "xy"]
        head = len(os.path.commonprefix(probes))
        spans.append((len(before), len(now), len(before) + head, len(now) - shared_end(*probes)))
        before = now
    return before, spans


def formatted_chats(
    turns: DataFrame,
    template: Template = marked_turns,
    learned_role: str = "assistant",
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``formatted``, ``rewrites_history`` and ``spans``.

    A span has the turn's ``start`` and ``end`` and ``text_start`` and ``text_end`` in
    characters, and ``learned`` if its role is ``learned_role``: the texts of learned
    turns form the loss mask. Turns come in order of ``turn_col``, nulls first, ties by
    role and text, repeated rows each; null roles and texts are empty. A conversation is
    rendered whole in one task. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, messages in zip(batch.column(0), batch.column(1).to_pylist()):
                pairs = [(m["role"], m["text"]) for m in messages]
                text, spans = turn_spans(pairs, template)
                named = [
                    {"start": a, "end": b, "text_start": c, "text_end": d, "learned": role == learned_role}
                    for (a, b, c, d), (role, _) in zip(spans or [], pairs)
                ]
                rows.append({conversation_col: conversation.as_py(), "formatted": text, "rewrites_history": spans is None, "spans": named})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    empty = F.lit("")
    message = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"), F.coalesce(text_col, empty).alias("text")
    )
    grouped = turns.groupBy(conversation_col).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    span = T.StructType([*(T.StructField(n, T.IntegerType()) for n in ("start", "end", "text_start", "text_end")), T.StructField("learned", T.BooleanType())])
    schema = T.StructType(
        [
            grouped.schema[conversation_col],
            T.StructField("formatted", T.StringType()),
            T.StructField("rewrites_history", T.BooleanType()),
            T.StructField("spans", T.ArrayType(span)),
        ]
    )
    arrow = to_arrow_schema(schema)
    return grouped.mapInArrow(run, schema)


def read_back(chats: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Digests of what the formatted text of :func:`marked_turns` says when it is read again.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the texts under the loss mask, one after another.
    """

    @F.udf(T.StructType([T.StructField("turns", T.ArrayType(T.StringType())), T.StructField("learned", T.StringType())]), useArrow=True)
    def read(formatted: str, spans: list) -> tuple[list[str], str]:
        turns = [f"{role}\n{text}\n" for role, text in read_turns(formatted)]
        return turns, "".join(unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans if s["learned"])

    said = chats.withColumn("said", read("formatted", "spans"))
    return said.select(
        conversation_col,
        F.size("said.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said.turns", ""), 256).alias("turns_sha256"),
        F.char_length("said.learned").cast("long").alias("loss_chars"),
        F.sha2("said.learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
