"""Format conversations for training with a template, and read them back.

The marks that the template puts around turns may also occur in what people
wrote.  Such a string gets a backslash behind its first character, and one that
looks like that already gets another; reading back takes one away.  So every
mark in the output is the template's, and no text is lost.

Defined results for odd rows: turns come in the order of ``turn``, then role and
text; null roles and texts count as empty; repeated rows are turns of their own.
A conversation is one record, so its turns meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.llm.templates import Template

#: The template's marks
MARKS = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]"]
CHAT_TEMPLATE = """
{%- for turn in turns -%}
  {%- if turn.role == 'user' -%} {{ '[INST] ' + turn.text | guard + ' [/INST]' }}
  {%- elif turn.role == 'assistant' -%} {% generation %}{{ turn.text | guard }}{% endgeneration %}{{ '</s>' }}
  {%- else -%} {{ '[ROLE]' + turn.role | guard + '[TEXT]' + turn.text | guard + '[/ROLE]' }}
  {%- endif -%}
{%- endfor -%}
"""

_RESTS = "|".join(re.escape(mark[1:]) for mark in MARKS)
_MARKED = re.compile(rf"([\[<])(\\*(?:{_RESTS}))")
_GUARDED = re.compile(rf"([\[<])\\(\\*(?:{_RESTS}))")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\](.*?)\[/ROLE\]|(.*?)</s>", re.DOTALL)

FORMATTED = "conv_id long, text string, learned array<struct<start: long, stop: long>>"
READ_BACK = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, n_chars long"


def guard(text: str | None) -> str:
    """Change whatever looks like a mark, so that it is none."""
    return _MARKED.sub(r"\1\\\2", text or "")


def unguard(text: str) -> str:
    return _GUARDED.sub(r"\1\2", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted with ``CHAT_TEMPLATE``."""
    found = []
    for user, role, other, assistant in (m.groups() for m in _TURN.finditer(text)):
        turn = ("user", user) if user is not None else (role, other) if role is not None else ("assistant", assistant)
        found.append((unguard(turn[0]), unguard(turn[1])))
    return found


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id, text, learned`` from ``turns(conv_id, turn, role, text)``.

    ``learned`` are the ranges of characters that the template marks as generated.
    """
    compiled = Template(template, {"guard": guard})

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compiled.render({"turns": found}) for found in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "stop": b} for a, b in row.spans] for row in rows]
            yield pa.record_batch([
                batch.column("conv_id"), pa.array(["".join(row.pieces) for row in rows], pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ], names=["conv_id", "text", "learned"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInArrow(render, FORMATTED)
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text").to_pylist(), batch.column("learned").to_pylist()
        turns = [[{"role": role, "text": text} for role, text in read_turns(found)] for found in texts]
        learned = [[unguard(text[s["start"]:s["stop"]]) for s in found] for text, found in zip(texts, spans, strict=True)]
        yield pa.record_batch([
            batch.column("conv_id"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            pa.array(learned, pa.list_(pa.string())), pa.array([len(text) for text in texts], pa.int64()),
        ], names=["conv_id", "turns", "learned", "n_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, n_chars``: what went into the output of :func:`format_conversations`."""
    return formatted.mapInArrow(_read, READ_BACK)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return digests of what they hold and teach."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_back(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
    )
