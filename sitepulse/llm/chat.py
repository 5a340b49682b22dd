"""Chat formatting: conversations as training text that parses back to the same turns.

The grammar of a turn:

    user        [INST] text [/INST]
    assistant   <s>text</s>
    other       <<SYS role>>text<</SYS>>

A text may itself hold such control strings. Each rendered turn is parsed again;
if that doesn't give back the source, its text is escaped: every control string
gets a backslash after its first character, and one that has some gets one more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|<SYS |</SYS>>)")
_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
_OTHER_OPENING = re.compile(r"<<SYS ([^>]*)>>")
_OTHER_CLOSING = "<</SYS>>"


def escape(text: str) -> str:
    return _ESCAPED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse_turns(text: str) -> list[tuple[str, str]] | None:
    """(role, text) of each turn of a formatted text, or None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(text):
        for role, (opening, closing) in _MARKS.items():
            if text.startswith(opening, at):
                at += len(opening)
                break
        else:
            found = _OTHER_OPENING.match(text, at)
            if not found:
                return None
            role, closing, at = unquote(found[1]), _OTHER_CLOSING, found.end()
        end = text.find(closing, at)
        if end < 0:
            return None
        turns.append((role, unescape(text[at:end])))
        at = end + len(closing)
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn that parses back to ``role`` and ``text``, and where its text starts and ends."""
    opening, closing = _MARKS.get(role) or (f"<<SYS {quote(role, safe='')}>>", _OTHER_CLOSING)
    for inner in (text, escape(text)):
        rendered = opening + inner + closing
        if parse_turns(rendered) == [(role, text)]:
            return rendered, len(opening), len(opening) + len(inner)
    raise ValueError("a turn does not survive formatting")


def format_turn(role: Column, text: Column) -> Column:
    """A turn's formatted text, and the part of it that counts for the training loss (null if none does)."""
    kind = pa.struct([("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])

    @F.arrow_udf("formatted string, loss_start int, loss_end int")
    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for who, said in zip(roles.to_pylist(), texts.to_pylist()):
            rendered, start, end = render_turn(who, said)
            trained = who == "assistant"
            out.append({"formatted": rendered, "loss_start": start if trained else None,
                        "loss_end": end if trained else None})
        return pa.array(out, kind)

    return render(F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit("")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every turn: (conv_id, turn, formatted, loss_start, loss_end).

    A conversation's text is its turns' texts in order with nothing between
    them, so a conversation of any length needs no more memory than its turns.
    A null role or text counts as empty. Rows that repeat a turn number stay,
    ordered by formatted text.
    """
    return turns.select("conv_id", "turn", format_turn(F.col("role"), F.col("text")).alias("f")).select(
        "conv_id", "turn", "f.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when parsed: counts and digests, one row for each.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). The first digest covers role, line break, text, line break
    of every turn; the second all text under the loss mask. Turns stream through
    in order, so no conversation is held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        none = object()
        current, state, done = none, None, []

        def close():
            n, turns, chars, loss, size = state
            done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))

        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if current is not none:
                        close()
                    current, state = row["conv_id"], [0, sha256(), 0, sha256(), 0]
                text = row["formatted"]
                for role, said in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                if row["loss_start"] is not None:
                    said = unescape(text[row["loss_start"]:row["loss_end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)] if done else [
                pa.array([], t) for t in schema.types], schema=schema)
            done = []
        if current is not none:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
