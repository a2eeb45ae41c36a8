"""Conversations as training examples, one for each assistant reply.

A turn is written as ``### role: text</turn>`` and a line feed.  Backslashes keep
these marks out of roles and texts: the marks are broken by one, and a backslash
of the text is doubled, so removing each first backslash restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

END = "</turn>\n"
# Characters of examples that a worker gathers before it passes them on.
BATCH_CHARS = 4_000_000

EXAMPLES = "conv_id long, example int, text string, loss_start long, loss_end long, is_last boolean"


def escape(text: str) -> str:
    """Text in which no turn mark occurs; ``unescape`` restores it."""
    return re.sub("#(?=##)", r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, str]:
    """What stands before the text of a turn, and the escaped text."""
    return f"### {escape(role).replace(': ', ':' + chr(92) + ' ')}: ", escape(text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    turns = [turn[4:].split(": ", 1) for turn in text.split(END)[:-1]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows (key, ...) as (key, number of its run, row); equal keys follow one another."""
    run, last = -1, object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != last:
                run, last = run + 1, row[0]
            yield run, row


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "example", "text", "loss_start", "loss_end", "is_last"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    made: list[tuple] = []
    chars = current = conv = example = size = 0
    turns: list[str] = []
    reply = None  # turns up to the latest reply, and where its text starts and ends

    def emit(is_last: bool) -> None:
        nonlocal chars, example
        until, start, end = reply or (0, 0, 0)
        made.append((conv, example, "".join(turns if is_last else turns[:until]), start, end, is_last))
        chars, example = chars + size, example + 1

    def batch() -> pa.RecordBatch:
        nonlocal chars
        columns, chars = list(zip(*made)), 0
        made.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for run, (conv_id, role, text) in _conversations(batches):
        if run != current or not turns:
            if turns:
                emit(True)
            current, conv, example, size, turns, reply = run, conv_id, 0, 0, [], None
        if role == "assistant" and reply:
            emit(False)
        head, body = format_turn(role, text)
        if role == "assistant":
            reply = (len(turns) + 1, size + len(head), size + len(head) + len(body))
        turns.append(head + body + END)
        size += len(turns[-1])
        if chars >= BATCH_CHARS:
            yield batch()
    if turns:
        emit(True)
        yield batch()


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn, with all turns before it as context.

    ``conversations`` has conv_id, turn, role and text.  Returns conv_id, example (from 0),
    text, and the characters ``loss_start`` to ``loss_end`` of the reply, the only part to
    train on.  The last example (``is_last``) also holds the turns after its reply, outside the
    mask, so it is the whole conversation; one without a reply gives a single example with
    an empty mask.  Null roles and texts count as empty.
    Turns stand by number, null first, equal numbers by role and text.  Rows with a null
    conv_id form one conversation.
    """
    turns = conversations.selectExpr("cast(conv_id as long) as conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return turns.mapInArrow(_expand, EXAMPLES)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loss, chars, loss_chars = hashlib.sha256(), 0, 0
    for batch in batches:
        found = []
        for conv_id, _, text, start, end, is_last in zip(*(column.to_pylist() for column in batch.columns)):
            reply = unescape(text[start:end])
            loss.update(reply.encode())
            chars, loss_chars = chars + len(text), loss_chars + len(reply)
            if is_last:
                turns, whole = parse_turns(text), hashlib.sha256()
                for role, said in turns:
                    whole.update(f"{role}\n{said}\n".encode())
                found.append((conv_id, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
                loss, chars, loss_chars = hashlib.sha256(), 0, 0
        columns = list(zip(*found)) or [[]] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def describe_examples(examples: DataFrame) -> DataFrame:
    """Each conversation as read back from its examples: turns, trainable text and size, with SHA-256 digests.

    ``examples`` is the result of ``reply_examples``, whose conversations stay together and in order.
    """
    return examples.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
