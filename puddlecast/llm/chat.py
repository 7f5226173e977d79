r"""Rebuild conversations from event logs and render them for training.

An event belongs to a numbered message of a conversation.  ``message`` opens a
message, ``delta`` appends streamed text, ``edit`` and ``regenerate`` replace
what the message held.  Events are partitioned by conversation and sorted, and
one pass folds them, so a task holds one message at a time however long the
conversation is.  A conversation's messages stay in one task because its
rendering is one text in order.

A rendered turn is ``<|turn|>role\ntext<|end|>\n``.  Inside texts, a backslash
is doubled, and the first sign of a control string is written as a backslash
and a letter, so no text can open or close a turn and every text can be read
back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b", "\n": "\\n"}
_PLAIN = {escaped[1]: sign for sign, escaped in ESCAPES.items()}
_CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*)\n((?s:.*))<\|end\|>\n")
TRAINED_ROLE = "assistant"
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where in it the text under the loss mask begins and ends."""
    head = f"<|turn|>{escape(role).replace('\n', ESCAPES['\n'])}\n"
    body = escape(text)
    trained = role == TRAINED_ROLE
    return f"{head}{body}<|end|>\n", len(head) * trained, (len(head) + len(body)) * trained


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def messages() -> Iterator[tuple]:
        key, role, parts = None, "", []
        for conversation, number, _, kind, sender, text in _rows(batches):
            if key != (conversation, number) or kind == "message":
                if key is not None:
                    yield key[0], role, "".join(parts)
                key, role, parts = (conversation, number), sender or "", []
            elif kind in ("edit", "regenerate"):
                parts = []
            parts.append(text or "")
        if key is not None:
            yield key[0], role, "".join(parts)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                          ["conv_id", "position", "rendered", "loss_from", "loss_to"])

    rows, held, last, position = [], 0, (), 0
    for conversation, role, text in messages():
        position = position + 1 if last == (conversation,) else 0
        last = (conversation,)
        rendered, begin, end = render(role, text)
        rows.append((conversation, position, rendered, begin, end))
        held += len(rendered)
        if held > BATCH_CHARS:
            yield batch_of(rows)
            rows, held = [], 0
    if rows:
        yield batch_of(rows)


def render_conversations(events: DataFrame) -> DataFrame:
    """Final messages of every conversation, rendered.

    ``events`` has ``conv_id`` (long), ``message`` (its number), ``seq``,
    ``kind``, ``role`` and ``text``; other columns are ignored.  Returns one
    row per message: ``conv_id``, ``position`` (from 0), ``rendered`` and the
    range ``loss_from``-``loss_to`` of characters to train on (empty unless the
    assistant speaks).  A conversation's rows follow each other in order within
    one partition.

    Null texts and roles are empty.  Messages without a number come first, and
    those without a conversation form one of their own.  An event of another
    kind than ``message`` opens its message if none is open.  Repeated
    ``message`` events are messages of their own.  An empty table gives an
    empty result.
    """
    order = ["conv_id", "message", "seq", "kind", "role", "text"]
    return (events.select(F.col("conv_id").cast("long"), *order[1:]).repartition("conv_id")
            .sortWithinPartitions(*order)
            .mapInArrow(_fold, "conv_id long, position long, rendered string, loss_from long, loss_to long"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done, turns = [], 0

    def close() -> tuple:
        return conversation, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def batch_of() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names)

    for conv_id, position, rendered, begin, end in _rows(batches):
        if position == 0:
            if turns:
                done.append(close())
            if len(done) == 10_000:
                yield batch_of()
                done = []
            conversation, turns, loss_chars, chars = conv_id, 0, 0, 0
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
        role, text = map(unescape, _TURN.fullmatch(rendered).groups())
        trained = unescape(rendered[begin:end])
        all_turns.update(f"{role}\n{text}\n".encode())
        loss.update(trained.encode())
        turns, loss_chars, chars = turns + 1, loss_chars + len(trained), chars + len(rendered)
    if turns:
        done.append(close())
    if done:
        yield batch_of()


def read_back(rendered: DataFrame) -> DataFrame:
    """Digest each conversation from its rendering, to compare with its source.

    Takes the result of :func:`render_conversations` as it is.  Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    of each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    mask), and ``formatted_chars``.
    """
    return rendered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def transcript_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as an event log."""
    return conversations.select("conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"),
                                F.lit("message").alias("kind"), "role", "text")
