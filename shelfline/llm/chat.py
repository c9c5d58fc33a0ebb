"""Chat conversations as training text with a loss mask.

A declarative template gives each role its marks and whether its text counts for the loss. A finite-state machine
over the roles checks the order of turns: an optional system turn, then user and assistant in turn,
with the assistant last. Conversations in another order are formatted too, and marked.

Control strings inside a text are escaped by a backslash after their first character (``<\\/s>``);
those that look escaped already get one more, so unescaping gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import batches


@dataclass(frozen=True)
class Mark:
    """What stands before and after a role's text, and whether a model learns that text."""

    opening: str
    closing: str
    learn: bool = False


#: Roles that aren't listed use OTHER, with their name before the text.
TEMPLATE = {
    "system": Mark("<<SYS>>", "<</SYS>>"),
    "user": Mark("[INST]", "[/INST]"),
    "assistant": Mark("<s>", "</s>", learn=True),
}
OTHER = Mark("[ROLE]", "[/ROLE]")
AFTER_NAME = "[TEXT]"
CONTROL = [AFTER_NAME, *(x for m in [*TEMPLATE.values(), OTHER] for x in (m.opening, m.closing))]

#: state -> role -> next state. Only an assistant's turn may be the last.
TURNS = {
    "start": {"system": "asked", "user": "user"},
    "asked": {"user": "user"},
    "user": {"assistant": "assistant"},
    "assistant": {"user": "user"},
}
LAST = {"assistant"}

_ESCAPE = re.compile("|".join(rf"(?<={re.escape(x[0])})(?=\\*{re.escape(x[1:])})" for x in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(x[0])})\\(?=\\*{re.escape(x[1:])})" for x in CONTROL))

SEGMENTS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learn", pa.bool_()), ("in_order", pa.bool_())])
SEGMENTS_DDL = "conv_id long, turn long, part int, text string, learn boolean, in_order boolean"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def segments(role: str | None, text: str | None) -> Iterator[tuple[str, bool]]:
    """One turn as pieces of text, each with its loss flag. A null role has an empty name."""
    mark = TEMPLATE.get(role, OTHER)
    yield mark.opening + (escape(role or "") + AFTER_NAME if mark is OTHER else ""), False
    yield escape(text or ""), mark.learn
    yield mark.closing, False


def _rows(stream: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in stream:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as segments: conv_id, turn, part, text, learn, in_order.

    Joined in order, a conversation's segments are its training text; ``learn`` is the loss mask.
    ``in_order`` tells whether the roles up to this turn, and at a conversation's last turn also its
    end, follow the state machine. Turns count from 0 in order of the turn column (nulls first, ties by role
    and text), so repeated rows are turns of their own. Null texts count as empty. Rows stream through
    each task in order; a conversation of any length needs the memory of one turn.
    """

    def write(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, own in groupby(_rows(stream), key=lambda r: r[0]):
                state, held = "start", None
                for at, (_, _, role, text) in enumerate(own):
                    if held:
                        yield from told(*held)
                    state = TURNS.get(state, {}).get(role)
                    held = conv_id, at, role, text, state is not None
                yield from told(*held[:4], state in LAST)

        def told(conv_id, at, role, text, fine):
            for part, (piece, learn) in enumerate(segments(role, text)):
                yield conv_id, at, part, piece, learn, fine

        return batches(rows(), SEGMENTS)

    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return ordered.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, SEGMENTS_DDL)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    for role, mark in TEMPLATE.items():
        if formatted.startswith(mark.opening):
            return role, unescape(formatted[len(mark.opening) : -len(mark.closing)])
    role, text = formatted[len(OTHER.opening) : -len(OTHER.closing)].split(AFTER_NAME, 1)
    return unescape(role), unescape(text)


DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
    ("formatted_chars", pa.int64()), ("valid", pa.bool_()),
])
DIGEST_DDL = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"


def read_back(formatted: DataFrame) -> DataFrame:
    """A digest of each conversation as read from its segments, which must come in order.

    ``turns_sha256`` covers each turn's role and text, a line break after each; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, own in groupby(_rows(stream), key=lambda r: r[0]):
                turns, learned, count, chars, size, valid = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True
                for _, parts in groupby(own, key=lambda r: r[1]):
                    whole = ""
                    for _, _, _, text, learn, fine in parts:
                        whole += text
                        valid &= fine
                        if learn:
                            plain = unescape(text)
                            chars += len(plain)
                            learned.update(plain.encode())
                    role, text = read_turn(whole)
                    turns.update(f"{role}\n{text}\n".encode())
                    count, size = count + 1, size + len(whole)
                yield conv_id, count, turns.hexdigest(), chars, learned.hexdigest(), size, valid

        return batches(rows(), DIGEST)

    return formatted.mapInArrow(read, DIGEST_DDL)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back from the formatted text."""
    return read_back(format_conversations(turns))
