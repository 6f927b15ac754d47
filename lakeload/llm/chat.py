"""Chat formatting: conversations become text with a loss mask, by a template and a role automaton.

The template states for each role what opens and closes a turn and whether a model should
learn its text. A finite-state machine over the roles checks the order of turns. Control
strings inside texts are escaped with a backslash, so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How the turns of one role are written, and which roles may follow."""

    opening: str
    learn: bool
    next_roles: tuple[str, ...]


CLOSING = "</turn>\n"
TEMPLATE = {
    "system": Turn("### System: ", False, ("user",)),
    "user": Turn("### User: ", False, ("assistant",)),
    "assistant": Turn("### Assistant: ", True, ("user",)),
}
FIRST_ROLES = ("system", "user")
# Any other role is written out between these two; it is never in order.
OTHER_OPENING, OTHER_CLOSING = "### Role ", "</role>"

_CONTROL = [t.opening.strip() for t in TEMPLATE.values()] + [OTHER_OPENING, OTHER_CLOSING, CLOSING.strip()]
_TO_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *_CONTROL])))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_BODY = r"((?:[^\\<]+|\\.|<(?!/(?:turn|role)>))*)"
_KNOWN = "|".join(re.escape(t.opening) for t in TEMPLATE.values())
_TURN = re.compile(f"(?:({_KNOWN})|{re.escape(OTHER_OPENING)}{_BODY}{re.escape(OTHER_CLOSING)}){_BODY}{re.escape(CLOSING)}", re.DOTALL)
_ROLE_OF = {t.opening: role for role, t in TEMPLATE.items()}

FORMATTED_SCHEMA = "turn bigint, in_order boolean, segments array<struct<text:string,loss:boolean>>"
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean"


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def segments(role: str, text: str) -> list[dict]:
    """A turn as text segments with their loss flags."""
    known = TEMPLATE.get(role)
    opening = known.opening if known else OTHER_OPENING + escape(role) + OTHER_CLOSING
    return [
        {"text": opening, "loss": False},
        {"text": escape(text), "loss": bool(known and known.learn)},
        {"text": CLOSING, "loss": False},
    ]


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        yield _ROLE_OF[turn[1]] if turn[1] else unescape(turn[2]), unescape(turn[3])
        at = turn.end()


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): one output row per turn.

    Returns ``conv_id``, ``turn``, ``in_order`` and ``segments``. Rows of a conversation follow
    one another in the order of ``turn``, then role and text, and are streamed, so memory does not
    grow with a conversation. ``in_order`` is false where the role automaton does not allow
    the turn; such turns are formatted all the same. A null role or text counts as empty, rows with a
    null ``conv_id`` form one conversation, and repeated rows are repeated turns. An empty
    table gives no rows.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, allowed = object(), FIRST_ROLES
        schema = pa.schema([("in_order", pa.bool_()), ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, allowed = conv_id, FIRST_ROLES
                role = role or ""
                rows.append({"in_order": role in allowed, "segments": segments(role, text or "")})
                allowed = TEMPLATE[role].next_roles if role in TEMPLATE else allowed
            new = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn").cast(pa.int64()), *new.columns], names=["conv_id", "turn", *schema.names])

    together = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return together.mapInArrow(write, f"conv_id {key}, {FORMATTED_SCHEMA}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return digests of their turns and of what is learned.

    Expects the rows as :func:`format_conversations` gives them: a conversation's turns together and in order.
    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the
    unescaped text under the loss mask.
    """
    key = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, conv_id, key_type = False, None, None
        names = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]

        def finished() -> pa.RecordBatch:
            values = (n_turns, all_turns.hexdigest(), loss_chars, learned.hexdigest(), chars, in_order)
            return pa.RecordBatch.from_arrays([pa.array([conv_id], key_type), *(pa.array([v]) for v in values)], names=["conv_id", *names])

        for batch in batches:
            key_type = batch.column("conv_id").type
            for row in batch.to_pylist():
                if not started or row["conv_id"] != conv_id:
                    if started:
                        yield finished()
                    started, conv_id = True, row["conv_id"]
                    n_turns, loss_chars, chars, in_order, all_turns, learned = 0, 0, 0, True, hashlib.sha256(), hashlib.sha256()
                written = "".join(s["text"] for s in row["segments"])
                for role, text in read_turns(written):
                    n_turns += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                for segment in row["segments"]:
                    if segment["loss"]:
                        text = unescape(segment["text"])
                        loss_chars += len(text)
                        learned.update(text.encode())
                chars += len(written)
                in_order &= row["in_order"]
        if started:
            yield finished()

    return formatted.mapInArrow(read, f"conv_id {key}, {DIGEST_SCHEMA}")
