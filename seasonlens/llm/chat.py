"""Chat turns as marked-up training text that reads back exactly.

Every turn stands between two markers.  A marker inside a text gets a backslash
after its first character; one that has backslashes there already gets one more,
so the escape can be undone.  Each turn is rendered, parsed again and compared with
its source, and escaped if they differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.llm.workers import ship_package

# Opening and closing markers by role; other roles are named in theirs.
MARKERS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_NAMES = r"(?:/?INST\]|/?s>|ROLE=[^\]]*\]|/ROLE\])"
_MARKER = re.compile(rf"([\[<]{_NAMES})")
_PLAIN = re.compile(rf"([\[<])(?=\\*{_NAMES})")
_ESCAPED = re.compile(rf"([\[<])\\(?=\\*{_NAMES})")
LEARNED_ROLE = "assistant"


def _markers(role: str) -> tuple[str, str]:
    return MARKERS.get(role) or (f"[ROLE={quote(role, safe='')}]", "[/ROLE]")


def parsed_turns(rendered: str) -> list[tuple[str, str]]:
    """(role, text) of the turns in rendered text; ValueError if markers don't match."""
    parts = _MARKER.split(rendered)
    turns = []
    if len(parts) % 4 != 1 or any(parts[::4]):
        raise ValueError("text outside of a turn")
    for opening, text, closing in zip(parts[1::4], parts[2::4], parts[3::4], strict=True):
        role = next((r for r, marks in MARKERS.items() if marks[0] == opening), None)
        if role is None and opening.startswith("[ROLE="):
            role = unquote(opening[6:-1])
        if role is None or _markers(role) != (opening, closing):
            raise ValueError("markers of different turns")
        turns.append((role, _ESCAPED.sub(r"\1", text)))
    return turns


def rendered_turn(role: str, text: str) -> str:
    """The turn between its markers, escaped as soon as it would not read back as it is."""
    opening, closing = _markers(role)
    for content in (text, _PLAIN.sub(r"\1\\", text)):
        rendered = f"{opening}{content}{closing}"
        try:
            if parsed_turns(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise ValueError("a turn does not read back")


def _rendered(role: Column, text: Column) -> Column:
    @F.arrow_udf("string")
    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([rendered_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)], pa.string())

    return render(role, text)


def formatted_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, turn, rendered): a conversation's training text is its ``rendered`` in order of turn.

    Null roles and texts count as empty.  Repeated rows stay as they are.
    """
    ship_package(turns.sparkSession)
    return turns.select(F.col(id_col), F.col(turn_col), _rendered(F.col(role_col), F.col(text_col)).alias("rendered"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest sorted turns one after the other; a conversation of any length takes no more memory than a batch."""
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in names])
    current: tuple = ()
    turns = characters = length = 0
    whole, loss = sha256(), sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, [current[0], turns, whole.hexdigest(), characters, loss.hexdigest(), length], strict=True))], schema)

    for batch in batches:
        for conversation, rendered in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if current != (conversation,):
                if current:
                    yield row()
                current, turns, characters, length, whole, loss = (conversation,), 0, 0, 0, sha256(), sha256()
            length += len(rendered)
            for role, text in parsed_turns(rendered):
                turns += 1
                whole.update(f"{role}\n{text}\n".encode())
                if role == LEARNED_ROLE:
                    characters += len(text)
                    loss.update(text.encode())
    if current:
        yield row()


def read_conversations(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What each conversation's training text holds, read back by the parser.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the
    digest of role and text of all turns, each followed by a line break, and the
    length and digest of the text to learn from, the assistant's turns.  Turns with equal
    numbers are taken in text order.
    """
    ordered = formatted.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), "rendered").repartition("id").sortWithinPartitions("id", "turn", "rendered")
    read = ordered.mapInArrow(_read, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return read.withColumnRenamed("id", id_col)
