r"""Chat turns rendered in a grammar that reads back as the same turns.

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>\n"

Every rendered turn is parsed again and compared with its source. If it differs, what conflicts with the grammar is
escaped, and the turn must then read back as itself. In a text, "<|" becomes "<\|", and where backslashes already
stand between "<" and "|", one more is put there. In a role, line ends and backslashes are escaped as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whose text counts in the loss.
LEARNED = "assistant"
_TURN = re.compile(r"<\|im_start\|>((?:(?!<\|)[^\n])*)\n((?:[^<]|<(?!\|))*+)<\|im_end\|>\n")


class Turn(NamedTuple):
    role: str
    text: str


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse(rendered: str) -> list[tuple[Turn, int, int]] | None:
    """The turns of a rendered text, and where the text of each stands in it; None if the grammar doesn't allow it."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found:
            return None
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], found[1])
        turns.append((Turn(role, unescape(found[2])), *found.span(2)))
        at = found.end()
    return turns


def _reads_as(rendered: str, turn: Turn) -> bool:
    back = parse(rendered)
    return back is not None and [t for t, _, _ in back] == [turn]


def render(turn: Turn) -> str:
    """One turn, with escapes only where it would not read back as itself without."""
    rendered = f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>\n"
    if not _reads_as(rendered, turn):
        role = re.sub(r"\\|(?<=<)\|", r"\\\g<0>", turn.role).replace("\n", "\\n")
        text = re.sub(r"<(\\*\|)", r"<\\\1", turn.text)
        rendered = f"<|im_start|>{role}\n{text}<|im_end|>\n"
        if not _reads_as(rendered, turn):
            raise ValueError("a turn does not read back as itself")
    return rendered


def format_turns(turns: DataFrame) -> DataFrame:
    """Adds `formatted` to each turn; a conversation is what its turns give in order, with nothing between.

    turns: role, text and any other columns (an older `formatted` is replaced). A null role or text is empty.
    """
    kept = [c for c in turns.columns if c != "formatted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            pairs = zip(rows.column("role").to_pylist(), rows.column("text").to_pylist(), strict=True)
            formatted = pa.array([render(Turn(role or "", text or "")) for role, text in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), formatted], names=[*kept, "formatted"])

    return turns.select(kept).mapInArrow(run, turns.select(kept).schema.add("formatted", "string"))


class _Summary:
    """Running digests of one conversation, so that no conversation is ever held as a whole."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for turn, start, end in parse(formatted):
            self.turns += 1
            self.all.update(f"{turn.role}\n{turn.text}\n".encode())
            if turn.role == LEARNED:
                text = unescape(formatted[start:end])
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns of each conversation say, read from the formatted text alone.

    formatted: conv_id, turn, formatted. Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of
    each turn), loss_chars and loss_sha256 (texts of the assistant, without escapes) and formatted_chars. Equal turn
    numbers are ordered by their formatted text, and repeated rows count each time; turns without a conv_id are one
    conversation. Rows arrive sorted and are read one by one, so a conversation of any length needs little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for rows in batches:
            for conversation, text in zip(rows.column("conv_id").to_pylist(), rows.column("formatted").to_pylist(), strict=True):
                if now is None or now.conversation != conversation:
                    done += [now.row()] if now else []
                    now = _Summary(conversation)
                now.add(text)
            yield batch(done)
            done = []
        yield batch([now.row()] if now else [])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    ordered = formatted.select(F.col("conv_id").cast("long"), "turn", "formatted").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
