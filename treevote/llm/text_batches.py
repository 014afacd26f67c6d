"""Words and their hashes for whole Arrow batches of texts, as numpy arrays over the UTF-8 bytes.

A task never turns a text into Python strings: it looks at the bytes that Arrow holds. Words are runs
of bytes of a class, which is exact for classes that hold either all or none of the bytes above 0x7F.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text looked at together; one longer text is looked at alone.
SLICE_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def byte_class(members: bytes | range | list[int]) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Everything but space and the control characters 0x09 to 0x0D.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Digits, letters and every character beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES[_LOWER]


class Lookup:
    """Positions of 64-bit hashes in a sorted set; most absent ones are told by a table of flags alone."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._flags = np.zeros(1 << 20, bool)
        self._flags[self.keys & np.uint64(0xFFFFF)] = True

    def among(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the values that are in the set, and where in it each of them is."""
        some = np.flatnonzero(self._flags[values & np.uint64(0xFFFFF)])
        at = np.searchsorted(self.keys, values[some])
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == values[some[found]]
        return some[found], at[found]


class Words(NamedTuple):
    """Words of several texts: byte bounds, 64-bit hashes, and the index of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of rows of about slice_bytes; yields rows, bytes and each text's bounds in them.

    A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
            end = min(end, len(texts))
            yield batch.slice(row, end - row), data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            row = end


def _grow_powers(size: int) -> None:
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, 1 << (size - 1).bit_length())
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def runs(data: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes of a class; no run crosses from one text into the next."""
    inside = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    return starts, np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(data: np.ndarray, bounds: np.ndarray, members: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of every text; with lower, A-Z hash like a-z."""
    start, end = runs(data, bounds, members)
    _grow_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _powers[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, bounds))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words, runs across texts included."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def gram_hashes_at(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """gram_hashes for some starts only."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[starts + k]
    return mix(total)


def gram_starts(found: Words, length: int) -> np.ndarray:
    """True where a run of `length` words that starts at that word stays inside its text."""
    position = np.arange(max(0, len(found.hash) - length + 1))
    inside = np.zeros(len(position), bool)
    ends = np.repeat(found.first[1:], np.diff(found.first))[: len(position)]
    np.less_equal(position + length, ends, out=inside)
    return inside


def map_texts(docs: DataFrame, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]], added: str, keep: list[str] | None = None, column: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Adds columns that `compute` makes from the bytes of the texts and each text's bounds.

    docs: any columns. added: DDL of the new columns, in the order that compute returns them; they replace
    columns of the same name. keep: the columns to pass on (None: all). One row comes out for each row that
    goes in, without a shuffle.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, column, slice_bytes):
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + compute(data, bounds), names=schema.names)

    return docs.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)
