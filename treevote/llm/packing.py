"""Packing of tokenised documents into training sequences of equal length and like attention cost."""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from treevote.llm.text_batches import slices

#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file. END_OF_TEXT in a text is one token, whose id follows the ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def balance(sizes: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with the given numbers of tokens.

    A piece of n tokens costs linear * n + quadratic * n * n. Full sequences are cut from long documents first.
    What is left of each, longest first, goes to the sequence with the lowest cost that has room; what does not
    fit is cut off and placed in the same way. Only as many sequences are opened as the tokens need, so all
    padding together is less than one sequence.
    """
    pieces, rest, count = [], [], 0
    for document, size in enumerate(sizes):
        whole = size // capacity
        pieces += [(document, k * capacity, capacity, count + k, 0) for k in range(whole)]
        count += whole
        if size % capacity:
            rest.append((size % capacity, document))
    rest.sort(key=lambda x: (-x[0], x[1]))
    open_sequences = [(0.0, count + k, 0) for k in range(-(-sum(size for size, _ in rest) // capacity))]
    for size, document in rest:
        start = sizes[document] - size
        while size:
            cost, sequence, used = heapq.heappop(open_sequences)
            length = min(size, capacity - used)
            pieces.append((document, start, length, sequence, used))
            start, size, used = start + length, size - length, used + length
            if used < capacity:
                heapq.heappush(open_sequences, (cost + linear * length + quadratic * length * length, sequence, used))
    return pieces


def pack(docs: DataFrame, ranks: str, keep: list[str] | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document, with the document's other columns (`keep`; None: all but text).

    ranks: path of a tokenizer's rank file, which every executor can open. Each document ends with end_id; a null
    or empty text is that id alone. start: the document's ids before the piece. ids: little-endian unsigned 32-bit
    ids. doc_tokens: ids of the whole document. sequence_id and offset: where the piece stands; sequences have no
    gaps. Each task packs its own rows, a few megabytes of text at a time, so nothing is shuffled, and a task that
    runs again after an executor is lost gives the same pieces.
    """
    added = [c.split()[0] for c in PIECES.split(", ")]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (*added, "text")]
    schema = docs.select(*kept).schema
    for column in PIECES.split(", "):
        schema = schema.add(*column.split())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_to_numpy
        next_id = TaskContext.get().partitionId() << 40
        for rows, _, _ in slices(batches):
            ids = [np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4") for text in rows.column("text").to_pylist()]
            pieces = balance([len(x) for x in ids], capacity)
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            cut = [ids[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            of = pa.array(document)
            columns = [pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(np.array([len(x) for x in ids], np.int64)[document]), pa.array(sequence + next_id), pa.array(offset)]
            yield pa.RecordBatch.from_arrays([rows.column(c).take(of) for c in kept] + columns, names=schema.names)
            next_id += int(sequence.max()) + 1

    return docs.select(*kept, "text").mapInArrow(run, schema)
