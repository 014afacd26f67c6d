"""Benchmark passages in training documents, found by winnowing.

Of each run of GRAMS consecutive k-grams, the one with the smallest hash is kept as a fingerprint, in test
items and in documents alike. Any WINDOW words that both share therefore share a fingerprint at the same place.
Each shared fingerprint is extended to the windows around it, which are then compared as wholes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.llm.text_batches import ALPHANUMERIC, Lookup, Words, gram_hashes, gram_hashes_at, gram_starts, map_texts, words

#: Words of a shared passage, words of a k-gram, and k-grams of which one is kept.
WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the k-grams that are the smallest of some GRAMS consecutive ones (all, at a tie)."""
    grams = gram_hashes(hashes, GRAM)
    count = max(0, len(grams) - GRAMS + 1)
    least = grams[:count].copy()
    for k in range(1, GRAMS):
        np.minimum(least, grams[k : k + count], out=least)
    kept = np.zeros(len(grams), bool)
    for k in range(GRAMS):
        kept[k : k + count] |= grams[k : k + count] == least
    at = np.flatnonzero(kept)
    return at, grams[at]


class ItemIndex:
    """Windows and fingerprints of a block of test items; an item with fewer words than a window is one window."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        raw = [(t or "").encode() for t in texts]
        data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in raw])]).astype(np.int64)
        found = words(data, bounds, ALPHANUMERIC, lower=True)
        sizes, text = np.diff(found.first), found.text()
        self.ids = np.array([i or "" for i in ids], object)
        self.windows: dict[int, tuple[Lookup, np.ndarray, np.ndarray]] = {}
        for length in sorted({min(n, WINDOW) for n in sizes.tolist() if n}):
            starts = np.flatnonzero(gram_starts(found, length))
            if length < WINDOW:
                starts = starts[sizes[text[starts]] == length]
            hashes = gram_hashes_at(found.hash, starts, length)
            pairs = np.unique(np.stack([hashes, text[starts].astype(np.uint64)], axis=1), axis=0)
            lookup = Lookup(hashes)
            self.windows[length] = lookup, np.append(np.searchsorted(pairs[:, 0], lookup.keys), len(pairs)), pairs[:, 1].astype(np.int64)
        self.prints = Lookup(fingerprints(found.hash)[1])

    def occurrences(self, found: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: where windows start among the words, and which windows they are."""
        for length, (lookup, _, _) in self.windows.items():
            inside = gram_starts(found, length)
            if length < WINDOW:
                at, which = lookup.among(gram_hashes(found.hash, length))
                yield length, at[inside[at]], which[inside[at]]
                continue
            at, prints = fingerprints(found.hash)
            shared = at[self.prints.among(prints)[0]]
            starts = np.unique((shared[:, None] - np.arange(GRAMS)).ravel())
            starts = starts[(starts >= 0) & (starts < len(inside))]
            starts = starts[inside[starts]]
            some, which = lookup.among(gram_hashes_at(found.hash, starts, length))
            yield length, starts[some], which

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        """Per text: number of words, positions of words inside a window of an item, and ids of these items."""
        found = words(data, bounds, ALPHANUMERIC, lower=True)
        text, edges = found.text(), np.zeros(len(found.hash) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for length, starts, which in self.occurrences(found):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            _, first, items = self.windows[length]
            seen = np.unique(np.stack([text[starts], which], axis=1), axis=0)
            sizes = first[seen[:, 1] + 1] - first[seen[:, 1]]
            spread = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[seen[:, 1]], sizes)
            pairs.append(np.stack([np.repeat(seen[:, 0], sizes), items[spread]], axis=1))
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        listed = np.unique(np.concatenate(pairs), axis=0)
        n_texts = np.arange(len(bounds))
        return [
            pa.array(np.diff(found.first).astype(np.int64)),
            pa.ListArray.from_arrays(np.searchsorted(text[hit], n_texts).astype(np.int32), pa.array((hit - found.first[text[hit]]).astype(np.int32))),
            pa.ListArray.from_arrays(np.searchsorted(listed[:, 0], n_texts).astype(np.int32), pa.array(self.ids[listed[:, 1]], pa.string())),
        ]


def _blocks(items: DataFrame, block_chars: int) -> Iterator[ItemIndex]:
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_chars:
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
    yield ItemIndex(ids, texts)


def find_leaks(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, block_chars: int = 50_000_000) -> DataFrame:
    """Adds n_words, hit_words (sorted positions of words inside a shared passage) and item_ids (distinct, sorted).

    docs: text and any other columns. items: item_id, text. Words are runs of letters, digits and characters
    beyond ASCII, without regard to the case of A-Z. A passage is WINDOW consecutive words of an item, or all
    words of a shorter one. Items are looked up in blocks of about block_chars characters, each sent to every
    task, so that memory stays bounded however many there are; documents are never shuffled. A null or empty
    text has no words. An item without an id counts under the empty id.
    """
    kept = docs.columns if keep is None else keep
    hits, ids = [], []
    for number, index in enumerate(_blocks(items, block_chars)):
        hits.append(f"hit_words_{number}")
        ids.append(f"item_ids_{number}")
        docs = map_texts(docs, index.hits, f"n_words long, {hits[-1]} array<int>, {ids[-1]} array<string>", [*dict.fromkeys([*kept, "text", *hits[:-1], *ids[:-1]])])
    whole = [c for c in kept if c not in ("n_words", "hit_words", "item_ids")]
    joined = [F.array_sort(F.array_distinct(F.concat(*columns))).alias(name) for columns, name in ((hits, "hit_words"), (ids, "item_ids"))]
    return docs.select(*whole, "n_words", *joined)
