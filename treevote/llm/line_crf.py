"""Quality rules by labelling lines: a linear-chain conditional random field marks content and boilerplate.

Each line has a few numeric features. The field adds a score for neighbouring lines of like or unlike kind,
and Viterbi decoding finds the best sequence of labels for the whole document. The share of words in content
lines decides whether a document stays. Plain word and line counts come from the same pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.llm.text_batches import NOT_SPACE, Words, byte_class, gram_hashes, gram_starts, map_texts, mix, words

NOT_NEWLINE = ~byte_class(b"\n")
SYMBOLS = byte_class(b"#*$%&|<>")
UPPER = byte_class(range(0x41, 0x5B))
DIGITS = byte_class(range(0x30, 0x3A))
CLOSING = byte_class(b".!?:;\"')")
EXCLAIM = byte_class(b"!")
CONTINUATION = byte_class(range(0x80, 0xC0))
#: Words of a window whose repetition counts.
WINDOW = 8

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class LineField(NamedTuple):
    """weights: of the features, for content against boilerplate; moves[a, b]: for a line of kind b after one of kind a."""

    weights: np.ndarray
    moves: np.ndarray


def _counts(members: np.ndarray, data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(members[data], out=total[1:])
    return total


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[:-1]] = same
    return twice | again, again


class _Lines(NamedTuple):
    features: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _lines(data: np.ndarray, bounds: np.ndarray, found: Words) -> tuple[_Lines, np.ndarray]:
    """The lines that have a word, and for each text how many of them equal an earlier line of it."""
    lines = words(data, bounds, NOT_NEWLINE)
    from_word, to_word = np.searchsorted(found.start, lines.start), np.searchsorted(found.start, lines.end)
    some = to_word > from_word
    text = lines.text()[some]
    start, end, from_word, to_word = lines.start[some], lines.end[some], from_word[some], to_word[some]
    _, again = _repeated(mix(lines.hash[some] ^ mix(text.astype(np.uint64) + np.uint64(1))))
    length, n_words = end - start, to_word - from_word
    doubled = np.zeros(len(found.hash) + 1, np.int64)
    np.cumsum(np.concatenate([[False], found.hash[1:] == found.hash[:-1]])[: len(found.hash)], out=doubled[1:])

    def share(members: np.ndarray) -> np.ndarray:
        total = _counts(members, data)
        return (total[end] - total[start]) / length

    last = data[found.end[to_word - 1] - 1]
    features = np.stack(
        [
            np.ones(len(start)),
            np.minimum(10 * share(SYMBOLS), 3),
            np.minimum(10 * share(EXCLAIM), 3),
            np.maximum(share(UPPER) - 0.1, 0) * 3,
            share(DIGITS),
            CLOSING[last].astype(float),
            np.maximum((doubled[to_word] - doubled[np.minimum(from_word + 1, to_word)]) / n_words - 0.05, 0) * 4,
            again.astype(float),
            1 / n_words,
        ],
        axis=1,
    )
    n_texts = len(bounds) - 1
    first = np.searchsorted(text, np.arange(n_texts + 1))
    return _Lines(features, n_words, first), np.bincount(text[again], minlength=n_texts)


def _repeat_words(found: Words) -> np.ndarray:
    """Words of each text inside a window that occurs at least twice in it."""
    inside = np.flatnonzero(gram_starts(found, WINDOW))
    text = found.text()
    twice, _ = _repeated(mix(gram_hashes(found.hash, WINDOW)[inside] ^ mix(text[inside].astype(np.uint64) + np.uint64(1))))
    edges = np.zeros(len(found.hash) + 1, np.int64)
    edges[inside[twice]] += 1
    edges[inside[twice] + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[found.first[1:]] - covered[found.first[:-1]]


def viterbi(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True for content lines in the best sequence of each text; all texts take each step together.

    scores: of content against boilerplate by line. first: index of each text's first line. Ties go to content.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    came = np.zeros((len(scores), 2), bool)
    best = np.zeros((len(sizes), 2))
    for step, n in enumerate(active.tolist()):
        line = begin[:n] + step
        if step:
            paths = best[:n, :, None] + moves
            came[line] = paths[:, 1] >= paths[:, 0]
            best[:n] = paths.max(axis=1)
        best[:n, 1] += scores[line]
    label = np.zeros(len(scores), bool)
    now = best[:, 1] >= best[:, 0]
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        line = begin[:n] + step
        label[line] = now[:n]
        now[:n] = came[line, now[:n].astype(int)]
    return label


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineField:
    """Maximises the likelihood of the labels (True: content) of each sequence by forward-backward sums and Adam."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right").tolist()
    value = np.concatenate([np.zeros(features.shape[1]), [0.5, -0.5, -0.5, 0.5]])
    m, v = np.zeros_like(value), np.zeros_like(value)
    kind = labels.astype(int)
    seen = np.zeros((2, 2))
    same_text = np.ones(len(kind), bool)
    same_text[first[:-1][first[:-1] < len(kind)]] = False
    np.add.at(seen, (kind[:-1][same_text[1:]], kind[1:][same_text[1:]]), 1)
    total = max(1, len(kind))
    for step in range(1, rounds + 1):
        moves = np.exp(value[-4:].reshape(2, 2))
        odds = np.exp(np.clip(features @ value[:-4], -30, 30))
        emit = np.stack([1 / (1 + odds), odds / (1 + odds)], axis=1)
        ahead = np.zeros((len(kind), 2))
        for t, n in enumerate(active):
            line = begin[:n] + t
            now = (ahead[line - 1] @ moves if t else 1.0) * emit[line]
            ahead[line] = now / now.sum(axis=1, keepdims=True)
        back = np.ones((len(kind), 2))
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            line = begin[: active[t]] + t
            after = emit[line] * back[line]
            both = ahead[line - 1][:, :, None] * moves * after[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            before = after @ moves.T
            back[line - 1] = before / before.sum(axis=1, keepdims=True)
        share = ahead * back
        share = share[:, 1] / share.sum(axis=1)
        slope = np.concatenate([features.T @ (kind - share), (seen - pairs).ravel()]) / total - 0.001 * value
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        value = value + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(value[:-4], value[-4:].reshape(2, 2))


def join_pieces(first: np.ndarray, piece_lines: int = 4, pieces: int = 4, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Cuts texts into pieces of some lines and joins pieces of different texts: the order of the lines, and first as in fit.

    first: index of each text's first line. A piece has piece_lines lines on average and a new text that many pieces.
    """
    draw, n = np.random.default_rng(seed), int(first[-1])
    cut = draw.random(n) < 1 / piece_lines
    cut[first[:-1][first[:-1] < n]] = True
    piece = np.cumsum(cut) - 1
    order = np.argsort(draw.permutation(int(cut.sum()))[piece], kind="stable")
    starts = np.flatnonzero(cut[order])
    return order, np.concatenate([starts[:1], starts[1:][draw.random(max(0, len(starts) - 1)) < 1 / pieces], [n]])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_bytes: int = 16_384) -> LineField:
    """Fits the field on at most max_docs labelled documents of at most max_bytes each.

    docs: doc_id, text. labels: doc_id, quality (0 or 1, others are left out). Lines of good documents count as
    content and those of poor ones as boilerplate. The field learns from texts joined of pieces of both, as pages
    are of articles and menus, so it sees where one kind follows the other. Both kinds get half of the sample, so
    that the many good documents don't hide the poor ones. Without both kinds, every line is content.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    halves = [usable.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for k in (0, 1)]
    text = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")).where(F.length("text") <= max_bytes)
    rows = text.join(F.broadcast(halves[0].unionAll(halves[1])), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "quality").limit(max_docs).collect()
    bounds = np.concatenate([[0], np.cumsum([len(r.text) for r in rows])]).astype(np.int64)
    data = np.frombuffer(b"".join(bytes(r.text) for r in rows), np.uint8)
    lines, _ = _lines(data, bounds, words(data, bounds))
    kinds = np.repeat(np.array([r.quality == 1 for r in rows], bool), np.diff(lines.first))
    if len(set(kinds.tolist())) < 2:
        return LineField(np.eye(1, lines.features.shape[1])[0], np.zeros((2, 2)))
    order, first = join_pieces(lines.first)
    return fit(lines.features[order], first, kinds[order])


def mark_lines(docs: DataFrame, field: LineField, keep: list[str] | None = None) -> DataFrame:
    """Adds word and line counts, and content_share: the share of words in lines marked as content.

    Words are runs without white space. word_chars: code points in words. n_symbols: characters of #*$%&|<>.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words inside a window of 8 words
    that the text has at least twice. A text without words has counts of 0 and a share of 0.
    """

    def compute(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        found = words(data, bounds)
        lines, again = _lines(data, bounds, found)
        content = np.concatenate([[0], np.cumsum(lines.words * viterbi(lines.features @ field.weights, field.moves, lines.first))])
        n_words = np.diff(found.first)
        marked = content[lines.first[1:]] - content[lines.first[:-1]]
        per_text = [_counts(members, data)[bounds] for members in (NOT_SPACE & ~CONTINUATION, SYMBOLS)]
        counts = [n_words, *(np.diff(x) for x in per_text), again, _repeat_words(found)]
        return [pa.array(x.astype(np.int64)) for x in counts] + [pa.array(marked / np.maximum(n_words, 1))]

    return map_texts(docs, compute, f"{COUNTS}, content_share double", keep)


def keep_content(docs: DataFrame, field: LineField, keep: list[str] | None = None, min_words: int = 20, max_repeat_percent: int = 30, min_share: float = 0.5) -> DataFrame:
    """Adds base_failed (too few words, or too many in repeated windows) and kept (not failed, and enough content)."""
    marked = mark_lines(docs, field, keep)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return marked.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= min_share))
