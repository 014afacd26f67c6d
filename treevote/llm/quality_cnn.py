"""Document quality by a small convolutional network over bytes.

Every filter looks at each run of WIDTH consecutive bytes of the whole text, so neighbouring chunks overlap.
The strongest answer of each filter over the text is kept, and a logistic layer turns these answers into one
probability. The network is trained here, on the driver, from a bounded sample of labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.llm.text_batches import map_texts

WIDTH = 8
FILTERS = 16
#: Positions whose filter answers are held at a time.
_BLOCK = 1 << 14


class ByteNetwork(NamedTuple):
    """tables[k, b]: what byte b at place k adds to each filter; then one weight per filter and a bias."""

    tables: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text of the buffer."""
        peaks = np.zeros((len(bounds) - 1, len(self.offset)), np.float32)
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            peaks[i] = _peaks(self, data[start:end])[0]
        return 1 / (1 + np.exp(-(np.maximum(peaks, 0) @ self.weights + self.bias).astype(float)))


def _peaks(net: ByteNetwork, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest answer of each filter over all chunks of a text, and where it starts; short texts are padded."""
    if len(text) < WIDTH:
        text = np.concatenate([text, np.zeros(WIDTH - len(text), np.uint8)])
    best, place = None, None
    for at in range(0, len(text) - WIDTH + 1, _BLOCK):
        size = min(_BLOCK, len(text) - WIDTH + 1 - at)
        answers = net.tables[0].take(text[at : at + size], axis=0)
        for k in range(1, WIDTH):
            answers += net.tables[k].take(text[at + k : at + k + size], axis=0)
        where = answers.argmax(axis=0)
        peak = answers[where, np.arange(answers.shape[1])]
        if best is None:
            best, place = peak, where
        else:
            place = np.where(peak > best, where + at, place)
            best = np.maximum(best, peak)
    return best + net.offset, place


def fit(texts: list[bytes], labels: np.ndarray, examples: int = 32_000, batch: int = 16, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Trains with Adam on `examples` draws; without both labels among the texts, every score is the share of label 1 (or 0.5)."""
    draw = np.random.default_rng(seed)
    net = ByteNetwork(
        draw.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS).astype(np.float32), 0.0
    )
    share = float(np.mean(labels)) if len(labels) else 0.5
    share = min(max(share, 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    if len(set(np.asarray(labels).tolist())) < 2:
        return net._replace(weights=np.zeros(FILTERS, np.float32), bias=bias)
    arrays = [np.frombuffer(t, np.uint8) if len(t) >= WIDTH else np.frombuffer(t.ljust(WIDTH, b"\0"), np.uint8) for t in texts]
    state = [net.tables, net.offset, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    groups = [np.flatnonzero(np.asarray(labels) == k) for k in (0, 1)]
    for step in range(1, examples // batch + 1):
        # Either label has half of each batch; the log odds of the sample are added to the bias at the end.
        chosen = np.concatenate([draw.choice(g, batch // 2) for g in groups])
        slopes = [np.zeros_like(x) for x in state]
        now = ByteNetwork(state[0], state[1], state[2], float(state[3][0]))
        for i in chosen:
            peak, place = _peaks(now, arrays[i])
            active = np.maximum(peak, 0)
            error = 1 / (1 + np.exp(-(active @ now.weights + now.bias))) - labels[i]
            slopes[2] += error * active
            slopes[3] += error
            back = error * now.weights * (peak > 0)
            slopes[1] += back
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (arrays[i][place + k], np.arange(FILTERS)), back)
        for value, slope, m, v in zip(state, slopes, first, second, strict=True):
            slope /= batch
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            value -= rate * (1 - step * batch / examples * 0.9) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(state[0], state[1], state[2], float(state[3][0]) + bias)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_bytes: int = 32_768) -> ByteNetwork:
    """Fits the network on at most max_docs labelled documents of at most max_bytes each.

    docs: doc_id, text. labels: doc_id, quality (0 or 1; other values and nulls are left out). The sample is
    the labelled rows with the smallest hash of doc_id, so it does not depend on partitioning. Where a doc_id
    has several texts or labels, all of them count.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(max_docs)
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.where(F.length("text") <= max_bytes).orderBy(F.xxhash64("doc_id", "text"), "quality").limit(max_docs).collect()
    return fit([bytes(r.text) for r in rows], np.array([r.quality for r in rows], np.float32))


def score_quality(docs: DataFrame, net: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Adds `score`, from 0 to 1, to every document. An empty or null text is scored as a chunk of zero bytes."""
    return map_texts(docs, lambda data, bounds: [pa.array(net.score(data, bounds))], "score double", keep)
