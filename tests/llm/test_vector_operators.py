import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from treevote.llm import byte_shards, exact_whitening, hard_negatives

NAN = float("nan")
VECTORS = "vec_id long, embedding array<float>, label int"


def _covariance_axes(x):
    """Variances, largest first, and unit components of the distinct rows of x."""
    x = np.unique(x, axis=0).astype(float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], axes[:, ::-1]


def test_whitened_vectors_match_a_plain_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 1)]
    odd = [(901, None, 0), (902, [1.0] * 5 + [NAN], 0), (903, [None] * 6, 0), (904, [float("inf")] * 6, 0), (905, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("whitened", F.lit("clash")).repartition(5)
    fitted = exact_whitening.fit(table, count=4)
    x, values, axes = _covariance_axes(np.floor(256 * vectors.astype(float)))
    assert fitted.n == len(x) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[:4] / values.sum(), rtol=1e-12)
    found = {r.vec_id: r for r in exact_whitening.whiten(table, fitted).collect()}
    assert set(found) == {r[0] for r in rows} and found[900].whitened == found[0].whitened
    expected = (np.floor(256 * vectors.astype(float)) - x.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([found[k].whitened for k in range(300)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    exact = sum((fitted.n * int(v) - s) ** 2 for v, s in zip(np.floor(256 * vectors[7].astype(float)), fitted.sums))
    assert int(found[7].deviation) == exact


def test_equal_variances_give_orthogonal_components(spark):
    corners = [[float(a), float(b), float(c)] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(corners * 3)], VECTORS)
    fitted = exact_whitening.fit(table, count=4)
    assert fitted.n == 8 and np.allclose(fitted.explained, [1 / 3] * 3) and fitted.identity_error < 1e-12


def test_roots_and_remainders_are_exact():
    roots = [0, 1, 1, 5, 5, 10**20, 10**20 + 1]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [(r + 1) >> 64 for r in exact_whitening.largest_roots(polynomial, 5)] == [10**20 + 1, 10**20, 5, 5, 1]
    assert len(exact_whitening.largest_roots(polynomial, 9)) == 6
    draw = np.random.default_rng(5)
    half = draw.integers(-9, 9, (5, 4))
    matrix, prime = half @ half.T, 2**31 - 1
    assert exact_whitening.polynomial_mod(matrix % prime, prime).tolist() == [round(c) % prime for c in np.poly(matrix.astype(float))[::-1]]


def test_tables_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(k, [2.0, 3.0], 0) for k in range(4)], VECTORS)
    for rows, n, left in ((table, 1, 4), (table.limit(0), 0, 0), (table.withColumn("embedding", F.lit(None).cast("array<float>")), 0, 0)):
        fitted = exact_whitening.fit(rows)
        found = exact_whitening.whiten(rows, fitted)
        assert (fitted.n, fitted.explained, found.count()) == (n, [], left)


def _negatives_by_brute_force(rows, positives, negatives, low, high):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    out = []
    for anchor, a, label in (r for r in rows if r[0] % 10 == 0):
        scores = sorted((-int(a @ v), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scores if other != label and low * -p <= 100 * -s <= high * -p]
            out += [(anchor, positive, k, i, -p, s) for k, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions", [2, 8])
def test_negatives_match_all_pairs(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "_SMALL_CELL", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "_FIRST_DEPTH", 4)
    draw = random.Random(dimensions)
    rows = [(k, [round(draw.gauss(0, 1), 1) for _ in range(dimensions)], draw.randrange(3)) for k in range(900)]
    rows += [(k, rows[5][1], k % 2) for k in range(900, 1200)]
    odd = [(2000, None, 1), (2010, [NAN] * dimensions, 1), (2020, [1.0] * dimensions, None), (None, [1.0] * dimensions, 1), (2030, [9.0], 1), rows[10]]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("rank", F.lit(0))
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = _negatives_by_brute_force(rows, 3, 4, 30, 90)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_lists_are_left_before_their_end():
    draw = np.random.default_rng(1)
    values = draw.integers(-300, 300, (20_000, 2))
    lists = hard_negatives.SortedLists(np.arange(len(values)), values)
    read = []

    class Allowed(np.ndarray):
        def __getitem__(self, rows):
            read.append(np.size(rows))
            return np.asarray(super().__getitem__(rows))

    rows, scores = lists.best(np.array([5, -2]), np.ones(len(values), bool).view(Allowed), np.array([[-np.inf, np.inf]]), 3)[0]
    everything = values @ np.array([5, -2])
    assert scores.tolist() == sorted(everything.tolist(), reverse=True)[:3] and sum(read) < 5000


def test_no_anchors_no_negatives(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 1)], VECTORS)
    for rows, anchors in ((table, F.lit(False)), (table.limit(0), F.lit(True)), (table, F.lit(True))):
        assert hard_negatives.mine_negatives(rows, anchors).count() == 0


def test_shards_have_equal_bytes_and_keep_copies_together(spark):
    draw = random.Random(2)
    texts = ["é" * draw.randrange(200) for _ in range(1500)] + ["one text of many copies"] * 900 + [None, "", "x" * 5000]
    docs = spark.createDataFrame([(k, t, "old", 7) for k, t in enumerate(texts)], "doc_id long, text string, shard string, block int")
    found = byte_shards.assign_shards(docs.repartition(6), 7)
    assert found.columns == ["doc_id", "text", "block", "size", "shard", "slot"]
    rows = found.collect()
    assert sorted((r.doc_id, r.text, r.size) for r in rows) == [(k, t, len((t or "").encode()) + 16) for k, t in enumerate(texts)]
    mean = sum(r.size for r in rows) / 7
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= 5016
    places = {}
    for r in rows:
        places.setdefault(zlib.crc32((r.text or "").encode()), set()).add(r.shard)
    assert sum(len(p) - 1 for p in places.values()) <= 6
    again = {(r.doc_id, r.shard, r.slot) for r in byte_shards.assign_shards(docs.coalesce(1), 7).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_few_rows_fill_few_shards(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2, "b")], "doc_id long, text string")
    assert byte_shards.assign_shards(docs.limit(0), 4).count() == 0
    rows = byte_shards.assign_shards(docs, 40).collect()
    assert len(rows) == 3 and all(r.slot == 0 and 0 <= r.shard < 40 for r in rows)
