import itertools
import random

import pytest
from pyspark.sql import functions as F

from treevote.operators import metrics


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = 0.0
    for p, n in itertools.product(pos, neg):
        total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_ties_count_half_and_half_score_reads_as_signal(spark):
    rows = [(1.0, 1), (0.75, 1), (0.75, 0), (0.5, 1), (0.5, 0), (0.5, 0), (0.25, 1), (0.0, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    r = metrics.evaluate(df).first()
    assert r["test_count"] == 8
    assert r["accuracy"] == pytest.approx(0.5)
    assert r["auc"] == pytest.approx(0.65625)


def test_no_rows_and_one_class_give_null(spark):
    empty = spark.createDataFrame([], "score double, label int")
    r = metrics.evaluate(empty).first()
    assert r["test_count"] == 0 and r["accuracy"] is None and r["auc"] is None
    one = spark.createDataFrame([(0.2, 1), (0.9, 1)], "score double, label int")
    r = metrics.evaluate(one).first()
    assert r["test_count"] == 2 and r["accuracy"] == pytest.approx(0.5) and r["auc"] is None


def test_grouped_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        for _ in range(120):
            # Scores on a coarse grid so that many of them tie.
            rows.append((g, rng.randint(0, 20) / 20.0 + (0.3 if g == 1 else 0.0), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r["g"]: r for r in metrics.evaluate(df, by=["g"]).collect()}
    for g in range(4):
        pairs = [(s, y) for gg, s, y in rows if gg == g]
        assert got[g]["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)
        acc = sum(1 for s, y in pairs if (s >= 0.5) == (y == 1)) / len(pairs)
        assert got[g]["accuracy"] == pytest.approx(acc)


def test_groups_without_rows_appear_with_nulls(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (1, 0.1, 0)], "g int, score double, label int")
    groups = spark.createDataFrame([(1,), (2,)], "g int")
    got = {r["g"]: r for r in metrics.evaluate(df, by=["g"], groups=groups).collect()}
    assert got[1]["auc"] == 1.0
    assert got[2]["test_count"] == 0 and got[2]["auc"] is None and got[2]["accuracy"] is None


def test_roc_curve_points_are_monotone(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 10) / 10.0, rng.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "score double, label int")
    pts = sorted(metrics.roc_curve(df).collect(), key=lambda r: -r["threshold"])
    assert sum(r["rows"] for r in pts) == 200
    tprs = [r["tpr"] for r in pts]
    fprs = [r["fpr"] for r in pts]
    assert tprs == sorted(tprs) and fprs == sorted(fprs)
    assert tprs[-1] == pytest.approx(1.0) and fprs[-1] == pytest.approx(1.0)
    for r in pts:
        pos = sum(1 for s, y in rows if y == 1)
        assert r["tpr"] == pytest.approx(sum(1 for s, y in rows if y == 1 and s >= r["threshold"]) / pos)


def test_confusion_counts_sum_to_rows(spark):
    rows = [(0.5, 1), (0.5, 0), (0.2, 1), (0.9, 0), (0.7, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    r = metrics.confusion_counts(df).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 2, 0, 1)
    assert F is not None
