import os

import pytest
from pyspark.sql import functions as F

from treevote.operators import scoring

MODELS_SCHEMA = "ensemble int, model_id int, depth int, nodes array<struct<feature:int,threshold:double,left:int,right:int,n:bigint,n_pos:bigint>>"


def test_blocks_cover_all_members_in_order():
    assert scoring._member_blocks([[3, 3, 3], [1]], 6) == [(0, 1, True), (1, 3, True)]
    assert scoring._member_blocks([[9, 1], [1, 1]], 6) == [(0, 1, False), (1, 2, True)]
    assert scoring._member_blocks([[1, 1], [1, 1]], 100) == [(0, 2, True)]


@pytest.mark.parametrize("limit", [0, 40_000])
def test_large_model_tables_score_alike(spark, data_root, limit):
    folder = os.path.join(data_root, "sf0.001")
    models = spark.read.parquet(f"{folder}/tree_models.parquet")
    few = models.select("config_id").distinct().orderBy("config_id").limit(3)
    models = models.join(few, "config_id", "left_semi")
    rows = spark.range(40).select("id", F.transform(F.sequence(F.lit(1), F.lit(28)), lambda i: F.sin(i * (F.col("id") + 1))).alias("features"))
    found = [
        {(r.config_id, r.id): r.probs for r in scoring.member_probabilities(rows, models, broadcast_limit=most).collect()}
        for most in (scoring.BROADCAST_LIMIT_BYTES, limit)
    ]
    assert len(found[0]) == 120 and found[0] == found[1]


def test_grown_trees_score_like_stored_ones(spark):
    leaf = lambda n, pos: (None, None, -1, -1, n, pos)
    stump = [(1, 0.5, 1, 2, 10, 5), leaf(4, 1), leaf(6, 4)]
    deep = [(0, 0.0, 1, 2, 9, 4), leaf(3, 0), (1, 1.5, 3, 4, 6, 4), leaf(2, 2), leaf(4, 2)]
    trees = {0: [(1, stump), (2, deep), (0, [leaf(3, 3)])], 4: [(2, deep)]}
    models = spark.createDataFrame([(k, m, d, nodes) for k, members in trees.items() for m, (d, nodes) in enumerate(members)], MODELS_SCHEMA)
    values = [[0.0, 0.5], [0.1, 1.5], [0.1, 2.0], [-1.0, 9.0], [float("nan"), float("nan")], [None, 0.0]]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, features array<double>")
    found, expected = (
        {(r.ensemble, r.id): r.probs for r in scored.collect()}
        for scored in (scoring.grown_probabilities(rows, trees), scoring.member_probabilities(rows, models, key="ensemble"))
    )
    assert found == expected and len(found) == 12
