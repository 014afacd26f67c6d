import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from treevote.operators import members

TREES = "model_id int, nodes array<struct<feature:int,threshold:double,left:int,right:int,n:long,n_pos:long>>"


@pytest.fixture(scope="module")
def stump(spark):
    """A tree that gives 1/12 up to 0.5 in the first feature and 9/12 beyond."""
    nodes = [(0, 0.5, 1, 2, 20, 8), (-1, 0.0, -1, -1, 10, 0), (-1, 0.0, -1, -1, 10, 8)]
    return spark.createDataFrame([(1, nodes)], TREES)


def test_trees_linear_and_foreign_models_score_together(spark, stump):
    @F.pandas_udf("double")
    def foreign(features: pd.Series) -> pd.Series:
        return features.map(lambda x: min(1.0, abs(x[1])))

    rows = spark.createDataFrame([(0, [0.2, -0.25]), (1, [0.9, 3.0])], "row_id long, features array<double>")
    linear = members.LinearMember(0.5, (1.0, -2.0))
    found = members.member_probabilities(rows, stump, {0: linear, 2: foreign}).collect()
    for row in found:
        x, y = row.features
        assert row.probs == pytest.approx([1 / (1 + math.exp(-0.5 - x + 2 * y)), 1 / 12 if x <= 0.5 else 9 / 12, min(1, abs(y))])
    with pytest.raises(ValueError, match="number of their own"):
        members.member_probabilities(rows, stump, {1: linear})


def test_linear_member_learns_a_plane(spark):
    rows = spark.range(500).select(F.array((F.col("id") * 37 % 101 / 100), (F.col("id") % 7).cast("double")).alias("features"))
    rows = rows.withColumn("label", (10 * F.col("features")[0] > F.col("features")[1]).cast("int"))
    member = members.fit_linear(rows)
    assert rows.where((member(F.col("features")) >= 0.5).cast("int") == F.col("label")).count() > 475
