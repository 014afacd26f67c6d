from pyspark.sql import functions as F

from treevote.functions.trees import tree_depth, tree_probability
from treevote.operators import model_checks
from treevote.schema import NODES_TYPE

LEAF = lambda n, p: (None, None, -1, -1, n, p)
STUMP = [(0, 0.5, 1, 2, 10, 4), LEAF(6, 1), LEAF(4, 3)]
DEEP = [(0, 0.5, 1, 2, 10, 4), LEAF(6, 1), (1, 2.0, 3, 4, 4, 3), LEAF(1, 0), LEAF(3, 3)]


def frame(spark, trees):
    return spark.createDataFrame(
        [(i, 7, i, t[0][4] if t else 0, t) for i, t in enumerate(trees)],
        "tree_id bigint, config_id bigint, model_id int, training_rows bigint, nodes " + NODES_TYPE.simpleString(),
    )


def test_routing_and_depth(spark):
    df = frame(spark, [STUMP, DEEP])
    rows = df.select(
        "tree_id",
        tree_depth(F.col("nodes")).alias("d"),
        tree_probability(F.col("nodes"), F.array(F.lit(0.7), F.lit(3.0)), F.lit(2)).alias("p"),
    ).orderBy("tree_id").collect()
    assert [r["d"] for r in rows] == [1, 2]
    assert rows[0]["p"] == (3 + 1) / (4 + 2)
    assert rows[1]["p"] == (3 + 1) / (3 + 2)


def test_malformed_trees_are_bad(spark):
    bad_sum = [(0, 0.5, 1, 2, 10, 4), LEAF(6, 1), LEAF(3, 3)]
    bad_child = [(0, 0.5, 1, 5, 10, 4), LEAF(6, 1), LEAF(4, 3)]
    two_parents = [(0, 0.5, 1, 1, 10, 4), LEAF(5, 2), LEAF(5, 2)]
    df = frame(spark, [STUMP, DEEP, bad_sum, bad_child, two_parents])
    got = df.select("tree_id", model_checks.tree_is_good(F.col("nodes"), F.col("training_rows")).alias("ok")).orderBy("tree_id").collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False]


def test_shape_and_importance(spark):
    df = frame(spark, [STUMP, DEEP])
    shape = {r["tree_id"]: r for r in model_checks.tree_shape(df).collect()}
    assert (shape[1]["nodes"], shape[1]["leaves"], shape[1]["depth"], shape[1]["features_used"]) == (5, 3, 2, 2)
    imp = {r["feature"]: r for r in model_checks.feature_importance(df).collect()}
    assert imp[0]["splits"] == 2 and imp[1]["splits"] == 1
    assert abs(sum(r["share"] for r in imp.values()) - 1.0) < 1e-12
