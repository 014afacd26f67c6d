import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from treevote.ml import VotingTreesClassifier, VotingTreesModel


@pytest.fixture(scope="module")
def rows(spark):
    """Two features, of which the first decides the label but for some noise."""
    table = spark.range(400).select(F.col("id").alias("row_id"), F.array((F.col("id") * 37 % 101).cast("double"), (F.col("id") % 7).cast("double")).alias("features"))
    return table.withColumn("label", ((F.col("features")[0] > 50) != (F.col("row_id") % 23 == 0)).cast("int")).persist()


def test_saved_workflow_gives_the_same_scores(spark, rows, tmp_path):
    trees = VotingTreesClassifier(numModels=4, maxDepth=3, sampling="bagged", fraction=0.8, aggregation="mean")
    fitted = Pipeline(stages=[trees]).fit(rows)
    before = fitted.transform(rows.withColumn("score", F.lit("old")))
    assert before.columns == ["row_id", "features", "label", "score", "prediction"]
    fitted.write().save(str(tmp_path / "workflow"))
    again = PipelineModel.load(str(tmp_path / "workflow"))
    scores = lambda found: {r.row_id: (r.score, r.prediction) for r in found.collect()}
    assert scores(again.transform(rows)) == scores(before)
    assert before.where("prediction = label").count() > 360
    fitted.stages[0].write().save(str(tmp_path / "model"))
    model = VotingTreesModel.load(str(tmp_path / "model"))
    assert model.getOrDefault("aggregation") == "mean" and model.trees.count() == 4
    assert scores(model.transform(rows.withColumn("features", array_to_vector("features")))) == scores(before)


def test_bad_rows_and_settings_are_errors(rows):
    trees = VotingTreesClassifier(numModels=2, maxDepth=1)
    model = trees.fit(rows)
    for bad in (float("nan"), None):
        with pytest.raises(Exception, match="null or NaN"):
            model.transform(rows.withColumn("features", F.array(F.lit(1.0), F.lit(bad).cast("double")))).collect()
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        trees.fit(rows.withColumn("label", F.lit(2)))
    with pytest.raises(ValueError, match="aggregation"):
        trees.copy({trees.aggregation: "median"}).fit(rows)
