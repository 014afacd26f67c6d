"""MLlib's own tree and forest as quality yardsticks.

They are fitted on the same train rows as the ensembles, as dense vectors with
a 0.0/1.0 label, and their positive-class probability goes through the same
evaluator, so the numbers are directly comparable. Only the fit is timed.
"""

from __future__ import annotations

import time

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treevote.operators import metrics
from treevote.schema import DEFAULT_SEED

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("train_seconds", T.DoubleType()),
        T.StructField("test_count", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def to_vectors(df: DataFrame) -> DataFrame:
    """features array -> dense vector, label -> double; keeps only those two."""
    return df.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))


def positive_probability(predictions: DataFrame) -> DataFrame:
    """score = P(class 1) from MLlib's probability vector."""
    return predictions.withColumn("score", vector_to_array("probability").getItem(1))


def decision_tree(max_depth: int = 6, seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed)


def random_forest(num_trees: int = 40, max_depth: int = 6, seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def fit_and_evaluate(name: str, estimator, train: DataFrame, test: DataFrame) -> tuple:
    """(model, train_seconds, test_count, accuracy, auc) for one MLlib estimator."""
    train_v = to_vectors(train).persist()
    try:
        train_v.count()
        start = time.perf_counter()
        model = estimator.fit(train_v)
        seconds = time.perf_counter() - start
    finally:
        train_v.unpersist()
    scored = positive_probability(model.transform(to_vectors(test)))
    m = metrics.evaluate(scored).first()
    return (name, float(seconds), int(m["test_count"]), m["accuracy"], m["auc"])


def report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def baseline_report(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Both baselines, one row each."""
    spark = train.sparkSession
    rows = [
        fit_and_evaluate("DecisionTree", decision_tree(seed=seed), train, test),
        fit_and_evaluate("RandomForest", random_forest(seed=seed), train, test),
    ]
    return report(spark, rows)
