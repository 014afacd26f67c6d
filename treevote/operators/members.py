"""Ensembles of trees and any other models.

A member is a function from a column of feature arrays to the column of its P(label = 1). A linear model is one, and so is
a pandas UDF around a model of another library.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.operators import scoring

Member = Callable[[Column], Column]


class LinearMember(NamedTuple):
    """ln(p / (1 - p)) is the intercept plus the weighted sum of the features."""

    intercept: float
    weights: tuple[float, ...]

    def __call__(self, features: Column) -> Column:
        weights = F.array(*map(F.lit, self.weights))
        total = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(self.intercept), lambda a, b: a + b)
        return 1 / (1 + F.exp(-total))


def fit_linear(rows: DataFrame, penalty: float = 0.001) -> LinearMember:
    """A logistic regression on the features (array) and 0/1 label of rows; no rows are an error.

    penalty: of large weights, which keeps them finite where a plane divides the classes.
    """
    vectors = rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=penalty, family="binomial").fit(vectors)
    return LinearMember(float(model.intercept), tuple(model.coefficients.toArray().tolist()))


def member_probabilities(rows: DataFrame, trees: DataFrame, others: Mapping[int, Member], features: str = "features") -> DataFrame:
    """Adds probs: what each member gives a row, in the order of their numbers.

    trees: model_id, nodes and, if known, depth of at least one tree. others: further members by number, none of them a tree's.
    """
    numbers = sorted(r.model_id for r in trees.select("model_id").collect())
    if not numbers or set(numbers) & set(others) or len(set(numbers)) < len(numbers):
        raise ValueError("members need at least one tree and a number of their own each")
    scored = scoring.member_probabilities(rows, trees.withColumn("_ensemble", F.lit(0)), key="_ensemble", features=features)
    given = {n: F.col("probs")[place] for place, n in enumerate(numbers)} | {n: member(F.col(features)) for n, member in others.items()}
    return scored.withColumn("probs", F.array(*[given[n] for n in sorted(given)])).drop("_ensemble")
