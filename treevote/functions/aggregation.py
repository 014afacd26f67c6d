"""Ensemble aggregation over an array of member probabilities.

Both rules are unweighted and treat 0.5 as a vote for signal.

* majority vote: ``votes = count(p >= 0.5)``, ``score = votes / B``, predicts 1
  only when ``2 * votes > B`` (a tied vote predicts 0)
* mean probability: ``score = sum(p) / B`` with members added in array order,
  predicts 1 when ``score >= 0.5``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AGGREGATIONS = ("vote", "mean")


def votes(probs: Column) -> Column:
    return F.size(F.filter(probs, lambda p: p >= 0.5)).cast("int")


def vote_score(probs: Column) -> Column:
    return votes(probs) / F.size(probs)


def vote_prediction(probs: Column) -> Column:
    return F.when(2 * votes(probs) > F.size(probs), 1).otherwise(0)


def mean_score(probs: Column) -> Column:
    return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + p) / F.size(probs)


def mean_prediction(probs: Column) -> Column:
    return F.when(mean_score(probs) >= 0.5, 1).otherwise(0)


def score_by(aggregation: Column, probs: Column) -> Column:
    """Score under the aggregation named per row ('vote' or 'mean')."""
    return F.when(aggregation == "vote", vote_score(probs)).when(
        aggregation == "mean", mean_score(probs)
    )


def prediction_by(aggregation: Column, probs: Column) -> Column:
    return F.when(aggregation == "vote", vote_prediction(probs)).when(
        aggregation == "mean", mean_prediction(probs)
    )


def normalize_name(col: Column) -> Column:
    """Trimmed, lower-case spelling of a sampling or aggregation name."""
    return F.lower(F.trim(col))
