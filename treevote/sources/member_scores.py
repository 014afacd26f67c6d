"""Stored per-member probabilities on held-out rows.

Cleaning rules: a row written twice counts once; rows with a NULL label, a
NaN or NULL probability, or an array whose length differs from the
configuration's ensemble size are left out. The configuration table is small
and is broadcast to attach each row's ensemble size and aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.functions.aggregation import normalize_name


def clean(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """config_id, row_id, label, probs, num_models, aggregation for usable rows."""
    cfg = configs.select(
        "config_id", "num_models", normalize_name(F.col("aggregation")).alias("aggregation")
    )
    probs = F.col("probs")
    bad_value = F.exists(probs, lambda p: p.isNull() | F.isnan(p))
    return (
        scores.dropDuplicates(["config_id", "row_id"])
        .join(F.broadcast(cfg), "config_id")
        .where(
            F.col("label").isNotNull()
            & ~bad_value
            & (F.size(probs) == F.col("num_models"))
        )
        .select("config_id", "row_id", F.col("label").cast("int").alias("label"), "probs", "num_models", "aggregation")
    )


def config_ids(scores: DataFrame) -> DataFrame:
    """Every configuration that has stored scores, usable or not."""
    return scores.select("config_id").distinct()
