"""Dealing train rows to the members of an ensemble.

* Disjoint (pasting): row ``i`` goes to member ``i mod B``; every row is used
  once and member sizes differ by at most one.
* Bagged: every (row, member) pair receives an independent Poisson(f) number
  of copies. It is drawn in one pass by Poisson splitting: each row draws its
  total ``K ~ Poisson(B * f)`` and each of its K copies picks a member
  uniformly, which gives exactly independent Poisson(f) counts per member.
  Draws come from a hash of (seed, row_id, copy), so the same seed and input
  give the same sample on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.functions.hashing import hash32
from treevote.functions.poisson import poisson_count
from treevote.schema import DEFAULT_SEED


def check_models(num_models: int) -> int:
    b = int(num_models)
    if b < 1:
        raise ValueError(f"the number of models must be at least 1, got {num_models}")
    return b


def check_fraction(fraction) -> float:
    if fraction is None or not (float(fraction) > 0):
        raise ValueError(f"the sampling fraction must be positive, got {fraction}")
    return float(fraction)


def assign_disjoint(train: DataFrame, num_models: int, row_col: str = "row_id") -> DataFrame:
    """Adds ``model_id = row_id mod B`` and ``copies = 1``."""
    b = check_models(num_models)
    return train.withColumn("model_id", F.pmod(F.col(row_col), F.lit(b)).cast("int")).withColumn(
        "copies", F.lit(1)
    )


def assign_bagged(
    train: DataFrame,
    num_models: int,
    fraction: float,
    seed: int = DEFAULT_SEED,
    row_col: str = "row_id",
) -> DataFrame:
    """One row per (row, member) with at least one copy: adds model_id, copies."""
    b = check_models(num_models)
    f = check_fraction(fraction)
    total = poisson_count(hash32(F.lit(seed), F.col(row_col), F.lit(0)), b * f)
    # sequence(1, 0) counts down, so rows without copies are dropped first.
    drawn = train.withColumn("_k", total).where(F.col("_k") > 0)
    members = F.transform(
        F.sequence(F.lit(1), F.col("_k")),
        lambda j: F.pmod(hash32(F.lit(seed), F.col(row_col), j), F.lit(b)).cast("int"),
    )
    # A row's copies are counted per member inside the row itself, so bagging
    # is a narrow map: no shuffle, whatever the data size.
    counted = F.transform(
        F.array_distinct(F.col("_m")),
        lambda m: F.struct(
            m.alias("model_id"), F.size(F.filter(F.col("_m"), lambda x: x == m)).alias("copies")
        ),
    )
    return (
        drawn.withColumn("_m", members)
        .withColumn("_c", F.explode(counted))
        .select(*train.columns, F.col("_c.model_id").alias("model_id"), F.col("_c.copies").alias("copies"))
    )


def assign(
    train: DataFrame,
    num_models: int,
    sampling: str,
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Dispatch on the sampling name ('disjoint' or 'bagged')."""
    if sampling == "disjoint":
        return assign_disjoint(train, num_models)
    if sampling == "bagged":
        return assign_bagged(train, num_models, fraction, seed)
    raise ValueError(f"unknown sampling {sampling!r}; expected 'disjoint' or 'bagged'")


def size_matched_fraction(num_models: int) -> float:
    """Fraction 1/B: the expected bagged shard equals a disjoint shard."""
    return 1.0 / check_models(num_models)
