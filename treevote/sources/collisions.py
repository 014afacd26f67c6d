"""Labelled collision events as training examples.

The raw table may repeat a row exactly (same ``event_id``), carry null or
non-binary labels and null or NaN features. An *example* is a distinct row
with label 0.0 or 1.0 and all 28 features present and not NaN. Examples are
numbered 0, 1, ... by ``event_id`` (file order), and the last
``floor(n * test_fraction)`` of them form the held-out test set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.operators.row_index import DEFAULT_BLOCK_ROWS, with_block_index, with_key_blocks
from treevote.schema import FEATURES

TEST_FRACTION = 0.1


def any_null_feature(features: list[str] = FEATURES) -> Column:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull()
    return cond


def any_nan_feature(features: list[str] = FEATURES) -> Column:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.isnan(F.col(f))
    return cond


def rejection_reason(features: list[str] = FEATURES) -> Column:
    """First reason a row cannot serve as an example; null when it can."""
    label = F.col("label")
    return (
        F.when(label.isNull(), "null_label")
        .when(~label.isin(0.0, 1.0), "bad_label")
        .when(any_null_feature(features), "null_feature")
        .when(any_nan_feature(features), "nan_feature")
    )


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Drop exact repeats. Rows equal in event_id are copies of one row."""
    return raw.dropDuplicates(["event_id"])


def quarantine(raw: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Distinct rows that fail validation: event_id, run_id, reason."""
    return (
        distinct_rows(raw)
        .withColumn("reason", rejection_reason(features))
        .where(F.col("reason").isNotNull())
        .select("event_id", "run_id", "reason")
    )


def examples(raw: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Packed features and label of all examples, without the cost of numbering them."""
    valid = distinct_rows(raw).where(rejection_reason(features).isNull())
    return valid.select(F.array(*[F.col(f).cast("double") for f in features]).alias("features"), F.col("label").cast("int").alias("label"))


def numbered_rows(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every distinct row with ``row_id``, the rank of its event_id."""
    keyed = with_key_blocks(raw, "event_id", "_b", block_rows)
    distinct = keyed.dropDuplicates(["_b", "event_id"])
    return with_block_index(distinct, [F.col("_b")], ["event_id"], "row_id").drop("_b")


def numbered_examples(
    raw: DataFrame,
    features: list[str] = FEATURES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Valid distinct rows with ``row_id`` (rank of event_id) and packed features.

    Repeats are dropped and rows are ranked inside the same shuffle: rows are
    hash-partitioned once by a range block of event_id, which serves the
    de-duplication, the block counts and the in-block ranking.
    """
    keyed = with_key_blocks(raw, "event_id", "_b", block_rows)
    valid = (
        keyed.dropDuplicates(["_b", "event_id"])
        .where(rejection_reason(features).isNull())
        .select(
            "_b",
            "event_id",
            "run_id",
            "loaded_at",
            F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
            F.col("label").cast("int").alias("label"),
        )
    )
    return with_block_index(valid, [F.col("_b")], ["event_id"], "row_id").select(
        "row_id", "event_id", "run_id", "loaded_at", "features", "label"
    )


@dataclass
class ExampleSet:
    """Numbered examples plus the sizes of the tail split."""

    df: DataFrame
    n: int
    test_size: int

    @property
    def train_count(self) -> int:
        return self.n - self.test_size

    @property
    def cutoff(self) -> int:
        """First row_id of the test set."""
        return self.n - self.test_size

    def split_col(self) -> Column:
        return F.when(F.col("row_id") >= self.cutoff, "test").otherwise("train")

    def train(self) -> DataFrame:
        return self.df.where(F.col("row_id") < self.cutoff)

    def test(self) -> DataFrame:
        return self.df.where(F.col("row_id") >= self.cutoff)

    def unpersist(self) -> None:
        self.df.unpersist()


def tail_test_size(n: int, test_fraction: float = TEST_FRACTION) -> int:
    return int(math.floor(n * test_fraction + 1e-9))


def load_examples(
    raw: DataFrame,
    test_fraction: float = TEST_FRACTION,
    test_size: int | None = None,
    persist: bool = True,
) -> ExampleSet:
    """Number the examples of a raw collisions frame and size its tail split.

    ``test_size`` overrides ``test_fraction``; a negative size is an error and a
    size of at least ``n`` makes every example a test row.
    """
    # Rows leave the ranking shuffle grouped by id block; spread them by row_id
    # so that later stages run with the session's full parallelism.
    df = numbered_examples(raw).repartition("row_id")
    if persist:
        df = df.persist()
    n = df.count()
    size = tail_test_size(n, test_fraction) if test_size is None else int(test_size)
    if size < 0:
        raise ValueError(f"test_size must not be negative, got {size}")
    return ExampleSet(df=df, n=n, test_size=min(size, n))
