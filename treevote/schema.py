"""Shared names, types and settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 28 feature columns of a labelled example, in model order (index 0 = f1).
FEATURES: list[str] = [f"f{i}" for i in range(1, 29)]
NUM_FEATURES = len(FEATURES)

# One tree node. Inner: go left when features[feature] <= threshold.
# Leaf: left = right = -1, feature and threshold null.
NODE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_pos", T.LongType()),
    ]
)
NODES_TYPE = T.ArrayType(NODE_SCHEMA)

# Raw labelled CSV layout: label first, then f1..f28, all doubles.
RAW_CSV_SCHEMA = T.StructType(
    [T.StructField("label", T.DoubleType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)


@dataclass(frozen=True)
class TreeParams:
    """Limits of one tree.

    max_depth counts edges (1 is a stump), max_nodes caps the number of
    leaves, node_size is the minimum number of rows (copies included) in each
    child of a split.
    """

    max_depth: int = 20
    max_nodes: int = 100
    node_size: int = 5

    def __post_init__(self):
        for name in ("max_depth", "max_nodes", "node_size"):
            if int(getattr(self, name)) < 1:
                raise ValueError(f"{name} must be at least 1, got {getattr(self, name)}")


DEFAULT_TREE = TreeParams()
DEFAULT_SEED = 42
