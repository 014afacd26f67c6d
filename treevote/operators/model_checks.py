"""Checks and statistics of stored trees, computed per tree in the JVM.

A tree row is small (its node array), so each rule is an array expression
over one row; the per-ensemble summaries are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.functions.trees import tree_depth
from treevote.schema import NUM_FEATURES


def _is_leaf(x: Column) -> Column:
    return (
        (x.getField("left") == -1)
        & (x.getField("right") == -1)
        & x.getField("feature").isNull()
        & x.getField("threshold").isNull()
    )


def _is_inner(x: Column, size: Column) -> Column:
    def valid_child(c: Column) -> Column:
        return c.isNotNull() & (c >= 0) & (c < size)

    return (
        valid_child(x.getField("left"))
        & valid_child(x.getField("right"))
        & x.getField("feature").isNotNull()
        & (x.getField("feature") >= 0)
        & (x.getField("feature") < NUM_FEATURES)
        & x.getField("threshold").isNotNull()
    )


def tree_is_good(nodes: Column, training_rows: Column) -> Column:
    """All structural and count rules of a stored tree."""
    size = F.size(nodes)
    shape = F.forall(nodes, lambda x: _is_leaf(x) | _is_inner(x, size))
    inner = F.filter(nodes, lambda x: ~_is_leaf(x))
    children = F.flatten(F.transform(inner, lambda x: F.array(x.getField("left"), x.getField("right"))))
    one_parent = (
        (F.size(children) == size - 1)
        & (F.size(F.array_distinct(children)) == size - 1)
        & ~F.array_contains(children, 0)
    )

    def child(x: Column, side: str) -> Column:
        return F.try_element_at(nodes, x.getField(side) + 1)

    sums = F.forall(
        inner,
        lambda x: (x.getField("n") == child(x, "left").getField("n") + child(x, "right").getField("n"))
        & (x.getField("n_pos") == child(x, "left").getField("n_pos") + child(x, "right").getField("n_pos")),
    )
    counts = F.forall(nodes, lambda x: (x.getField("n_pos") >= 0) & (x.getField("n_pos") <= x.getField("n")))
    root = F.try_element_at(nodes, F.lit(1)).getField("n") == training_rows
    good = (
        F.when(size < 1, F.lit(False))
        .when(~F.coalesce(shape, F.lit(False)), F.lit(False))
        .otherwise(
            F.coalesce(one_parent, F.lit(False))
            & F.coalesce(sums, F.lit(False))
            & F.coalesce(counts, F.lit(False))
            & F.coalesce(root, F.lit(False))
        )
    )
    return good


def model_table_check(models: DataFrame, configs: DataFrame) -> DataFrame:
    """Per stored ensemble: expected, stored, members, duplicated, missing, bad, usable."""
    cfg = configs.select("config_id", F.col("num_models").alias("expected"))
    per_member = (
        models.withColumn("_good", tree_is_good(F.col("nodes"), F.col("training_rows")))
        .join(F.broadcast(cfg), "config_id", "left")
        .groupBy("config_id", "model_id", "expected")
        .agg(F.count(F.lit(1)).alias("_copies"), F.sum(F.when(F.col("_good"), 0).otherwise(1)).alias("_bad"))
    )
    in_range = (F.col("model_id") >= 0) & (F.col("model_id") < F.col("expected"))
    per = per_member.groupBy("config_id").agg(
        F.first("expected").alias("expected"),
        F.sum("_copies").cast("bigint").alias("stored"),
        F.sum(F.when(in_range, 1).otherwise(0)).cast("bigint").alias("members"),
        F.sum(F.when(F.col("_copies") > 1, 1).otherwise(0)).cast("bigint").alias("duplicated"),
        F.sum("_bad").cast("bigint").alias("bad"),
    )
    missing = (F.coalesce(F.col("expected"), F.lit(0)) - F.col("members")).cast("bigint")
    return per.select(
        "config_id",
        F.col("expected").cast("int").alias("expected"),
        "stored",
        "members",
        "duplicated",
        missing.alias("missing"),
        "bad",
        ((missing == 0) & (F.col("bad") == 0) & F.col("expected").isNotNull()).alias("usable"),
    )


def tree_shape(models: DataFrame) -> DataFrame:
    """Per stored tree: nodes, leaves, depth, features used, root count and class share."""
    nodes = F.col("_nodes")
    inner_features = F.transform(F.filter(nodes, lambda x: x.getField("left") != -1), lambda x: x.getField("feature"))
    root = F.try_element_at(nodes, F.lit(1))
    return models.withColumnRenamed("nodes", "_nodes").select(
        "tree_id",
        "config_id",
        "model_id",
        F.size(nodes).cast("int").alias("nodes"),
        F.size(F.filter(nodes, lambda x: x.getField("left") == -1)).cast("int").alias("leaves"),
        tree_depth(nodes).cast("int").alias("depth"),
        F.size(F.array_distinct(F.filter(inner_features, lambda f: f.isNotNull()))).cast("int").alias("features_used"),
        root.getField("n").alias("root_n"),
        F.when(root.getField("n") > 0, root.getField("n_pos") / root.getField("n")).alias("root_share"),
    )


def _gini_mass(node: Column) -> Column:
    """n * (1 - s^2 - (1 - s)^2) with s = n_pos / n; 0 for an empty node."""
    n = node.getField("n").cast("double")
    s = node.getField("n_pos").cast("double") / n
    return F.when(n > 0, n * (F.lit(1.0) - s * s - (F.lit(1.0) - s) * (F.lit(1.0) - s))).otherwise(F.lit(0.0))


def feature_importance(members: DataFrame) -> DataFrame:
    """Per ensemble and feature: inner nodes splitting on it, total Gini decrease, share."""
    nodes = F.col("nodes")
    splits = F.transform(
        F.filter(nodes, lambda x: x.getField("left") >= 0),
        lambda x: F.struct(
            x.getField("feature").alias("feature"),
            (
                _gini_mass(x)
                - _gini_mass(F.try_element_at(nodes, x.getField("left") + 1))
                - _gini_mass(F.try_element_at(nodes, x.getField("right") + 1))
            ).alias("gain"),
        ),
    )
    per = (
        members.select("config_id", F.inline(splits))
        .groupBy("config_id", "feature")
        .agg(F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("gain"))
    )
    totals = per.groupBy("config_id").agg(F.sum("gain").alias("_total"))
    return per.join(totals, "config_id").select(
        "config_id",
        F.col("feature").cast("int").alias("feature"),
        "splits",
        "gain",
        F.when(F.col("_total") != 0, F.col("gain") / F.col("_total")).alias("share"),
    )
