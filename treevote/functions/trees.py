"""Tree expressions: routing a feature array through a stored tree.

A tree is an ``array<struct<feature, threshold, left, right, n, n_pos>>`` with
node 0 as the root. Routing is a bounded loop written with the ``aggregate``
higher-order function, so scoring stays inside the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route(nodes: Column, features: Column, steps: Column | int) -> Column:
    """Index of the node a feature array reaches after at most ``steps`` moves."""
    steps_col = steps if isinstance(steps, Column) else F.lit(int(steps))
    seq = F.sequence(F.lit(1), F.greatest(steps_col, F.lit(1)))

    def step(node, _):
        cur = nodes[node]
        x = features[cur.getField("feature")]
        return (
            F.when(cur.getField("left") < 0, node)
            .when(x <= cur.getField("threshold"), cur.getField("left"))
            .otherwise(cur.getField("right"))
        )

    return F.aggregate(seq, F.lit(0), step)


def leaf_probability(node: Column) -> Column:
    """Smoothed share of positives in a leaf: (n_pos + 1) / (n + 2)."""
    return (node.getField("n_pos") + F.lit(1.0)) / (node.getField("n") + F.lit(2.0))


def tree_probability(nodes: Column, features: Column, depth: Column | int) -> Column:
    """P(label = 1) that one tree gives a feature array."""
    return leaf_probability(nodes[route(nodes, features, depth)])


def tree_depth(nodes: Column) -> Column:
    """Most edges from node 0 to any node reachable from it.

    Walks the tree level by level from the root, keeping the set of nodes of
    the current level; a malformed tree cannot make that set larger than the
    node count, and the walk stops after as many levels as there are nodes.
    """
    size = F.size(nodes)

    def node(i: Column) -> Column:
        return F.try_element_at(nodes, i + 1)

    def step(acc, _):
        level = acc.getField("level")
        inner = F.filter(level, lambda i: F.coalesce(node(i).getField("left"), F.lit(-1)) >= 0)
        below = F.array_distinct(
            F.flatten(F.transform(inner, lambda i: F.array(node(i).getField("left"), node(i).getField("right"))))
        )
        below = F.filter(below, lambda c: c.isNotNull() & (c >= 0) & (c < size))
        return F.struct(
            below.alias("level"),
            (acc.getField("depth") + F.when(F.size(inner) > 0, 1).otherwise(0)).alias("depth"),
        )

    start = F.struct(F.array(F.lit(0)).alias("level"), F.lit(0).alias("depth"))
    walked = F.aggregate(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), start, step)
    return F.when(size == 0, F.lit(None).cast("int")).otherwise(walked.getField("depth"))


def value_bin(x: Column, bins_per_unit: int) -> Column:
    """A monotone, data-independent coarsening of the value line.

    Values map to ``sign(x) * floor(log1p(|x|) * bins_per_unit)``, which is
    about ``1 / bins_per_unit`` wide near zero and ``1 / bins_per_unit``
    relative for large magnitudes.
    """
    r = float(bins_per_unit)
    return (
        F.when(x >= 0, F.floor(F.log1p(x) * r))
        .otherwise(-F.floor(F.log1p(-x) * r) - 1)
        .cast("double")
    )
