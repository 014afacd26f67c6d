"""Distributed growth of many Gini trees at once.

Every tree of every ensemble being trained is grown together. Features are
binned once, before rows are dealt to trees. Nodes with many rows are split level
by level. Each level is one Spark job over the rows that are still in such a node:

1. move each row one step down its tree, below the splits of the last level,
   and drop rows that left the open nodes;
2. aggregate label counts per (tree, node, feature, bin), with map-side partial
   aggregation, so the shuffle is bounded by the histogram, not by the data;
3. turn each histogram into running sums over bins (a window per tree, node
   and feature, whose size is bounded by the bin count) and score every
   boundary between adjacent non-empty bins;
4. keep the best boundary per node.

Once a node has few rows (``LOCAL_VALUES`` feature values at most), they are kept
for one last job. It shuffles the rows of each such node to one task, which
finds all splits below (see :mod:`treevote.operators.subtrees`). So a task's share
is bounded, and a member that holds a third of all rows costs the same as any other.

Only the best split per node reaches the driver. It puts the trees together from
these, level by level, as the leaf cap of a tree depends on all nodes of a level.

Split rule. Candidate thresholds are the split edges of a feature: midpoints
between neighbouring values at its quantiles (see :func:`split_edges`). They
come from the train rows before any sampling, so a tree depends on its own rows
and on the train set, never on what else is trained with it. ``x <= threshold``
goes left. Where a node has no row between two edges, the threshold is their
midpoint. A split maximises ``(pL^2 + qL^2) / nL + (pR^2 + qR^2) / nR`` (p
positives, q negatives, counts include copies), which minimises weighted Gini;
ties go to the lowest feature, then the lowest threshold. A node splits only
when both children have at least ``node_size`` rows and the weighted Gini
strictly drops.

Growth order. Depth-wise: when a tree's leaf cap ``max_nodes`` would be exceeded, the level's candidate
splits are taken in decreasing order of Gini decrease (ties to the lower node
index) until the cap is reached. Children are numbered in parent order, left
before right. ``max_depth`` counts edges.
"""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treevote.operators.subtrees import REL_TOL, SPLITS_SCHEMA, Limits, splits_of_group
from treevote.schema import NODES_TYPE, TreeParams
from treevote.session import work_dir

log = logging.getLogger(__name__)

# Quantiles per feature that split edges are taken from.
DEFAULT_MAX_BINS = 128
# Rows (expected number) whose values settle the split edges.
EDGE_SAMPLE_ROWS = 100_000
# Feature values (rows x features) of a node that one task takes to grow all that is below it.
LOCAL_VALUES = 1 << 22
_HASHES = 1 << 32
_NO_CAP = 1 << 62


@dataclass
class GrownTree:
    """A tree under construction (and its final form)."""

    params: TreeParams
    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    n: list = field(default_factory=list)
    n_pos: list = field(default_factory=list)
    depth_of: list = field(default_factory=list)
    split_bin: list = field(default_factory=list)
    # 1 at the root, 2p and 2p + 1 to the left and right below p.
    path: list = field(default_factory=list)
    open_nodes: list = field(default_factory=list)

    @classmethod
    def root(cls, params: TreeParams, n: int, n_pos: int) -> "GrownTree":
        t = cls(params=params)
        t._add_leaf(n, n_pos, 0, 1)
        t.open_nodes = [0] if t._splittable(0) else []
        return t

    def _add_leaf(self, n: int, n_pos: int, depth: int, path: int) -> int:
        self.feature.append(None)
        self.threshold.append(None)
        self.left.append(-1)
        self.right.append(-1)
        self.n.append(int(n))
        self.n_pos.append(int(n_pos))
        self.depth_of.append(depth)
        self.split_bin.append(None)
        self.path.append(path)
        return len(self.n) - 1

    @property
    def leaves(self) -> int:
        return (len(self.left) + 1) // 2

    @property
    def depth(self) -> int:
        return max(self.depth_of) if self.depth_of else 0

    @property
    def training_rows(self) -> int:
        return self.n[0]

    def _splittable(self, i: int) -> bool:
        p = self.params
        return (
            self.depth_of[i] < p.max_depth
            and self.n[i] >= 2 * p.node_size
            and 0 < self.n_pos[i] < self.n[i]
            and self.leaves < p.max_nodes
        )

    def apply(self, best: dict[int, tuple]) -> None:
        """Split this level's open nodes given their best candidate splits.

        ``best`` maps node -> (score, feature, threshold, n_left, pos_left, bin).
        """
        gains = []
        for node in self.open_nodes:
            cand = best.get(node)
            if cand is None:
                continue
            score, feat, thr, nl, pl, b = cand
            n, npos = self.n[node], self.n_pos[node]
            parent = (npos * npos + (n - npos) * (n - npos)) / n
            gain = score - parent
            if gain > REL_TOL * n:
                gains.append((-gain, node, feat, thr, nl, pl, b))
        gains.sort()
        room = self.params.max_nodes - self.leaves
        chosen = sorted(gains[: max(room, 0)], key=lambda g: g[1])
        children = []
        for _, node, feat, thr, nl, pl, b in chosen:
            n, npos, d = self.n[node], self.n_pos[node], self.depth_of[node]
            li = self._add_leaf(nl, pl, d + 1, 2 * self.path[node])
            ri = self._add_leaf(n - nl, npos - pl, d + 1, 2 * self.path[node] + 1)
            self.feature[node] = int(feat)
            self.threshold[node] = float(thr)
            self.split_bin[node] = int(b)
            self.left[node] = li
            self.right[node] = ri
            children += [li, ri]
        self.open_nodes = [c for c in children if self._splittable(c)]

    def route_nodes(self) -> list[tuple]:
        """Nodes for routing binned training rows: feature, split bin, children."""
        return list(zip(self.feature, self.split_bin, self.left, self.right))

    def nodes(self) -> list[tuple]:
        return list(
            zip(self.feature, self.threshold, self.left, self.right, self.n, self.n_pos)
        )


# Levels between reliable checkpoints of the shrinking row set.
CHECKPOINT_EVERY = 8

_LEVEL_SCHEMA = """tree int, nodes array<struct<feature:int, bin:int, left:int, right:int>>,
    open array<boolean>, counts array<bigint>, positives array<bigint>, node_size bigint"""

# One statement per level keeps the driver's share of a level small.
_STEP_DOWN = """
SELECT tree, node, copies, label, bins, counts[node] > {local_rows} AS is_large
FROM (
  SELECT /*+ BROADCAST(l) */ r.tree, r.copies, r.label, r.bins, l.open, l.counts,
    CASE WHEN l.nodes[r.node].left < 0 THEN r.node
         WHEN r.bins[l.nodes[r.node].feature] <= l.nodes[r.node].bin THEN l.nodes[r.node].left
         ELSE l.nodes[r.node].right END AS node
  FROM {rows} r JOIN {level} l ON r.tree = l.tree)
WHERE open[node]
"""
_BEST_SPLITS = """
WITH histogram AS (
  SELECT tree, node, feature, bin, sum(copies) AS n, sum(copies * label) AS pos
  FROM (SELECT tree, node, copies, label, posexplode(bins) AS (feature, bin) FROM {rows} WHERE is_large)
  GROUP BY tree, node, feature, bin
), running AS (
  SELECT tree, node, feature, bin,
    sum(n) OVER (PARTITION BY tree, node, feature ORDER BY bin ROWS UNBOUNDED PRECEDING) AS n_left,
    sum(pos) OVER (PARTITION BY tree, node, feature ORDER BY bin ROWS UNBOUNDED PRECEDING) AS pos_left,
    lead(bin) OVER (PARTITION BY tree, node, feature ORDER BY bin) AS next_bin
  FROM histogram
), sides AS (
  SELECT /*+ BROADCAST(l) */ r.*, double(n_left) AS nl, double(pos_left) AS pl,
    double(l.counts[node] - n_left) AS nr, double(l.positives[node] - pos_left) AS pr
  FROM running r JOIN {level} l ON r.tree = l.tree
  WHERE next_bin IS NOT NULL AND n_left >= node_size AND l.counts[node] - n_left >= node_size
), scored AS (
  SELECT *, (pl * pl + (nl - pl) * (nl - pl)) / nl + (pr * pr + (nr - pr) * (nr - pr)) / nr AS score FROM sides
)
SELECT tree, node, max(struct(score, -feature AS low_feature, -bin AS low_bin, next_bin, n_left, pos_left)) AS best
FROM scored GROUP BY tree, node
"""


def split_edges(
    rows: DataFrame,
    max_bins: int = DEFAULT_MAX_BINS,
    features: str = "features",
    sample_rows: int = EDGE_SAMPLE_ROWS,
) -> list[list[float]]:
    """Candidate thresholds of every feature, in ascending order.

    A feature with at most ``max_bins`` distinct values gets an edge between
    any two neighbours. Others get one at each of ``max_bins`` quantiles, and one
    on either side of any value that fills a whole bin. Only the order of the
    values counts, so the scale of a feature does not matter. Quantiles are those
    of about ``sample_rows`` rows, chosen by a hash of ``row_id`` (without that
    column, of the features), and so the same on every run and partitioning.

    Raises ``ValueError`` when a feature is null or NaN or rows differ in length.
    """
    x = F.col(features)
    bad = x.isNull() | F.exists(x, lambda v: v.isNull() | F.isnan(v))
    facts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad).alias("bad"),
        F.min(F.size(x)).alias("shortest"),
        F.max(F.size(x)).alias("longest"),
    ).first()
    if facts["bad"]:
        raise ValueError(f"{facts['bad']} training rows have a null or NaN feature")
    if facts["n"] == 0:
        return []
    if facts["shortest"] != facts["longest"]:
        raise ValueError(f"training rows have between {facts['shortest']} and {facts['longest']} features")
    share = math.ceil(min(1.0, sample_rows / facts["n"]) * _HASHES)
    chosen = F.pmod(F.xxhash64("row_id" if "row_id" in rows.columns else features), F.lit(_HASHES)) < share
    values = rows.where(chosen).select(F.posexplode(features).alias("j", "x")).groupBy("j", "x").count()
    whole = Window.partitionBy("j")
    ordered = whole.orderBy("x")
    ranked = values.select(
        "j",
        "x",
        "count",
        F.lead("x").over(ordered).alias("next"),
        F.lead("count").over(ordered).alias("next_count"),
        F.sum("count").over(ordered).alias("upto"),
        F.sum("count").over(whole).alias("n"),
        F.count(F.lit(1)).over(whole).alias("distinct"),
    )
    at_quantile = F.floor(F.col("upto") * max_bins / F.col("n")) > F.floor(
        (F.col("upto") - F.col("count")) * max_bins / F.col("n")
    )
    before_heavy = F.col("next_count") * max_bins >= F.col("n")
    middle = (F.col("x") + F.col("next")) / 2.0
    found = ranked.where(
        F.col("next").isNotNull() & ((F.col("distinct") <= max_bins) | at_quantile | before_heavy)
    ).select("j", F.when(middle < F.col("next"), middle).otherwise(F.col("x")).alias("edge"))
    edges: list[list[float]] = [[] for _ in range(facts["longest"])]
    for r in found.collect():
        edges[r["j"]].append(r["edge"])
    return [sorted(e) for e in edges]


def with_bins(rows: DataFrame, edges: list[list[float]], features: str = "features") -> DataFrame:
    """Replaces the features by ``bins``: for each, how many of its edges lie below the value."""
    used = [j for j, e in enumerate(edges) if e]
    kept = [c for c in rows.columns if c != features]
    if not used:
        return rows.select(*kept, F.expr(f"array_repeat(0S, {len(edges)})").alias("bins"))
    # The bucketizer puts a value equal to an edge above it, so edges move up by one step.
    splits = [[-math.inf, *(math.nextafter(e, math.inf) for e in edges[j]), math.inf] for j in used]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[f"_x{j}" for j in used], outputCols=[f"_b{j}" for j in used]
    )
    columns = rows.select(*kept, features).selectExpr("*", *[f"`{features}`[{j}] AS _x{j}" for j in used])
    bins = ", ".join(f"smallint(_b{j})" if e else "0S" for j, e in enumerate(edges))
    return bucketizer.transform(columns).select(*kept, F.expr(f"array({bins})").alias("bins"))


def _level_table(spark: SparkSession, trees: dict[int, GrownTree], small: dict[int, list[int]]) -> DataFrame:
    """One row per tree that still needs rows: where they go next, which nodes need them, and the nodes' counts."""
    table = []
    for k, t in trees.items():
        if t.open_nodes or small[k]:
            is_open = [False] * len(t.n)
            for i in (*t.open_nodes, *small[k]):
                is_open[i] = True
            table.append((k, t.route_nodes(), is_open, t.n, t.n_pos, t.params.node_size))
    return spark.createDataFrame(table, _LEVEL_SCHEMA, verifySchema=False)


def _threshold(edges: list[list[float]], feature: int, split_bin: int, next_bin: int) -> float:
    # No row of the node lies between the two edges.
    low, high = edges[feature][split_bin], edges[feature][next_bin - 1]
    return low if low == high else min(max((low + high) / 2.0, low), high)


def _best_splits(rows: DataFrame, level: DataFrame, edges: list[list[float]]) -> dict[int, dict[int, tuple]]:
    """Best candidate split per tree and large node, collected to the driver."""
    out: dict[int, dict[int, tuple]] = {}
    for tree, node, best in rows.sparkSession.sql(_BEST_SPLITS, rows=rows, level=level).collect():
        feature, split_bin = -best["low_feature"], -best["low_bin"]
        threshold = _threshold(edges, feature, split_bin, best["next_bin"])
        out.setdefault(tree, {})[node] = (
            best["score"], feature, threshold, best["n_left"], best["pos_left"], split_bin
        )
    return out


def _splits_below(
    rows: DataFrame, trees: dict[int, GrownTree], small: dict[int, list[int]], caps: dict[int, int], edges: list[list[float]]
) -> dict[int, dict[int, tuple]]:
    """Best splits of the small nodes and of all nodes below them, by tree and path."""
    limits = {
        (k, i): Limits(t.params.max_depth - t.depth_of[i], caps[k], t.params.node_size) for k, t in trees.items() for i in small[k]
    }
    out: dict[int, dict[int, tuple]] = {k: {} for k in trees}
    if not limits:
        return out
    found = rows.select("tree", "node", "copies", "label", "bins").groupBy("tree", "node").applyInArrow(splits_of_group(limits), SPLITS_SCHEMA)
    paths: dict[tuple, int] = {}
    table = found.toArrow().sort_by([("tree", "ascending"), ("node", "ascending"), ("place", "ascending")])
    for tree, node, place, parent, is_right, score, feature, split_bin, next_bin, n_left, pos_left in zip(*(c.to_pylist() for c in table.columns)):
        path = trees[tree].path[node] if parent < 0 else 2 * paths[tree, node, parent] + is_right
        paths[tree, node, place] = path
        out[tree][path] = (score, feature, _threshold(edges, feature, split_bin, next_bin), n_left, pos_left, split_bin)
    return out


def grow_trees(
    rows: DataFrame,
    params: dict[int, TreeParams],
    edges: list[list[float]],
    key: str = "tree_key",
    weight: str = "copies",
    label: str = "label",
    bins: str = "bins",
    same_rows: dict[int, int] | None = None,
    local_values: int = LOCAL_VALUES,
) -> dict[int, GrownTree]:
    """Grow one tree per distinct ``key`` with the limits in ``params[key]``.

    ``rows`` holds one row per training example and tree, with its copy count
    as ``weight`` and its ``bins`` from :func:`with_bins` over the same ``edges``.
    Keys that receive no rows produce no tree.

    ``same_rows`` maps the key of a tree without rows of its own to the key whose
    rows it shares; both need the same ``node_size``. A level takes all splits
    found unless the leaf cap is met, and a tree that meets its cap is complete.
    So trees of the same rows are alike as long as they grow, and the same splits
    serve them all.

    ``local_values`` bounds the rows times features that one task holds.
    """
    spark = rows.sparkSession
    work_dir(spark)  # the level loop writes checkpoints
    current = rows.select(
        F.col(key).cast("int").alias("tree"),
        F.lit(0).alias("node"),
        F.col(weight).cast("long").alias("copies"),
        F.col(label).cast("long").alias("label"),
        F.col(bins).alias("bins"),
    )
    source = {k: k for k in params} | (same_rows or {})
    roots = current.groupBy("tree").agg(F.sum("copies").alias("n"), F.expr("sum(copies * label)").alias("p")).collect()
    found = {r["tree"]: (r["n"], r["p"]) for r in roots}
    for k in found:
        if k not in params:
            raise KeyError(f"no tree settings for key {k}")
    caps: dict[int, int] = {}
    depths: dict[int, int] = {}
    for k, p in params.items():
        caps[source[k]] = max(caps.get(source[k], 0), p.max_nodes)
        depths[source[k]] = max(depths.get(source[k], 0), p.max_depth)
    # These trees take every split; caps only tell when there are enough.
    full = {k: GrownTree.root(TreeParams(depths[k], _NO_CAP, params[k].node_size), *found[k]) for k in caps if k in found}
    splits: dict[int, dict[int, tuple]] = {k: {} for k in full}
    small: dict[int, list[int]] = {k: [] for k in full}
    local_rows = local_values // max(1, len(edges))

    def set_small_aside(k: int, t: GrownTree) -> None:
        small[k] += [i for i in t.open_nodes if t.n[i] <= local_rows]
        t.open_nodes = [i for i in t.open_nodes if t.n[i] > local_rows]

    for k, t in full.items():
        if caps[k] < 2:
            t.open_nodes = []
        set_small_aside(k, t)
    held: list[DataFrame] = []
    # Shuffles are bounded and few rows take much work, so adaptive re-planning
    # buys nothing here, and its per-stage planning dominates small levels; it is
    # switched off for the growth only.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        depth = 0
        while any(t.open_nodes for t in full.values()):
            start = time.perf_counter()
            open_count = sum(len(t.open_nodes) for t in full.values())
            level = _level_table(spark, full, small)
            current = spark.sql(_STEP_DOWN, rows=current, level=level, local_rows=local_rows).persist()
            held.append(current)
            best = _best_splits(current, level, edges)
            while len(held) > 1:
                held.pop(0).unpersist()
            if depth % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
                # Cut the lineage of the shrinking row set now and then.
                current = current.checkpoint(eager=True)
            for k, t in full.items():
                if t.open_nodes:
                    splits[k] |= {t.path[i]: split for i, split in best.get(k, {}).items()}
                    t.apply(best.get(k, {}))
                    if t.leaves >= caps[k]:
                        # The cap is met on this level or before, so no deeper node splits.
                        t.params = replace(t.params, max_depth=depth + 1)
                        t.open_nodes = []
                    set_small_aside(k, t)
            log.info("level %d: %d large nodes scored in %.2fs", depth, open_count, time.perf_counter() - start)
            depth += 1
        if any(small.values()):
            start = time.perf_counter()
            current = spark.sql(_STEP_DOWN, rows=current, level=_level_table(spark, full, small), local_rows=local_rows)
            for k, below in _splits_below(current, full, small, caps, edges).items():
                splits[k] |= below
            log.info("%d small nodes grown in %.2fs", sum(map(len, small.values())), time.perf_counter() - start)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        for df in held:
            df.unpersist()
    trees = {k: GrownTree.root(p, *found[source[k]]) for k, p in params.items() if source[k] in found}
    for k, t in trees.items():
        known = splits[source[k]]
        while t.open_nodes:
            t.apply({i: known[t.path[i]] for i in t.open_nodes if t.path[i] in known})
    return trees


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("tree_key", T.IntegerType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("nodes", NODES_TYPE),
    ]
)


def trees_frame(spark: SparkSession, trees: dict[int, GrownTree]) -> DataFrame:
    """The grown trees as a small model table: tree_key, training_rows, depth, nodes."""
    return spark.createDataFrame(
        [(k, t.training_rows, t.depth, t.nodes()) for k, t in sorted(trees.items())],
        MODEL_SCHEMA,
    )
