"""Hard negatives of anchor vectors, found exactly by the threshold algorithm over sorted lists.

Rows are dealt into cells of bounded size, and each cell meets every block of anchors. A cell lists its rows by each
dimension. An anchor reads these lists from the end that its own entry's sign favours, scores what it meets, and stops as
soon as nothing unseen can reach the last place of any window of scores that it looks for. The best rows of all cells
are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treevote.llm.vectors import is_complete, matrix, to_integers
from treevote.session import new_output_dir

#: Rows of a cell and anchors of a block, at most on average.
CELL_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 14
#: Rows of a cell while there are fewer cells than cores.
_SMALL_CELL = 1 << 10
#: Depth of the first look into the lists; later ones go four times as deep.
_FIRST_DEPTH = 32


class SortedLists:
    """Rows listed by each of their dimensions. Scores are inner products of whole numbers, which must fit a long."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.values = values
        self.order = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.sorted = np.take_along_axis(np.ascontiguousarray(values.T), self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score), the first `count` allowed rows in it: their indexes and scores.

        Higher scores come first, ties by smaller id.
        """
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        size, depth = len(self.ids), 0
        new, seen = np.ones(size, bool), 0
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.values.dtype)
        while True:
            reach = min(size, max(_FIRST_DEPTH, 4 * depth)) if len(up) + len(down) else size
            if reach < size:
                met = np.zeros(size, bool)
                met[self.order[up, size - reach : size - depth]] = True
                met[self.order[down, depth:reach]] = True
                found = np.flatnonzero(met & new)
            else:
                found = np.flatnonzero(new)
            new[found] = False
            seen += len(found)
            found = found[allowed[found]]
            rows = np.concatenate([rows, found])
            scores = np.concatenate([scores, self.values[found] @ anchor])
            inside = [np.flatnonzero((scores >= low) & (scores <= high)) for low, high in windows]
            if seen == size:
                break
            depth = reach
            threshold = anchor[up] @ self.sorted[up, size - depth] + anchor[down] @ self.sorted[down, depth - 1]
            # Equal scores still count, as a smaller id would come first.
            if all(threshold < low or len(w) >= count and threshold < -np.partition(-scores[w], count - 1)[count - 1] for (low, _), w in zip(windows, inside)):
                break
        ranked = [w[np.lexsort((self.ids[rows[w]], -scores[w]))[:count]] for w in inside]
        return [(rows[w], scores[w]) for w in ranked]


def _numbers(*parts: np.ndarray) -> list[np.ndarray]:
    """The arrays as double where all their inner products are exact, which is faster, else as they are."""
    largest = [max(1, int(p.max(initial=0)), -int(p.min(initial=0))) for p in parts]
    exact = parts[0].shape[1] * max(largest) ** 2 < 1 << 53
    return [p.astype(float) if exact else p for p in parts]


def _meet(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """Calls search(anchors, rows), both Arrow tables, for each cell of rows and each block of anchors of the same length."""
    spark = rows.sparkSession
    n_rows, n_anchors = rows.count(), anchors.count()
    cells = max(1, n_rows // CELL_ROWS, min(2 * spark.sparkContext.defaultParallelism, n_rows // _SMALL_CELL))
    blocks = n_anchors // ANCHOR_ROWS + 1
    dealt = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ("block", "cell", "length")
    length = F.size("x").alias("length")
    left = anchors.select("*", dealt(blocks, 1).alias("block"), each(cells).alias("cell"), length)
    right = rows.select("*", dealt(cells, 2).alias("cell"), each(blocks).alias("block"), length)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def _find_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best rows of each anchor's own label in a cell."""
    found = [[], [], []]
    if len(anchors) and len(rows):
        wanted, values = _numbers(matrix(anchors["x"]), matrix(rows["x"]))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        everything = np.array([[-np.inf, np.inf]])
        for label in np.intersect1d(own_labels, labels).tolist():
            same = np.flatnonzero(labels == label)
            lists = SortedLists(ids[same], values[same])
            for k in np.flatnonzero(own_labels == label).tolist():
                places, scores = lists.best(wanted[k], lists.ids != own_ids[k], everything, count)[0]
                for column, part in zip(found, (np.full(len(places), own_ids[k]), lists.ids[places], scores)):
                    column.append(part)
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _find_negatives(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The best rows of other labels in a cell, for each score of an anchor's positives."""
    found = [[], [], [], []]
    if len(anchors) and len(rows):
        wanted, values = _numbers(matrix(anchors["x"]), matrix(rows["x"]))
        lists, labels = SortedLists(rows["vec_id"].to_numpy(), values), rows["label"].to_numpy()
        for k, (own_id, label, scores) in enumerate(zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "scores")))):
            # Whole scores s with low * p <= 100 * s <= high * p.
            windows = np.array([(-(-low * p // 100), high * p // 100) for p in scores])
            for score, (places, near) in zip(scores, lists.best(wanted[k], labels != label, windows, count)):
                for column, part in zip(found, (np.full(len(places), own_id), np.full(len(places), score), lists.ids[places], near)):
                    column.append(part)
    return _table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    return pa.table([pa.array(np.concatenate([np.zeros(0), *c]).astype(np.int64) if not c else np.concatenate(c).astype(np.int64)) for c in columns], names=names)


def mine_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score: hard negatives of each anchor and positive.

    rows: vec_id, label and a column of vectors; other columns are ignored. is_anchor: condition on rows. Entries become
    whole numbers, entry * scale rounded down, and a score is an inner product of these. An anchor's positives are its
    best `positives` other rows of the same label. Its negatives are the best `negatives` rows of other labels that
    score from low to high percent of the positive. Ties go to the smaller vec_id.

    Rows without vec_id or label, or with a vector that is null or not finite throughout, take no part. An id that
    stands in several rows counts once, with its smallest label and vector. Vectors of different lengths never meet. An
    anchor without positives has no rows, nor has a positive without negatives in its window.
    """
    spark, folder = rows.sparkSession, new_output_dir(rows.sparkSession, "negatives")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col(vector)))
    entry = F.struct(F.col("label").cast("long").alias("label"), to_integers(F.col(vector), scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    single = usable.select(F.col("vec_id").cast("long"), entry.alias("entry")).groupBy("vec_id").agg(F.min("entry").alias("entry"))
    single.select("vec_id", "entry.*").write.parquet(folder)
    others = spark.read.parquet(folder).drop("is_anchor")
    anchors = spark.read.parquet(folder).where("is_anchor").drop("is_anchor")

    def top(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return found.withColumn("rank", place).where(F.col("rank") <= count)

    near = _meet(anchors, others, lambda a, b: _find_positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    near = top(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank").checkpoint()
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    far = _meet(anchors.join(scores, "vec_id"), others, lambda a, b: _find_negatives(a, b, negatives, low, high), "anchor_id long, positive_score long, negative_id long, negative_score long")
    far = top(far, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
