"""Scoring rows with stored ensembles.

An ensemble is the list of its members' node arrays in ``model_id`` order.
The ensemble table is small (members x nodes) and is broadcast in blocks of a
checked size, mostly one; test rows never move. Each row is paired with each
ensemble it is scored by, which is exactly the output asked for (one row per
ensemble and row), and every member's probability is computed by a JVM-side
routing loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treevote.functions.aggregation import (
    mean_prediction,
    mean_score,
    normalize_name,
    vote_prediction,
    vote_score,
    votes,
)
from treevote.functions.trees import tree_depth, tree_probability
from treevote.session import new_output_dir, work_dir

# Largest part of a model table (in bytes, estimated from its node count) that is broadcast at once.
BROADCAST_LIMIT_BYTES = 256 << 20
_NODE_BYTES = 48


def with_depth(models: DataFrame, nodes: str = "nodes") -> DataFrame:
    """Adds each tree's depth when the model table does not carry it."""
    if "depth" in models.columns:
        return models
    return models.withColumn("depth", tree_depth(F.col(nodes)))


def ensembles(models: DataFrame, key: str = "config_id") -> DataFrame:
    """One row per ensemble: key and members (model_id, depth, nodes) in model order.

    A group holds one ensemble's trees, bounded by its member count.
    """
    m = with_depth(models)
    return m.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("model_id", "depth", "nodes"))).alias("members")
    )


def _probs(members_col: str, features: str):
    return F.transform(
        F.col(members_col),
        lambda m: tree_probability(m.getField("nodes"), F.col(features), m.getField("depth")),
    )


def _member_blocks(sizes: list[list[int]], most: int) -> list[tuple[int, int, bool]]:
    """Ranges (first, end) of member places with at most so many nodes over all ensembles, and whether they keep to it.

    sizes: nodes of each ensemble's members. Only a range of a single place can have more.
    """
    longest = max(map(len, sizes))
    totals = [sum(s[place] for s in sizes if place < len(s)) for place in range(longest)]
    blocks, first, held = [], 0, 0
    for place, total in enumerate(totals):
        if place > first and held + total > most:
            blocks.append((first, place, held <= most))
            first, held = place, 0
        held += total
    return [*blocks, (first, longest, held <= most)]


def member_probabilities(
    rows: DataFrame,
    models: DataFrame,
    key: str = "config_id",
    features: str = "features",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Rows paired with every ensemble of ``models``: adds ``key`` and ``probs``.

    ``probs`` holds each member's P(label = 1) in ``model_id`` order. A model
    table above the limit is broadcast one block of members after another; the
    rows are written to the work folder in between, so that an executor holds
    one block at a time.
    """
    # The ensemble table is small but costly to build (grouping, tree depths);
    # it is read at least twice below, so it is materialised once.
    work_dir(rows.sparkSession)
    ens = ensembles(models, key).checkpoint(eager=True)
    found = ens.select(key, F.transform("members", lambda m: F.size(m.getField("nodes"))).alias("sizes")).collect()
    keys = sorted(r[key] for r in found if r[key] is not None)
    if not keys:
        return rows.withColumn(key, F.lit(None).cast("bigint")).withColumn(
            "probs", F.array().cast("array<double>")
        ).limit(0)
    scored = rows.withColumn(key, F.explode(F.array(*[F.lit(k).cast(ens.schema[key].dataType) for k in keys])))
    for number, (first, end, fits) in enumerate(_member_blocks([r["sizes"] for r in found], broadcast_limit // _NODE_BYTES)):
        block = ens.withColumn("members", F.slice("members", first + 1, end - first))
        probs = _probs("members", features)
        if number:
            path = new_output_dir(rows.sparkSession, "member_scores")
            scored.write.parquet(path)
            scored = rows.sparkSession.read.schema(scored.schema).parquet(path)
            probs = F.concat("probs", probs)
        scored = scored.join(F.broadcast(block) if fits else block, key).withColumn("probs", probs).drop("members")
    return scored


def _leaf_probabilities(x: np.ndarray, nodes: tuple[np.ndarray, ...], depth: int) -> np.ndarray:
    """P(label = 1) that a tree gives each row of ``x``."""
    feature, threshold, left, right, probability = nodes
    rows, node = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    for _ in range(depth):
        node = np.where(x[rows, feature[node]] <= threshold[node], left[node], right[node])
    return probability[node]


def grown_probabilities(rows: DataFrame, trees: Mapping[int, Sequence[tuple[int, list[tuple]]]], key: str = "ensemble") -> DataFrame:
    """Like :func:`member_probabilities`, for ensembles that the driver has just grown: (depth, nodes) of each member, by key.

    A batch of rows goes down a whole tree at once, which is much faster where rows meet many trees.
    """
    packed = {}
    for k, members in trees.items():
        packed[k] = []
        for depth, nodes in members:
            feature, threshold, left, right, n, n_pos = zip(*nodes)
            # Leaves lead to themselves.
            ways = [np.array([i if way < 0 else way for i, way in enumerate(side)], dtype=np.int32) for side in (left, right)]
            split = np.array([f or 0 for f in feature], dtype=np.int32), np.array([0.0 if t is None else t for t in threshold])
            packed[k].append(((*split, *ways, (np.array(n_pos) + 1.0) / (np.array(n) + 2.0)), depth))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for k, members in packed.items():
                probs = np.stack([_leaf_probabilities(x, *m) for m in members], axis=1)
                ends = np.arange(0, probs.size + 1, len(members), dtype=np.int32)
                added = pa.array(np.full(len(x), k, dtype=np.int32)), pa.ListArray.from_arrays(ends, probs.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, key, "probs"])

    added = [T.StructField(key, T.IntegerType()), T.StructField("probs", T.ArrayType(T.DoubleType()))]
    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, *added]))


def aggregate_scores(df: DataFrame, aggregation: str | None = None, agg_col: str = "aggregation") -> DataFrame:
    """Adds ``score`` and ``prediction`` from ``probs``.

    With ``aggregation`` given ('vote' or 'mean') it applies to every row;
    otherwise the per-row column ``agg_col`` names it.
    """
    probs = F.col("probs")
    if aggregation is not None:
        name = aggregation.strip().lower()
        if name == "vote":
            return df.withColumn("score", vote_score(probs)).withColumn("prediction", vote_prediction(probs))
        if name == "mean":
            return df.withColumn("score", mean_score(probs)).withColumn("prediction", mean_prediction(probs))
        raise ValueError(f"unknown aggregation {aggregation!r}; expected 'vote' or 'mean'")
    agg = normalize_name(F.col(agg_col))
    return df.withColumn(
        "score", F.when(agg == "vote", vote_score(probs)).when(agg == "mean", mean_score(probs))
    ).withColumn(
        "prediction",
        F.when(agg == "vote", vote_prediction(probs)).when(agg == "mean", mean_prediction(probs)),
    )


def majority_vote(df: DataFrame) -> DataFrame:
    """Adds votes, score and prediction by majority vote over ``probs``."""
    probs = F.col("probs")
    return df.withColumn("votes", votes(probs)).withColumn("score", vote_score(probs)).withColumn(
        "prediction", vote_prediction(probs)
    )


def mean_probability(df: DataFrame) -> DataFrame:
    """Adds score and prediction by mean probability over ``probs``."""
    probs = F.col("probs")
    return df.withColumn("score", mean_score(probs)).withColumn("prediction", mean_prediction(probs))
