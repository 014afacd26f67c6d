"""Accuracy and exact ROC AUC, grouped, from one score histogram.

Rows are first reduced to a histogram: per group and distinct score, the
number of positives and negatives. Exact AUC with half credit for ties is
``sum(pos * (neg_below + neg / 2)) / (P * N)``. The running count
``neg_below`` is taken in two levels so that no task ever sorts a whole group:
scores fall into monotone buckets, bucket totals are turned into offsets over
the (small) bucket table, and ranks inside each bucket finish the sum.

Accuracy reads a score of at least 0.5 as signal. Undefined metrics are NULL:
accuracy and AUC with no rows, AUC with one class only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treevote.functions.trees import value_bin

_BUCKETS_PER_UNIT = 1024


def score_histogram(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """Per group and distinct score: pos and neg counts."""
    y = F.col(label).cast("long")
    return scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")
    )


def with_sums_below(hist: DataFrame, by: Sequence[str], cols: Sequence[str], order: str = "score") -> DataFrame:
    """Adds ``<col>_below``: the sum of ``col`` over the group's rows with smaller ``order``.

    ``hist`` must be unique per (by, order).
    """
    by = list(by)
    keyed = hist.withColumn("_bk", value_bin(F.col(order), _BUCKETS_PER_UNIT))
    totals = keyed.groupBy(*by, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    inside = Window.partitionBy(*by, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.join(offsets, [*by, "_bk"])
    for c in cols:
        out = out.withColumn(f"{c}_below", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.drop("_bk", *[f"_o_{c}" for c in cols])


def metrics_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """test_count, accuracy and auc per group from a score histogram."""
    by = list(by)
    below = with_sums_below(hist, by, ["neg"])
    pos = F.col("pos").cast("double")
    per = below.groupBy(*by).agg(
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(pos * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2.0)).alias("_u"),
        F.sum(F.when(F.col("score") >= 0.5, F.col("pos")).otherwise(F.col("neg"))).alias("_c"),
    )
    count = F.coalesce(F.col("_p") + F.col("_n"), F.lit(0)).cast("bigint")
    return per.select(
        *by,
        count.alias("test_count"),
        F.when(count > 0, F.col("_c") / count).alias("accuracy"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n"))).alias(
            "auc"
        ),
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Row count, accuracy and exact ROC AUC of ``score`` against a 0/1 ``label``.

    With ``groups`` (a frame of the ``by`` keys) every group appears, with a
    count of 0 and NULL metrics when it has no rows. Without ``by`` the
    result is one row, also when there are no rows.
    """
    by = list(by)
    result = metrics_from_histogram(score_histogram(scored, by, score, label), by)
    if not by:
        return result
    if groups is not None:
        result = groups.select(*by).distinct().join(result, by, "left").withColumn(
            "test_count", F.coalesce(F.col("test_count"), F.lit(0)).cast("bigint")
        )
    return result


def accuracy(scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """Share of rows where (score >= 0.5) equals the label, with the row count."""
    y = F.col(label).cast("int")
    hit = F.when((F.col(score) >= 0.5).cast("int") == y, 1).otherwise(0)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_count"),
        F.try_divide(F.sum(hit), F.count(F.lit(1))).alias("accuracy"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    return evaluate(scored, by, score, label).select(*by, "auc")


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """tp, fp, tn, fn with a row called signal when score >= 0.5."""
    sig = F.col(score) >= 0.5
    pos = F.col(label) == 1
    def c(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return scored.groupBy(*by).agg(
        c(sig & pos).alias("tp"), c(sig & ~pos).alias("fp"), c(~sig & ~pos).alias("tn"), c(~sig & pos).alias("fn")
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """One point per group and distinct score t: tpr, fpr (shares with score >= t) and rows at t."""
    by = list(by)
    hist = score_histogram(scored, by, score, label)
    below = with_sums_below(hist, by, ["pos", "neg"])
    totals = hist.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    if by:
        joined = below.join(totals, by)
    else:
        joined = below.withColumn("_g", F.lit(0)).join(F.broadcast(totals.withColumn("_g", F.lit(0))), "_g")
    return joined.select(
        *by,
        F.col("score").alias("threshold"),
        F.when(F.col("_P") > 0, (F.col("_P") - F.col("pos_below")) / F.col("_P")).alias("tpr"),
        F.when(F.col("_N") > 0, (F.col("_N") - F.col("neg_below")) / F.col("_N")).alias("fpr"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("rows"),
    )


def compare_auc(scored: DataFrame, key: str = "config_id", row: str = "row_id") -> DataFrame:
    """Which scorers differ in AUC by more than chance, for every pair of them on the rows that both scored.

    scored: key of the scorer, row, label (0 or 1) and score, one row per scorer and row. A positive's place is the share of
    negatives scored lower, a negative's the share of positives scored higher, ties counting half; the mean place of the
    positives is the AUC. As both scorers see the same rows, the error of the difference comes from how far places move
    between them (DeLong's estimate).

    Returns config_a < config_b (keys of the two), positives, negatives, auc_a, auc_b, std_error and differs (by more
    than 1.96 standard errors), for pairs with at least two rows of each class.
    """
    pair = ["config_a", "config_b"]
    a, b = (
        scored.select(F.col(key).alias(f"config_{x}"), F.col(row).alias("row"), F.col("label").cast("int").alias("label"), F.col("score").alias(f"score_{x}"))
        for x in "ab"
    )
    rows = a.join(b, ["row", "label"]).where("config_a < config_b")
    totals = rows.groupBy(*pair).agg(F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives"))
    placed = rows.join(totals.where("positives >= 2 AND negatives >= 2"), pair)
    for x in "ab":
        below = with_sums_below(score_histogram(rows, pair, f"score_{x}"), pair, ["pos", "neg"]).withColumnRenamed("score", f"score_{x}")
        of_positive = (F.col("neg_below") + F.col("neg") / 2) / F.col("negatives")
        of_negative = (F.col("positives") - F.col("pos_below") - F.col("pos") / 2) / F.col("positives")
        placed = placed.join(below, [*pair, f"score_{x}"]).withColumn(f"place_{x}", F.when(F.col("label") == 1, of_positive).otherwise(of_negative))
        placed = placed.drop("pos", "neg", "pos_below", "neg_below")
    moved, positive = F.col("place_b") - F.col("place_a"), F.col("label") == 1
    found = placed.groupBy(*pair, "positives", "negatives").agg(
        *[F.avg(F.when(positive, F.col(f"place_{x}"))).alias(f"auc_{x}") for x in "ab"],
        F.sqrt(
            F.var_samp(F.when(positive, moved)) / F.col("positives") + F.var_samp(F.when(~positive, moved)) / F.col("negatives")
        ).alias("std_error"),
    )
    return found.withColumn("differs", F.abs(F.col("auc_b") - F.col("auc_a")) > 1.96 * F.col("std_error"))
