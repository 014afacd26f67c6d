"""Jobs over stored member probabilities: aggregation and evaluation per configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treevote.functions.aggregation import mean_score, vote_score, votes
from treevote.operators import metrics, scoring
from treevote.operators.selection import select_members
from treevote.session import read_table
from treevote.sources import configs as cfg
from treevote.sources import member_scores as ms

PREFIX_SIZES = (5, 10, 20)


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "member_scores"), read_table(spark, data_dir, "ensemble_configs")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, configs = _raw(spark, data_dir)
    return ms.clean(scores, configs)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows scored by their configuration's aggregation."""
    return scoring.aggregate_scores(_clean(spark, data_dir)).where(F.col("score").isNotNull())


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = _raw(spark, data_dir)
    return ms.config_ids(scores)


def accuracy_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out rows each configuration gets right, a score of 0.5 read as signal."""
    ev = metrics.evaluate(_scored(spark, data_dir), by=["config_id"], groups=_groups(spark, data_dir))
    return ev.select("config_id", "test_count", "accuracy")


def roc_auc_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each configuration, ties given half credit."""
    ev = metrics.evaluate(_scored(spark, data_dir), by=["config_id"], groups=_groups(spark, data_dir))
    return ev.select("config_id", "auc")


def evaluate_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, accuracy and exact AUC per configuration, in one pass."""
    return metrics.evaluate(_scored(spark, data_dir), by=["config_id"], groups=_groups(spark, data_dir))


def confusion_counts_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives per configuration at threshold 0.5."""
    counts = metrics.confusion_counts(_scored(spark, data_dir), by=["config_id"])
    out = _groups(spark, data_dir).join(counts, "config_id", "left")
    return out.select("config_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])


def roc_curve_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each configuration, one per distinct score."""
    return metrics.roc_curve(_scored(spark, data_dir), by=["config_id"])


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration with the highest held-out AUC (ties: accuracy, then lowest id)."""
    _, configs = _raw(spark, data_dir)
    ev = evaluate_by_config(spark, data_dir).where(F.col("auc").isNotNull())
    order = Window.orderBy(F.col("auc").desc(), F.col("accuracy").desc_nulls_last(), "config_id")
    # The ranked frame has one row per configuration, so a global order is small.
    best = ev.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    norm = cfg.normalize(configs).select("config_id", "num_models", "aggregation")
    return best.join(F.broadcast(norm), "config_id").select("config_id", "num_models", "aggregation", "accuracy", "auc")


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, vote share and predicted label of each row (a tie predicts 0)."""
    return scoring.majority_vote(_clean(spark, data_dir)).select("config_id", "row_id", "votes", "score", "prediction")


def mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean member probability of each row and its predicted label."""
    return scoring.mean_probability(_clean(spark, data_dir)).select("config_id", "row_id", "score", "prediction")


def predict_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row scored by its configuration's aggregation, label kept."""
    return _scored(spark, data_dir).select("config_id", "row_id", "label", "score", "prediction")


def vote_mean_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where voting and averaging call different classes, and tied votes, per configuration."""
    df = _clean(spark, data_dir)
    p = F.col("probs")
    v = vote_score(p) >= 0.5
    m = mean_score(p) >= 0.5
    return df.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(v != m, 1).otherwise(0)).cast("bigint").alias("disagree"),
        F.sum(F.when(2 * votes(p) == F.col("num_models"), 1).otherwise(0)).cast("bigint").alias("ties"),
    )


def prefix_vote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote metrics of the first k members, k in 5, 10, 20 up to each ensemble's size."""
    df = _clean(spark, data_dir)
    ks = F.filter(F.array(*[F.lit(k) for k in PREFIX_SIZES]), lambda k: k <= F.col("num_models"))
    sliced = df.select("config_id", "label", "probs", F.explode(ks).alias("k")).withColumn(
        "score", vote_score(F.slice("probs", 1, F.col("k")))
    )
    scores, configs = _raw(spark, data_dir)
    groups = (
        ms.config_ids(scores)
        .join(F.broadcast(configs.select("config_id", "num_models")), "config_id")
        .select("config_id", F.explode(F.filter(F.array(*[F.lit(k) for k in PREFIX_SIZES]), lambda k: k <= F.col("num_models"))).alias("k"))
    )
    return metrics.evaluate(sliced, by=["config_id", "k"], groups=groups)


def select_ensemble_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of each ensemble in the order in which they help the vote, chosen on even rows and tested on odd ones."""
    scores, configs = _raw(spark, data_dir)
    usable = ms.clean(scores.where(F.col("label").isin(0, 1)), configs)
    return select_members(usable.withColumn("chooses", F.col("row_id") % 2 == 0))


def compare_config_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of configurations on the held-out rows that both scored, and whether their AUC differs by more than chance."""
    scores, configs = _raw(spark, data_dir)
    scored = scoring.aggregate_scores(ms.clean(scores.where(F.col("label").isin(0, 1)), configs))
    return metrics.compare_auc(scored.where(F.col("score").isNotNull()))
