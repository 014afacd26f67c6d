"""Profiles of features and labels.

All of them unpivot the 28 feature columns into (feature, value) rows and
aggregate per feature with partially aggregable functions, so a feature with
all n values still costs one map-side combine per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.schema import FEATURES

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def unpivot_features(df: DataFrame, features: list[str] = FEATURES, keep: list[str] = ()) -> DataFrame:
    """One row per (row, feature): kept columns, feature, value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*keep, F.inline(pairs))


def unpivot_array(df: DataFrame, features: list[str] = FEATURES, col: str = "features") -> DataFrame:
    """Like :func:`unpivot_features` for a packed feature array."""
    names = F.array(*[F.lit(f) for f in features])
    return df.select(F.posexplode(col).alias("_i", "value")).select(
        F.element_at(names, F.col("_i") + 1).alias("feature"), "value"
    )


def feature_summary(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: values (non-null, non-NaN), nulls, nans, min, max, mean, stddev."""
    long = unpivot_features(df, features)
    v = F.col("value")
    good = F.when(v.isNotNull() & ~F.isnan(v), v)
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return (
        long.groupBy("feature")
        .agg(
            F.count(good).alias("values"),
            F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"),
            F.sum(F.when(v.isNotNull() & F.isnan(v), 1).otherwise(0)).cast("bigint").alias("nans"),
            F.min(good).alias("min"),
            F.max(good).alias("max"),
            F.avg(good).alias("mean"),
            F.stddev_samp(good).alias("stddev"),
        )
        .withColumn("_o", F.element_at(order, F.col("feature")))
        .orderBy("_o")
        .drop("_o")
    )


def approx_quantiles(
    examples: DataFrame,
    probabilities: list[float] = DECILES,
    features: list[str] = FEATURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of every feature: feature, p, value.

    Values are present in the data; the rank error is at most n / accuracy.
    """
    long = unpivot_array(examples, features)
    qs = F.percentile_approx("value", probabilities, accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        long.groupBy("feature")
        .agg(qs.alias("_q"))
        .select("feature", F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))))
        .select("feature", F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))
    )


def label_balance(examples: DataFrame, by: str = "run_id") -> DataFrame:
    """Examples, positives and their shares per group; share_of_all is over all examples."""
    per = examples.groupBy(by).agg(
        F.count(F.lit(1)).alias("examples"), F.sum("label").cast("bigint").alias("positives")
    )
    total = examples.agg(F.count(F.lit(1)).alias("_all"))
    return (
        per.withColumn("_g", F.lit(0))
        .join(F.broadcast(total.withColumn("_g", F.lit(0))), "_g")
        .select(
            by,
            "examples",
            "positives",
            (F.col("positives") / F.col("examples")).alias("positive_share"),
            (F.col("examples") / F.col("_all")).alias("share_of_all"),
        )
    )


def shard_balance(assigned: DataFrame) -> DataFrame:
    """Rows and positives per member of an assignment, flagging one-class shards."""
    return assigned.groupBy("model_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.col("copies") * F.col("label")).cast("bigint").alias("positives"),
    ).select(
        "model_id",
        "rows",
        "positives",
        (F.col("positives") / F.col("rows")).alias("positive_share"),
        ((F.col("positives") == 0) | (F.col("positives") == F.col("rows"))).alias("one_class"),
    )
