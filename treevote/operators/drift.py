"""How far the distribution of each feature has moved from that of the training examples.

The measure is the largest gap between two cumulative shares (the Kolmogorov-Smirnov distance). Values are counted first
and then dealt by range, so no task sorts a whole feature and a value that most rows share is few rows. Running counts
come from the totals of the ranges before and the counts inside a range. The number of tasks follows from the number of
values, so a task's share does not grow with the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treevote.schema import FEATURES
from treevote.session import new_output_dir

# Feature values (rows x features) that one task counts or ranks.
TASK_VALUES = 1 << 19
_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _tasks(rows: int, features: int) -> int:
    return max(1, math.ceil(rows * features / TASK_VALUES))


def _value_counts(rows: DataFrame, group: Column, tasks: int) -> DataFrame:
    """Per part of the rows, group and feature: how often each value occurs."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)).cast("int")
    dealt = rows.select(part.alias("part"), group.alias("grp"), "features").repartitionById(tasks, "part")
    return dealt.select("part", "grp", F.posexplode("features").alias("place", "value")).groupBy("part", "grp", "place", "value").count()


def feature_drift(live: DataFrame, examples: DataFrame, by: str, features: list[str] = FEATURES) -> DataFrame:
    """Per group of live rows and feature: by, feature, events (the group's rows) and drift, from 0 to 1.

    Both frames have a column features with one complete value for each name. Rows with a null group are a group of
    their own. Without examples, drift is null. Any strictly increasing change of a feature in both frames leaves it as it is.
    """
    # Written once, so that everything below sees the same ranges.
    path = new_output_dir(live.sparkSession, "drift")
    none = F.lit(0).cast("long")
    live, examples = live.select(by, "features").persist(), examples.select("features").persist()
    try:
        n_live, n_known = live.count(), examples.count()
        seen = _value_counts(live, F.struct(by), _tasks(n_live, len(features)))
        known = _value_counts(examples, F.lit(None).cast(seen.schema["grp"].dataType), _tasks(n_known, len(features)))
        counts = seen.select("grp", "place", "value", F.col("count").alias("own"), none.alias("base")).unionAll(
            known.select("grp", "place", "value", none, "count")
        )
        ranges = _tasks(n_live + n_known, len(features))
        dealt = counts.repartitionByRange(ranges, "place", "value").withColumn("range", F.spark_partition_id())
        dealt.groupBy("range", "grp", "place", "value").agg(F.sum("own").alias("own"), F.sum("base").alias("base")).write.parquet(path)
    finally:
        live.unpersist()
        examples.unpersist()
    stored = live.sparkSession.read.parquet(path)

    group, feature = Window.partitionBy("place", "grp"), Window.partitionBy("place")
    totals = stored.groupBy("place", "range", "grp").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
    offsets = totals.select(
        "place",
        "range",
        "grp",
        F.sum("own").over(group).alias("events"),
        F.nullif(F.sum("base").over(feature), F.lit(0)).alias("examples"),
        (F.sum("own").over(group.orderBy("range")) - F.col("own")).alias("own_before"),
        F.coalesce(F.sum("base").over(feature.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)), none).alias("base_before"),
    )
    inside = Window.partitionBy("range", "place")
    running = stored.repartitionById(ranges, "range").select(
        "place",
        "range",
        "grp",
        "own",
        F.sum("own").over(Window.partitionBy("range", "place", "grp").orderBy("value").rowsBetween(*_TO_HERE)).alias("own_here"),
        F.sum("base").over(inside.orderBy("value").rangeBetween(*_TO_HERE)).alias("base_here"),
        F.sum("base").over(Window.partitionBy("range", "place", "value")).alias("same"),
    ).where("grp is not null")

    def gap(own: Column, base: Column) -> Column:
        return F.abs((F.col("own_before") + own) / F.col("events") - (F.col("base_before") + base) / F.col("examples"))

    # Between two values of a group its share stands still, so the gap is widest at one of them or just before it.
    at, before = gap(F.col("own_here"), F.col("base_here")), gap(F.col("own_here") - F.col("own"), F.col("base_here") - F.col("same"))
    widest = running.join(offsets, ["place", "range", "grp"]).groupBy("grp", "place").agg(
        F.first("events").alias("events"), F.max(F.greatest(at, before)).alias("drift")
    )
    names = F.array(*map(F.lit, features))
    return widest.select(F.col("grp")[by].alias(by), F.element_at(names, F.col("place") + 1).alias("feature"), "events", "drift")
