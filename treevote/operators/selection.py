"""Choosing the members of an ensemble that vote as well as all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_members(rows: DataFrame, key: str = "config_id") -> DataFrame:
    """The order in which members are worth adding to a vote, and how well the first k of them then vote.

    rows: the key of an ensemble, label (0 or 1), probs (one per member, equally many for all rows of a key) and chooses
    (whether the row helps to choose, or only tests). Starting from none, each step adds the member with which the vote gets
    most choosing rows right; ties go to the lowest position. k members predict 1 when at least k/2 have p >= 0.5.

    Returns key, step (from 1), member (position in probs), choose_accuracy and test_accuracy (null without such rows).
    Rows with equal votes are counted once and for all, so a step reads vote patterns instead of rows. Only the member that
    each ensemble adds reaches the driver.
    """
    spark = rows.sparkSession
    votes = F.transform("probs", lambda p: (p >= 0.5).cast("int")).alias("votes")
    patterns = rows.select(key, "label", "chooses", votes).groupBy(key, "label", "chooses", "votes").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        sizes = {r[key]: r["size"] for r in patterns.groupBy(key).agg(F.max(F.size("votes")).alias("size")).collect()}
        chosen: dict[int, list[int]] = {k: [] for k in sizes}
        schema = f"`{key}` {dict(rows.dtypes)[key]}, members array<int>"
        for step in range(1, max(sizes.values(), default=0) + 1):
            open_sets = spark.createDataFrame([(k, m) for k, m in chosen.items() if sizes[k] >= step], schema)
            in_favour = F.aggregate("members", F.lit(0), lambda total, m: total + F.get("votes", m))
            candidates = (
                patterns.join(F.broadcast(open_sets), key)
                .select(key, "label", "chooses", "n", "members", in_favour.alias("in_favour"), F.posexplode("votes").alias("member", "vote"))
                .where(~F.array_contains("members", F.col("member")))
            )
            is_right = (2 * (F.col("in_favour") + F.col("vote")) >= step) == (F.col("label") == 1)
            right = candidates.groupBy(key, "member").agg(F.sum(F.when(is_right & F.col("chooses"), F.col("n")).otherwise(0)).alias("right"))
            best = right.groupBy(key).agg(F.max(F.struct("right", (-F.col("member")).alias("low"))).alias("best"))
            for r in best.collect():
                chosen[r[key]].append(-r["best"]["low"])
        orders = spark.createDataFrame(list(chosen.items()), schema)
        steps = patterns.join(F.broadcast(orders), key).select("*", F.posexplode("members").alias("before", "member"))
        ahead = F.aggregate(F.slice("members", F.lit(1), F.col("before") + 1), F.lit(0), lambda total, m: total + F.get("votes", m))
        steps = steps.withColumn("right", (2 * ahead >= F.col("before") + 1) == (F.col("label") == 1))

        def accuracy(part):
            return F.try_divide(F.sum(F.when(part & F.col("right"), F.col("n")).when(part, 0)), F.sum(F.when(part, F.col("n"))))

        measured = steps.groupBy(key, (F.col("before") + 1).alias("step"), "member").agg(
            accuracy(F.col("chooses")).alias("choose_accuracy"), accuracy(~F.col("chooses")).alias("test_accuracy")
        )
        # One small row per member, kept so that the patterns can be let go.
        return spark.createDataFrame(measured.collect(), measured.schema)
    finally:
        patterns.unpersist()
