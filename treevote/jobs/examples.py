"""Jobs that ingest raw inputs and prepare, profile and split examples."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treevote.jobs import common
from treevote.operators import profiling, sampling
from treevote.plans import ingest
from treevote.session import new_output_dir, read_table
from treevote.sources import collisions as coll
from treevote.sources import csv_lines

# Snapshot time of the as-of rebuild.
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


# --- raw CSV lines ---------------------------------------------------------

def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines to train/test Parquet with the tail tenth held out.

    Writes train, test and the quarantine of rejected lines under a fresh
    output folder and returns the numbered rows (row_id, split, label, f1..f28).
    """
    lines = read_table(spark, data_dir, "csv_lines")
    rows, _report = ingest.csv_to_parquet(lines, new_output_dir(spark, "csv_to_parquet"))
    return rows


def csv_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every raw CSV line: ok, or the first reason it is skipped or rejected."""
    return csv_lines.check_lines(read_table(spark, data_dir, "csv_lines"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank, non-header CSV line parsed by position, bad fields as NULL."""
    return csv_lines.scan_lines(read_table(spark, data_dir, "csv_lines"))


# --- examples --------------------------------------------------------------

def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered examples: row_id, event_id, run_id, features, label.

    Rows failing validation are written to a quarantine table with their reason.
    """
    raw = common.collisions(spark, data_dir)
    coll.quarantine(raw).write.mode("overwrite").parquet(new_output_dir(spark, "example_quarantine"))
    ex = coll.load_examples(raw)
    return ex.df.select("row_id", "event_id", "run_id", "features", "label")


def example_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct collision rows that cannot serve as examples, with the first reason."""
    return coll.quarantine(common.collisions(spark, data_dir))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based position of every distinct collision row in event_id order."""
    return coll.numbered_rows(common.collisions(spark, data_dir)).select("event_id", "row_id")


def tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and split of every example; the last tenth is the test set."""
    ex = common.examples(spark, data_dir)
    return ex.df.select("row_id", ex.split_col().alias("split"))


def vector_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train examples as MLlib input: row_id, dense feature vector, double label."""
    ex = common.examples(spark, data_dir)
    return ex.train().select(
        "row_id", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature over distinct collision rows: value, null and NaN counts, range, mean, stddev."""
    return profiling.feature_summary(coll.distinct_rows(common.collisions(spark, data_dir)))


def example_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw collisions to train and test, as one row."""
    raw = common.collisions(spark, data_dir)
    raw_rows = raw.count()
    distinct = coll.distinct_rows(raw).count()
    ex = coll.load_examples(raw)
    row = (raw_rows, distinct, ex.n, distinct - ex.n, ex.train_count, ex.test_size)
    ex.unpersist()
    return spark.createDataFrame(
        [row],
        "raw_rows bigint, distinct_rows bigint, examples bigint, quarantined bigint, "
        "train_rows bigint, test_rows bigint",
    )


def examples_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example set and split as loaded by the snapshot time; written as its own pair."""
    ex = common.examples(spark, data_dir, as_of=AS_OF)
    ingest.write_split(ex, new_output_dir(spark, "examples_as_of"))
    return ex.df.select("row_id", "event_id", "run_id", "loaded_at", ex.split_col().alias("split"))


def prefix_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested prefixes of n/100, n/10 and n examples, each with its tail held out."""
    ex = common.examples(spark, data_dir)
    sizes = [ex.n // 100, ex.n // 10, ex.n]
    return ingest.prefix_subsets(ex, sizes, new_output_dir(spark, "prefix_subsets"))


def label_balance_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples and signal share per data-taking run."""
    ex = common.examples(spark, data_dir)
    return profiling.label_balance(ex.df, "run_id")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every feature over the examples."""
    ex = common.examples(spark, data_dir)
    return profiling.approx_quantiles(ex.df)


def shard_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives of each of 10 disjoint shards, flagging one-class shards."""
    ex = common.examples(spark, data_dir)
    return profiling.shard_balance(sampling.assign_disjoint(ex.train(), 10))
