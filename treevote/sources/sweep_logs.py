"""Parsing the standard output of timed sweep and baseline runs.

Lines of interest hold space-separated ``key=value`` pairs after a tag:

* ``RESULT label=... numModels=... maxDepth=... maxNodes=... sampling=...
  aggregation=... trainRows=... testRows=... accuracy=... auc=...``
* ``SCALING label=... mode=... trainRows=... sweepSize=... trainingPasses=...
  elapsedSeconds=...``
* ``RESULT model=... trainSeconds=... accuracy=... auc=...`` (baselines)

A result line that lacks a key or holds an incomplete number is dropped; a
line cut inside its last number is kept as written. Identical lines of one
file count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A complete number: digits, then optionally a point and at least one digit.
NUMBER = r"^[0-9]+([.][0-9]+)?$"
RESULT_TAG = "RESULT label="
SCALING_TAG = "SCALING label="
BASELINE_TAG = "RESULT model="

# Spellings in the logs and their normalised names.
SAMPLING_DISJOINT = "Disjoint"
SAMPLED_FRACTION = r"^SampledFraction\(([0-9]+([.][0-9]+)?)\)$"
AGGREGATION_NAMES = {"MajorityVote": "vote", "MeanProbability": "mean"}

RESULT_KEYS = [
    "label", "numModels", "maxDepth", "maxNodes", "sampling", "aggregation",
    "trainRows", "testRows", "accuracy", "auc",
]
RESULT_NUMBERS = ["numModels", "maxDepth", "maxNodes", "trainRows", "testRows", "accuracy", "auc"]


def value(key: str, line: Column | None = None) -> Column:
    """The value of ``key=`` in a line, or NULL when the key is absent."""
    line = F.col("line") if line is None else line
    v = F.regexp_extract(line, rf"(?:^| ){key}=([^ ]*)", 1)
    has = line.rlike(rf"(?:^| ){key}=")
    return F.when(has, v)


def distinct_lines(logs: DataFrame, tag: str) -> DataFrame:
    """Lines starting with ``tag``, identical lines of one file once."""
    return logs.where(F.col("line").startswith(tag)).dropDuplicates(["log_file", "line"])


def run_label_of_file(path: Column | None = None) -> Column:
    """LABEL of a ``logs/LABEL/stdout.log`` path."""
    path = F.col("log_file") if path is None else path
    return F.regexp_extract(path, r"logs/([^/]+)/", 1)


def series_of(label: Column) -> Column:
    """A run label up to its first '-'."""
    return F.substring_index(label, "-", 1)


def parse_results(logs: DataFrame) -> DataFrame:
    """Typed sweep results, one row per remaining RESULT line."""
    lines = distinct_lines(logs, RESULT_TAG)
    vals = {k: value(k) for k in RESULT_KEYS}
    complete = F.lit(True)
    for k in RESULT_KEYS:
        complete = complete & vals[k].isNotNull()
    for k in RESULT_NUMBERS:
        complete = complete & vals[k].rlike(NUMBER)
    samp = vals["sampling"]
    frac = F.regexp_extract(samp, SAMPLED_FRACTION, 1)
    sampling = F.when(samp == SAMPLING_DISJOINT, "disjoint").when(samp.rlike(SAMPLED_FRACTION), "bagged")
    aggregation = F.when(vals["aggregation"] == "MajorityVote", "vote").when(
        vals["aggregation"] == "MeanProbability", "mean"
    )
    parsed = lines.where(complete).select(
        vals["label"].alias("run_label"),
        vals["numModels"].cast("double").cast("int").alias("num_models"),
        vals["maxDepth"].cast("double").cast("int").alias("max_depth"),
        vals["maxNodes"].cast("double").cast("int").alias("max_nodes"),
        sampling.alias("sampling"),
        F.when(sampling == "bagged", frac.cast("double")).alias("fraction"),
        aggregation.alias("aggregation"),
        vals["trainRows"].cast("double").cast("bigint").alias("train_rows"),
        vals["testRows"].cast("double").cast("bigint").alias("test_rows"),
        vals["accuracy"].cast("double").alias("accuracy"),
        vals["auc"].cast("double").alias("auc"),
    )
    return parsed.where(F.col("sampling").isNotNull() & F.col("aggregation").isNotNull())


def parse_scaling(logs: DataFrame) -> DataFrame:
    """One row per SCALING line: run_label, mode, train_rows, sweep_size, training_passes, elapsed_seconds."""
    lines = distinct_lines(logs, SCALING_TAG)
    return lines.select(
        value("label").alias("run_label"),
        value("mode").alias("mode"),
        value("trainRows").try_cast("bigint").alias("train_rows"),
        value("sweepSize").try_cast("int").alias("sweep_size"),
        value("trainingPasses").try_cast("int").alias("training_passes"),
        value("elapsedSeconds").try_cast("double").alias("elapsed_seconds"),
    ).dropDuplicates(["run_label"])


def parse_baselines(logs: DataFrame) -> DataFrame:
    """Baseline results: series, model, train_seconds, accuracy, auc."""
    lines = distinct_lines(logs, BASELINE_TAG)
    return lines.select(
        series_of(run_label_of_file()).alias("series"),
        value("model").alias("model"),
        value("trainSeconds").try_cast("double").alias("train_seconds"),
        value("accuracy").try_cast("double").alias("accuracy"),
        value("auc").try_cast("double").alias("auc"),
        "log_file",
    )
