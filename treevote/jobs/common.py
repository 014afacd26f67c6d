"""Loading the standard inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treevote.session import read_table
from treevote.sources.collisions import ExampleSet, load_examples


def collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions")


def examples(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> ExampleSet:
    """The numbered example set of a data folder, optionally as loaded by ``as_of``."""
    raw = collisions(spark, data_dir)
    if as_of is not None:
        raw = raw.where(F.col("loaded_at") <= F.lit(as_of))
    return load_examples(raw)


def configs(spark: SparkSession, data_dir: str, grid: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "ensemble_configs")
    return df if grid is None else df.where(F.col("grid") == grid)
