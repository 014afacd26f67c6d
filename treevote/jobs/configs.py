"""Jobs over the experiment settings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treevote.jobs import common
from treevote.session import new_output_dir
from treevote.sources import configs


def normalize_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised settings with validity and reason; invalid ones are also quarantined."""
    norm = configs.normalize(common.configs(spark, data_dir)).persist()
    norm.where(~F.col("valid")).write.mode("overwrite").parquet(new_output_dir(spark, "config_quarantine"))
    return norm
