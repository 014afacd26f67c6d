"""Session helpers: where durable intermediate and output tables go.

Jobs that cut lineage or write their own tables use the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
Nothing here invents a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_WORK_DIR_KEY = "treevote.work.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` when set; otherwise the parent of a
    checkpoint directory set on the context, or else the SQL warehouse
    directory, which a cluster also keeps on shared storage. The checkpoint
    directory of the context is pointed at the same place when it is unset.
    """
    known = spark.conf.get(_WORK_DIR_KEY, None)
    if known:
        return known
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if conf_dir:
        root = conf_dir.rstrip("/")
    elif current is not None:
        # setCheckpointDir appends a unique child folder; its parent is the shared root.
        root = current.rstrip("/").rsplit("/", 1)[0]
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/treevote-work"
    if current is None:
        sc.setCheckpointDir(f"{root}/checkpoints")
    spark.conf.set(_WORK_DIR_KEY, root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work directory for one run of a job."""
    return f"{work_dir(spark)}/treevote-out/{name}-{uuid.uuid4().hex[:12]}"


def shared_table(spark: SparkSession, name: str) -> str:
    """The one place under the work directory of a table that all runs add to."""
    return f"{work_dir(spark)}/treevote-out/{name}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    return spark.read.parquet(table_path(data_dir, table))
