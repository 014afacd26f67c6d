"""Contiguous shards of nearly equal bytes, cut from one running total over all documents.

Documents are put in the order of their text's hash, which mixes sources and lays equal texts side by side. Every
partition of that order counts its own bytes. The partitions' totals, summed up, turn these counts into places in the
whole corpus, and the corpus is cut at equal distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from treevote.session import new_output_dir

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16

_ADDED = ("size", "shard", "slot")


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the partition's number and the bytes and rows that stand before each row in it."""
    block, size_before, rows_before = TaskContext.get().partitionId(), 0, 0
    for rows in batches:
        sizes = rows.column("size").to_numpy()
        ends = size_before + np.cumsum(sizes)
        number = np.arange(rows_before, rows_before + len(sizes))
        added = [np.full(len(sizes), block), ends - sizes, number]
        yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("size"), *map(pa.array, added)], names=["row", "size", "block", "size_before", "rows_before"])
        if len(sizes):
            size_before, rows_before = int(ends[-1]), rows_before + len(sizes)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """docs with size (UTF-8 bytes of the text and RECORD_BYTES), shard (0 to shards - 1) and slot (place in the shard, from 0).

    docs: doc_id, text and any other columns; columns named like the new ones are replaced. A row goes to the shard
    in which its middle byte lies, so a shard differs from the mean by no more than the largest row, and a row larger
    than a shard may leave the next shard empty. Equal texts share a shard unless a cut falls among them, so no group of
    copies is too large. A null text has no bytes. Shards do not depend on how docs is partitioned; only rows
    that are equal in doc_id and text may swap places.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    row = F.struct(*[c for c in docs.columns if c not in _ADDED])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    order = ("hash", "row.doc_id")
    placed = docs.select(row.alias("row"), size.alias("size"), F.xxhash64("text").alias("hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    counts = [StructField(c, LongType()) for c in ("size", "block", "size_before", "rows_before")]
    folder = new_output_dir(docs.sparkSession, "shards")
    placed.select("row", "size").mapInArrow(_count_up, StructType([placed.schema["row"], *counts])).write.parquet(folder)
    placed = docs.sparkSession.read.parquet(folder)

    # One row for each partition.
    totals = placed.groupBy("block").agg(F.max(F.col("size_before") + F.col("size")), F.count(F.lit(1))).orderBy("block").collect()
    sizes, rows = (np.cumsum([0, *(t[k] for t in totals)]).tolist() for k in (1, 2))
    starts = docs.sparkSession.createDataFrame([(t.block, s, r) for t, s, r in zip(totals, sizes, rows)], "block long, block_size long, block_rows long")
    middle = 2 * (F.col("block_size") + F.col("size_before")) + F.col("size")
    shard = F.floor(middle * shards / F.lit(max(1, 2 * sizes[-1]))).cast("int")
    placed = placed.join(F.broadcast(starts), "block").select("row", "size", F.least(shard, F.lit(shards - 1)).alias("shard"), (F.col("block_rows") + F.col("rows_before")).alias("number"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row.*", "size", "shard", (F.col("number") - F.col("first")).alias("slot"))
