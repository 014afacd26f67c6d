"""Dense zero-based positions in a global order, without a one-task window.

An unpartitioned ``row_number()`` pulls every row into a single task. Instead
rows are grouped into blocks that are contiguous in the order (a monotone
coarsening of the ordering key); block sizes are counted, turned into offsets
over the small table of blocks, and broadcast back; each row's position is its
block's offset plus its rank inside the block. Every step is partitioned, and
the result depends only on the data, never on file or partition layout.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per block: large enough to keep the offsets table small, small
# enough for one task to rank several wide blocks in little memory.
DEFAULT_BLOCK_ROWS = 1 << 15


def with_block_index(
    df: DataFrame,
    block: list[Column],
    order: list[str],
    out_col: str = "row_id",
) -> DataFrame:
    """Position of each row by ``block`` then ``order``.

    ``block`` must be a coarsening of the ordering: every row of an earlier
    block precedes every row of a later one. ``order`` must be unique.
    """
    names = [f"_blk{i}" for i in range(len(block))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(block, names)])
    sizes = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_cnt"))
    # The block table has one row per block, so this ordered window is small.
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *names, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    in_block = Window.partitionBy(*names).orderBy(*order)
    return (
        keyed.join(F.broadcast(offsets), names)
        .withColumn(out_col, (F.col("_off") + F.row_number().over(in_block) - 1).cast("bigint"))
        .drop("_off", *names)
    )


def with_key_blocks(df: DataFrame, key: str, out_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds the number of a row's block: ranges of an integer key that hold about ``block_rows`` rows each.

    The borders are quantiles of the key, so outlying keys and gaps do not make blocks uneven. Rows are dealt by block to as
    many partitions as there are blocks, so a task's share does not grow with the table.
    """
    blocks = math.ceil(df.count() / block_rows)
    borders = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        borders = df.agg(F.percentile_approx(key, shares, 10 * blocks)).first()[0] or []
    splits = sorted({float(b) for b in borders})
    if not splits:
        return df.withColumn(out_col, F.lit(0)).repartition(1)
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_key", outputCol="_bucket", handleInvalid="keep")
    found = bucketizer.transform(df.withColumn("_key", F.col(key).cast("double")))
    return found.withColumn(out_col, F.col("_bucket").cast("int")).drop("_key", "_bucket").repartition(len(splits) + 1, out_col)


def with_dense_index(
    df: DataFrame,
    order_col: str,
    out_col: str = "row_id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """0-based rank of a unique integer ``order_col``.

    Blocks are ranges of the key that hold about ``block_rows`` rows each.
    """
    keyed = with_key_blocks(df, order_col, "_range", block_rows)
    return with_block_index(keyed, [F.col("_range")], [order_col], out_col).drop("_range")
