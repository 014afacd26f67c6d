"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def to_integers(vector: Column, scale: int) -> Column:
    """Each entry times scale, as double, rounded down; entries beyond the range of a long become its ends."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length, without nulls, as the rows of an array."""
    entries = pa.chunked_array([lists]) if isinstance(lists, pa.Array) else lists
    flat = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in entries.chunks)])
    return flat.reshape(len(entries), -1) if len(entries) else flat.reshape(0, 0)
