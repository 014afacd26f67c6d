"""A portable 32-bit row hash.

``h(a, b, ...)`` is the first 32 bits of ``md5(concat_ws(':', a, b, ...))`` read
as an unsigned integer. It depends only on the values hashed, never on how the
data is partitioned, and is easy to reproduce in other SQL engines, so random
draws made with it can be checked outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def hash32(*parts) -> Column:
    """Unsigned 32-bit hash of the given columns or literals, as bigint."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(*parts) -> Column:
    """A draw in [0, 1) derived from :func:`hash32`."""
    return hash32(*parts) / F.lit(TWO_32)
