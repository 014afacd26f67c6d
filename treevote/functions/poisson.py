"""Inverse-CDF Poisson draws as a Column expression.

A Poisson(mean) count is the number of cut points ``floor(2^32 * CDF(k))``
(k = 0, 1, ...) that are <= a uniform 32-bit hash. The cut points depend only
on the mean, so they are computed once on the driver (in log space, which is
stable for large means) and shipped as a literal array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32


def cut_points(mean: float) -> list[int]:
    """Cut points of the Poisson(mean) CDF on the 32-bit integer scale."""
    if not (mean > 0) or math.isinf(mean):
        raise ValueError(f"Poisson mean must be a positive finite number, got {mean}")
    points: list[int] = []
    log_mean = math.log(mean)
    cdf = 0.0
    k = 0
    while True:
        log_pmf = -mean + k * log_mean - math.lgamma(k + 1)
        cdf += math.exp(log_pmf)
        cut = math.floor(min(cdf, 1.0) * _TWO_32)
        if cut >= _TWO_32:
            break
        points.append(cut)
        # Past the mode, stop once the remaining tail is below one hash step.
        if k > mean and (1.0 - cdf) * _TWO_32 < 1.0:
            break
        k += 1
        if k > mean + 40 * math.sqrt(mean) + 100:
            break
    return points


def poisson_count(h32: Column, mean: float) -> Column:
    """Poisson(mean) draw from an unsigned 32-bit hash column."""
    cuts = F.array(*[F.lit(c).cast("bigint") for c in cut_points(mean)])
    # A lambda's body is computed for every element, so the hash comes in as a variable, computed once.
    counts = F.transform(F.array(h32), lambda h: F.size(F.filter(cuts, lambda c: c <= h)))
    return F.element_at(counts, 1).cast("int")
