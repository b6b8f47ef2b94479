"""Exact quantiles with linear interpolation (position p*(n-1) of the sorted values).

One pass sketches each column, which brackets every wanted rank between two
values.  A second pass counts the rows up to each bracket and sorts only the
values inside, fewer than one in 10,000 of a large column.  Both passes are
partially aggregated, so no task holds a column, whatever its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketched rank is off by at most one row in this many.
ACCURACY = 100_000
#: How far a bracket may reach from its quantile, as shares of all rows.
MARGINS = (3 / ACCURACY, 0.001, 0.01, 1.0)


def _interpolated(position: float, low: float, high: float) -> float:
    """Value at a fractional rank, weighted as Spark's ``percentile`` weights it."""
    return low if low == high else (math.ceil(position) - position) * low + (position - math.floor(position)) * high


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column over its non-null values; None without values."""
    values = [F.col(c).cast("double") for c in columns]
    reach = {(p, m, side): min(1.0, max(0.0, p + side * m)) for p in probs for m in MARGINS for side in (-1, 1)}
    shares = sorted(set(reach.values()))
    sketch = df.agg(*[F.struct(F.count(v), F.percentile_approx(v, shares, ACCURACY)).alias(f"c{i}") for i, v in enumerate(values)]).first()

    brackets = {}
    for i, (n, found) in enumerate(sketch):
        if n:
            margin = next((m for m in MARGINS if m >= 2 / ACCURACY + 2 / n), 1.0)
            for j, p in enumerate(probs):
                brackets[i, j] = tuple(found[shares.index(reach[p, margin, side])] for side in (-1, 1))
    out = {c: [None] * len(probs) for c in columns}
    if not brackets:
        return out
    inside = df.agg(*[F.struct(F.count(F.when(values[i] <= low, 1)), F.sort_array(F.collect_list(F.when((values[i] > low) & (values[i] < high), values[i]))))
                      .alias(f"b{i}_{j}") for (i, j), (low, high) in brackets.items()]).first()
    for ((i, j), (low, high)), (below, between) in zip(brackets.items(), inside, strict=True):
        position = probs[j] * (sketch[i][0] - 1)
        ends = [low if r < below else between[r - below] if r - below < len(between) else high for r in (math.floor(position), math.ceil(position))]
        out[columns[i]][j] = _interpolated(position, *ends)
    return out
