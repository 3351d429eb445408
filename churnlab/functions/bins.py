"""Binning expressions.

Two kinds of decile appear in retention reports and neither is ``ntile``:

* rank bins: for 1-based rank r of n rows, ``max(0, ceil((r-1)*q/(n-1)) - 1)``,
  and 0 when n is 1;
* value bins: interpolated quantile edges with duplicates dropped, closed on the
  right, so tied values share a bin and fewer than q bins may result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_bin(rank: Column, n: Column, q: int = 10) -> Column:
    """Equal-count bin of a 1-based rank, in integer arithmetic."""
    ceil_part = F.floor(((rank - 1) * q + n - 2) / (n - 1)).cast("long")
    return (F.when(n <= 1, F.lit(0))
            .otherwise(F.greatest(F.lit(0), ceil_part - 1))).cast("int")


def quantile_levels(q: int) -> list[float]:
    return [i / q for i in range(q + 1)]


def value_bin(value: Column, edges: Column) -> Column:
    """0-based bin of ``value`` given ascending distinct ``edges`` (an array).

    Bins are (e_i, e_{i+1}], the first also holding e_0.  Implemented as the
    number of interior edges strictly below the value, which needs no sort.
    """
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    below = F.aggregate(interior, F.lit(0),
                        lambda acc, e: acc + F.when(value > e, 1).otherwise(0))
    return F.when(value.isNull(), F.lit(None)).otherwise(below).cast("int")


def distinct_sorted_edges(quantiles: Column) -> Column:
    """Duplicates dropped from an ascending array of quantile edges."""
    return F.array_sort(F.array_distinct(quantiles))
