"""Exact quantiles with linear interpolation, computed from distributed ranks.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
task's memory.  Here values are ranked with the range-bucket scan, only the two
order statistics around each level are kept, and the interpolation
``x[lo] + (h - lo) * (x[lo+1] - x[lo])`` with ``h = (n - 1) * q`` is done on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.ordered import DEFAULT_ROWS_PER_BUCKET, asc, row_numbers


def exact_quantiles(df: DataFrame, value: str, levels: list[float],
                    groups: list[str] | None = None, tiebreak: str | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per (groups..., q) with the interpolated quantile of non-null ``value``."""
    groups = groups or []
    vals = df.select(*groups, value, *([tiebreak] if tiebreak else [])).where(
        F.col(value).isNotNull())
    # Rows with equal values are interchangeable here, so no tie-break is needed:
    # equal keys always share a range and any order among them gives the same value.
    sorts = [asc(value)] + ([asc(tiebreak)] if tiebreak else [])
    ranked = row_numbers(vals, sorts, groups, "_pos", "_n", rows_per_bucket)
    lv = F.array(*[F.lit(float(q)) for q in levels])
    needed = ranked.withColumn("q", F.explode(lv)).withColumn(
        "_h", (F.col("_n") - 1).cast("double") * F.col("q"))
    needed = needed.withColumn("_lo", F.floor("_h").cast("long") + 1).withColumn(
        "_hi", F.ceil("_h").cast("long") + 1)
    needed = needed.where((F.col("_pos") == F.col("_lo")) | (F.col("_pos") == F.col("_hi")))
    agg = needed.groupBy(*groups, "q").agg(
        F.max(F.when(F.col("_pos") == F.col("_lo"), F.col(value))).alias("_xlo"),
        F.max(F.when(F.col("_pos") == F.col("_hi"), F.col(value))).alias("_xhi"),
        F.first("_h").alias("_h"), F.first("_lo").alias("_lo"))
    frac = F.col("_h") - (F.col("_lo") - 1)
    return agg.select(*groups, "q", (F.col("_xlo") + frac * (F.col("_xhi") - F.col("_xlo")))
                      .cast("double").alias("quantile"))


def quantile_values(df: DataFrame, value: str, levels: list[float], tiebreak: str | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[float | None]:
    """Quantiles of one ungrouped column, returned to the driver (one per level)."""
    rows = {r["q"]: r["quantile"] for r in
            exact_quantiles(df, value, levels, tiebreak=tiebreak,
                            rows_per_bucket=rows_per_bucket).collect()}
    return [rows.get(float(q)) for q in levels]
