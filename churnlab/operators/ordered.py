"""Global ranks and running sums without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
order is split into contiguous ranges instead:

1. count the rows; when they exceed ``rows_per_bucket``, draw a seeded sample of
   the sort keys and take range boundaries from it (a bounded collect);
2. assign each row its range with a balanced tree of comparisons against the
   boundaries, which are literals, so every later pass agrees on them;
3. total each range (one row per range) and turn the totals into offsets;
4. run the window inside each range and add the offset.

The sort key always ends with a unique column, so boundaries can fall inside a
run of tied values and heavy ties do not skew one range.  Grouped orders
(per model, per cost class, per budget) lead the key with the group columns, so
the ranges of one group stay contiguous and small groups share a range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A range is sorted and numbered by one task, which holds its rows twice.
DEFAULT_ROWS_PER_BUCKET = 500_000
# Inputs whose planned size is at most this fit one range without counting them.  Written tables count
# as compressed, about 20 bytes a customer.
SMALL_INPUT_BYTES = 8 * 1024 * 1024
# Session settings that override the two thresholds above.
ROWS_CONF = "spark.churnlab.rowsPerRange"
SMALL_CONF = "spark.churnlab.singleRangeBytes"
_SAMPLE_PER_BUCKET = 32
_BUCKET = "_range_bucket"
_KEY = "_order_key"


@dataclass(frozen=True)
class Sort:
    """One sort column: ascending unless ``descending``; nulls always last."""

    column: str
    descending: bool = False


def desc(column: str) -> Sort:
    return Sort(column, True)


def asc(column: str) -> Sort:
    return Sort(column, False)


def order_key(sorts: list[Sort], groups: list[str] | None = None) -> Column:
    """A struct whose ascending order is the requested order, nulls last.

    Each sort column becomes (is_null, value) with the value negated for a
    descending numeric column.  Adding 0.0 folds -0.0 into 0.0 so comparisons
    and sorting agree.
    """
    fields = []
    for g in groups or []:
        fields.append(F.col(g).isNull().alias(f"{g}__n"))
        fields.append(F.col(g).alias(f"{g}__v"))
    for i, s in enumerate(sorts):
        c = F.col(s.column)
        fields.append(c.isNull().alias(f"k{i}__n"))
        if s.descending:
            fields.append((F.lit(0.0) - c.cast("double")).alias(f"k{i}__v"))
        else:
            fields.append(c.alias(f"k{i}__v"))
    return F.struct(*fields)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (no job is run).

    Over written tables it is close to the file size; over joins it grows to
    the product of the inputs, so large or joined inputs take the counted path.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else str(size.toString()))
    except Exception:
        return 1 << 62


def _literal_struct(row, dtype: T.StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                      for v, f in zip(row, dtype.fields)])


def _bucket_expr(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return (F.when(key < bounds[mid - 1], _bucket_expr(key, bounds, lo, mid - 1))
            .otherwise(_bucket_expr(key, bounds, mid, hi)))


def with_range_bucket(df: DataFrame, sorts: list[Sort], groups: list[str] | None = None,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      seed: int = 17) -> tuple[DataFrame, int]:
    """Add the order key and a range number consistent with the order."""
    keyed = df.withColumn(_KEY, order_key(sorts, groups))
    conf = df.sparkSession.conf
    if rows_per_bucket == DEFAULT_ROWS_PER_BUCKET:
        rows_per_bucket = int(conf.get(ROWS_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
        single_range = int(conf.get(SMALL_CONF, str(SMALL_INPUT_BYTES)))
        if estimated_bytes(df) <= single_range:
            # Small input: one range (one task per group) beats counting and sampling.
            return keyed.withColumn(_BUCKET, F.lit(0)), 1
    n = keyed.count()
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    if buckets == 1:
        return keyed.withColumn(_BUCKET, F.lit(0)), 1
    fraction = min(1.0, _SAMPLE_PER_BUCKET * buckets / n)
    sample = (keyed.select(_KEY).sample(False, fraction, seed)
              .orderBy(_KEY).collect())
    if len(sample) < 2:
        return keyed.withColumn(_BUCKET, F.lit(0)), 1
    dtype = keyed.schema[_KEY].dataType
    step = len(sample) / buckets
    picks = []
    for b in range(1, buckets):
        row = sample[min(len(sample) - 1, int(round(b * step)))][0]
        if not picks or tuple(row) != tuple(picks[-1]):
            picks.append(row)
    bounds = [_literal_struct(tuple(r), dtype) for r in picks]
    expr = _bucket_expr(F.col(_KEY), bounds, 0, len(bounds))
    return keyed.withColumn(_BUCKET, expr), len(bounds) + 1


def _with_totals(rows: DataFrame, totals: DataFrame, keys: list[str],
                 how: str = "inner") -> DataFrame:
    """Add the columns of ``totals``, one row per key; a null is a key like any other."""
    named = totals.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return rows.join(named, same, how).drop(*[f"_k_{k}" for k in keys])


def running_totals(df: DataFrame, sorts: list[Sort], sums: dict[str, Column] | None = None,
                   groups: list[str] | None = None, position: str = "position",
                   group_size: str | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add a 1-based ``position`` and inclusive running sums in the given order.

    ``groups`` restarts the order per group.  ``group_size`` optionally adds the
    number of rows of the group.  The sort must end with a unique column for
    positions to be deterministic.
    """
    sums = sums or {}
    groups = groups or []
    keyed, buckets = with_range_bucket(df, sorts, groups, rows_per_bucket)
    part = [*groups, _BUCKET]
    w = Window.partitionBy(*part).orderBy(_KEY)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = list(sums)
    out = keyed.select("*", *[e.alias(f"_s_{i}") for i, e in enumerate(sums.values())])
    out = out.withColumn("_pos_local", F.row_number().over(w))
    for i in range(len(names)):
        out = out.withColumn(f"_run_{i}", F.sum(f"_s_{i}").over(frame))
    if buckets > 1 and not groups:
        totals = sorted(out.groupBy(_BUCKET).agg(
            F.count(F.lit(1)).alias("_t_n"),
            *[F.sum(f"_s_{i}").alias(f"_t_{i}") for i in range(len(names))]).collect())
        acc = [0] * (len(names) + 1)
        n_map, s_maps = {}, [dict() for _ in names]
        for r in totals:
            n_map[r[_BUCKET]] = acc[0]
            for i in range(len(names)):
                s_maps[i][r[_BUCKET]] = acc[i + 1]
            acc[0] += r["_t_n"]
            for i in range(len(names)):
                acc[i + 1] += r[f"_t_{i}"] or 0
        def lookup(m):
            return F.element_at(F.create_map(*[x for k, v in m.items()
                                               for x in (F.lit(k), F.lit(v))]), F.col(_BUCKET))
        out = out.withColumn("_o_n", F.coalesce(lookup(n_map), F.lit(0)))
        for i in range(len(names)):
            out = out.withColumn(f"_o_{i}", F.coalesce(lookup(s_maps[i]), F.lit(0)))
        out = out.withColumn("_g_n", F.lit(acc[0]))
    elif buckets > 1:
        totals = out.groupBy(*part).agg(
            F.count(F.lit(1)).alias("_t_n"),
            *[F.sum(f"_s_{i}").alias(f"_t_{i}") for i in range(len(names))])
        prev = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*groups)
        # One row per (group, range): windows over this small table are cheap.
        offsets = totals.select(
            *part,
            F.coalesce(F.sum("_t_n").over(prev), F.lit(0)).alias("_o_n"),
            F.sum("_t_n").over(whole).alias("_g_n"),
            *[F.coalesce(F.sum(f"_t_{i}").over(prev), F.lit(0)).alias(f"_o_{i}")
              for i in range(len(names))])
        out = _with_totals(out, offsets, part)
    else:
        out = out.withColumn("_o_n", F.lit(0))
        for i in range(len(names)):
            out = out.withColumn(f"_o_{i}", F.lit(0))
        if group_size and groups:
            sizes = out.groupBy(*groups).agg(F.count(F.lit(1)).alias("_g_n"))
            out = _with_totals(out, sizes, groups)
        elif group_size:
            out = out.withColumn("_g_n", F.lit(keyed.count()))
    cols = [c for c in df.columns]
    result = out.select(
        *cols,
        (F.col("_pos_local") + F.col("_o_n")).cast("long").alias(position),
        *[(F.col(f"_run_{i}") + F.col(f"_o_{i}")).alias(n) for i, n in enumerate(names)],
        *([F.col("_g_n").cast("long").alias(group_size)] if group_size else []))
    return result


def row_numbers(df: DataFrame, sorts: list[Sort], groups: list[str] | None = None,
                position: str = "position", group_size: str | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """1-based row number in the given order (per group), ties broken by the sort."""
    return running_totals(df, sorts, None, groups, position, group_size, rows_per_bucket)


def average_ranks(df: DataFrame, value: str, unique: str, out: str, groups: list[str] | None = None,
                  chunk: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Ascending rank of the numeric ``value`` per group; ties get their mean rank, nulls none.

    A run of equal values is averaged by its first and last position.  Positions are cut into chunks, so
    a value that most rows share is spread over many tasks.  Only the first and the last value of a chunk
    can run on in another; the positions of these few runs are put together and broadcast.
    """
    groups = groups or []
    ranked = row_numbers(df.withColumn("_v", F.col(value) + F.lit(0.0)), [asc("_v"), asc(unique)],
                         groups, "_p")
    part = [*groups, "_chunk"]
    run = Window.partitionBy(*part, "_v")
    cut = ranked.withColumn("_chunk", F.floor((F.col("_p") - 1) / chunk)) \
        .withColumn("_from", F.min("_p").over(run)).withColumn("_to", F.max("_p").over(run))
    ends = F.struct("_p", "_v", "_from", "_to")
    runs = cut.groupBy(*part).agg(F.array(F.min(ends), F.max(ends)).alias("_ends")) \
        .select(*part, F.explode("_ends").alias("_e")).select(*part, "_e.*") \
        .groupBy(*groups, "_v").agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"),
                                    F.countDistinct("_chunk").alias("_chunks")) \
        .where("_chunks > 1").drop("_chunks")
    whole = _with_totals(cut, F.broadcast(runs), [*groups, "_v"], "left")
    mean = (F.coalesce("_first", "_from") + F.coalesce("_last", "_to")) / 2.0
    return whole.select(*df.columns, F.when(F.col(value).isNotNull(), mean).alias(out))


def dense_rank_desc(df: DataFrame, value: str, out: str, groups: list[str] | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Dense rank of ``value`` with 1 for the highest; equal values share a rank.

    Distinct values are ranked (a heavy tie becomes one row), then joined back
    on the value.
    """
    groups = groups or []
    values = df.select(*groups, value).where(F.col(value).isNotNull()).distinct()
    ranked = row_numbers(values, [desc(value)], groups, out,
                         rows_per_bucket=rows_per_bucket)
    return _with_totals(df, ranked, [*groups, value], "left").withColumn(
        out, F.col(out).cast("int"))
