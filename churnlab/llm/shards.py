"""Shards that all match the corpus mixture, by proportional stratified interleaving.

Rows of each source are put in a seeded random order and given their fractional rank in it, a
number between 0 and 1.  Ordering all rows by that number deals the sources in proportion
everywhere, so equal cuts of the order are shards with equal counts and the same mixture.

Both orders are global, yet no task sorts a whole source: rows fall into about sqrt(n) equal cells
of their random number (or of their fractional rank), a small table of counts gives each cell's
offset, and rows are numbered inside their cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import read_corpus
from churnlab.session import materialize


def interleave(rows: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source",
               seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, without gaps) to narrow rows.

    Shard counts differ by one at most, and each source's share of any shard is within a few rows
    of its share of the corpus.  A null source is a source of its own.  ``rows`` must hold few
    and small columns, as they are shuffled twice; ``key`` and the other columns break ties.
    Equal rows are interchangeable.  Columns ``shard`` and ``slot`` of ``rows`` are replaced.  An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    cells = max(1, math.isqrt(total))
    mine = [c for c in rows.columns]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * 2.0 ** -53
    placed = rows.withColumn("_u", uniform) \
        .withColumn("_cell", F.floor(F.col("_u") * cells)) \
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))

    by_source = Window.partitionBy("_source")
    offsets = placed.groupBy("_source", "_cell").agg(F.count("*").alias("_n")) \
        .withColumn("_before", F.sum("_n").over(by_source.orderBy("_cell")) - F.col("_n")) \
        .withColumn("_of", F.sum("_n").over(by_source)).drop("_n")
    inside = Window.partitionBy("_source", "_cell").orderBy("_u", *mine)
    ranked = placed.withColumn("_rank", F.row_number().over(inside)) \
        .join(offsets, ["_source", "_cell"]) \
        .withColumn("_share", (F.col("_before") + F.col("_rank") - 0.5) / F.col("_of")) \
        .withColumn("_cell", F.floor(F.col("_share") * cells)) \
        .select(*mine, "_source", "_share", "_cell")
    ranked = materialize(ranked)

    cell_counts = ranked.groupBy("_cell").agg(F.count("*").alias("_n")) \
        .withColumn("_before", F.sum("_n").over(Window.orderBy("_cell")) - F.col("_n")).drop("_n")
    order = Window.partitionBy("_cell").orderBy("_share", F.xxhash64("_source"), "_source", *mine)
    return ranked.withColumn("_row", F.row_number().over(order)).join(cell_counts, "_cell") \
        .withColumn("_at", F.col("_before") + F.col("_row") - 1) \
        .withColumn("shard", F.expr(f"int(_at * {n_shards} div {max(total, 1)})")) \
        .withColumn("slot", F.expr(
            f"_at - (shard * {total}L + {n_shards - 1}) div {n_shards}")) \
        .select(*mine, "shard", "slot")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, rows in slot order.

    ``assigned`` holds ``key``, ``shard`` and ``slot``; rows without a shard are left out.
    """
    docs.join(assigned.select(key, "shard", "slot"), key) \
        .repartition("shard").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of equal counts and equal mixture.

    ``law`` names the promise that the method keeps: row counts at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")))
    return interleave(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
