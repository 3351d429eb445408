"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import join_hot
from churnlab.session import discard, materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the least of u and all its partners."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return join_hot(edges, least, "u", F.col("v"), "inner") \
        .withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of ``edges``.

    ``edges`` has two columns of one type; direction, repeats and loops do not matter.  Every
    round links each node's larger partners, then its smaller ones, to the least node around it,
    until nothing changes (about log n rounds).  Rounds are written to the shared folder, so a lost
    executor costs one round.  An empty graph has no components.
    """
    a, b = edges.columns
    now = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u > v").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"),
                                                         F.col("m").alias("v")).distinct()
        around = _with_least(larger)
        linked = materialize(around.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u > v").distinct())
        discard(now)
        now = linked
    loops = edges.select(F.col(a).alias("u")).unionByName(edges.select(F.col(b).alias("u")))
    return loops.distinct().join(now.groupBy("u").agg(F.min("v").alias("v")), "u", "left") \
        .select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
