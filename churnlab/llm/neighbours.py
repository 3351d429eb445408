"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cell of a grid over a few random projections.  Near vectors often
fall into neighbouring cells, so a query visits, after its own cell, the cells around it in the
order in which they are likely to hold neighbours (by the squared distance from the query to the
walls in between).  What the tables yield is merged and ranked by exact distance.

Cells are gathered in places of bounded size.  A place's candidates are held in memory while the
queries that visit it stream past; a cell that holds more is split over several places.

Queries far from most vectors can visit cells that hold too few.  They are compared with all vectors.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, one_row_per_key, read_corpus
from churnlab.llm.hashing import mix
from churnlab.session import materialize

TABLES, PROJECTIONS, PROBES = 4, 8, 250
#: Width of a cell as a multiple of the vectors' root mean square length.
WIDTH = 2.4
#: Vectors of one place.
PLACE = 16_384
ROWS = "table int, part long, id long, vector array<float>, cells array<long>"


@dataclass
class Grid:
    """Random projections of each table, and the moves to the cells around one."""

    directions: np.ndarray  # tables x dimensions x projections
    shift: np.ndarray
    width: float
    moves: np.ndarray

    @classmethod
    def draw(cls, dimensions: int, width: float, tables: int, projections: int, seed: int = 5,
             ) -> Grid:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(tables, dimensions, projections)),
                   rng.uniform(0, width, (tables, projections)), width,
                   np.array(list(itertools.product((-1, 0, 1), repeat=projections))))

    def _place(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        at = (vectors @ self.directions[table] + self.shift[table]) / self.width
        return np.floor(at), at - np.floor(at)

    @staticmethod
    def _name(cells: np.ndarray) -> np.ndarray:
        name = np.zeros(cells.shape[:-1], np.uint64)
        for i in range(cells.shape[-1]):
            name = mix(name + cells[..., i].astype(np.int64).view(np.uint64) + np.uint64(1))
        return name

    def cell(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return self._name(self._place(vectors, table)[0])

    def visits(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Cells to visit for each vector, the most promising first."""
        cell, inside = self._place(vectors, table)
        cost = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
        total = sum(cost[:, i, self.moves[:, i] + 1] for i in range(cell.shape[1]))
        best = np.argsort(total, axis=1, kind="stable")[:, :probes]
        return self._name(cell[:, None] + self.moves[best])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _spread(vectors: DataFrame, grid: Grid, parts: int, probes: int | None) -> DataFrame:
    """Rows per table: candidates with their cell, or queries with the cells they visit."""

    def spread(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256 if probes else 4096):
                part = batch.slice(start, 256 if probes else 4096)
                x = _matrix(part.column(1)).astype(np.float64)
                for table in range(len(grid.directions)):
                    cells = (grid.visits(x, table, probes) if probes
                             else grid.cell(x, table)[:, None])
                    row = np.repeat(np.arange(len(x)), cells.shape[1])
                    where = (cells >> np.uint64(1)).astype(np.int64).ravel() % parts
                    order = np.lexsort((where, row))
                    key = row[order] * parts + where[order]
                    first = np.flatnonzero(np.diff(key, prepend=-1))
                    taken = part.take(pa.array(row[order][first]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(first), table), pa.int32()),
                        pa.array(where[order][first]), taken.column(0), taken.column(1),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(first, len(key)), pa.int32()),
                            pa.array(cells.ravel()[order].view(np.int64)))],
                        ["table", "part", "id", "vector", "cells"])

    return map_arrow(vectors, spread, ROWS)


def nearest_visited(ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, query: np.ndarray,
                    own: int, visited: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest candidates in the visited cells, ties by id."""
    at = np.flatnonzero(np.isin(cells, visited) & (ids != own))
    apart = ((vectors[at] - query) ** 2).sum(1)
    if len(at) > k:  # all that tie with the last place go on
        near = apart <= np.partition(apart, k - 1)[k - 1]
        at, apart = at[near], apart[near]
    best = np.lexsort((ids[at], apart))[:k]
    return ids[at][best], np.sqrt(apart[best])


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Neighbours found in each place; candidates of a place come before its queries."""

    def search(batches):
        place, held, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(4)], axis=1)
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *change], [*change, len(keys)]):
                part, key = batch.slice(start, end - start), tuple(keys[start][:3])
                if key != place:
                    place, held, ready = key, [], None
                ids, x = part.column(4).to_numpy(), _matrix(part.column(5)).astype(np.float64)
                if not keys[start][3]:
                    held.append((ids, x, part.column(6).flatten().to_numpy()))
                    continue
                if not held:
                    continue
                ready = ready or tuple(map(np.concatenate, zip(*held)))
                found = [nearest_visited(*ready, x[i], ids[i], part.column(6)[i].values.to_numpy(),
                                         k) for i in range(len(ids))]
                near, far = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(near),
                     pa.array(far)], ["query_id", "vec_id", "score"])

    return map_arrow(rows, search, "query_id long, vec_id long, score double")


def _placed(index: DataFrame, asked: DataFrame) -> DataFrame:
    """Candidates and, behind them, the queries that visit their part, in places of bounded size."""
    split = materialize(index.groupBy("table", "part").count()
                        .select("table", "part", F.expr(f"count div {PLACE} + 1").alias("n")))
    both = index.join(split, ["table", "part"]).select(
        "table", "part", F.pmod(F.xxhash64("id"), "n").alias("sub"), F.lit(0).alias("asks"),
        "id", "vector", "cells").unionByName(asked.join(split, ["table", "part"]).select(
            "table", "part", F.explode(F.expr("sequence(0L, n - 1)")).alias("sub"),
            F.lit(1).alias("asks"), "id", "vector", "cells"))
    return both.repartition("table", "part", "sub") \
        .sortWithinPartitions("table", "part", "sub", "asks")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, probes: int = PROBES,
            tables: int = TABLES, projections: int = PROJECTIONS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (distance) of near vectors.

    Both inputs have the columns ``id`` (long) and ``vector`` (array of float).  The ``k`` nearest
    of all vectors visited are returned (all vectors, if they are fewer), nearest first, ties by smaller
    id; a vector of the query's id is not its neighbour.  Rows that repeat an id count as one.  Null and zero vectors, those with null or non-finite
    components, and those not of the commonest length take no part.
    """
    def usable(df):
        bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return one_row_per_key(
            df.select(F.col("id").cast("long"), F.col("vector").cast("array<float>"))
            .where("id is not null and vector is not null").where(~bad)
            .where(F.exists("vector", lambda v: v != 0)), "id", "vector")

    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    vectors, queries = usable(vectors), usable(queries)
    facts = vectors.groupBy(F.size("vector").alias("n")) \
        .agg(F.count("*").alias("rows"), F.avg(square).alias("square")) \
        .orderBy(F.desc("rows"), "n").first()
    if facts is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    size = F.size("vector") == facts.n
    vectors, queries = vectors.where(size), queries.where(size)
    grid = Grid.draw(facts.n, WIDTH * facts.square ** 0.5, tables, projections)
    parts = facts.rows // PLACE + 1
    found = materialize(_best(_search(_placed(_spread(vectors, grid, parts, None),
                                              _spread(queries, grid, parts, probes)), k), k))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    everywhere = F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))
    row = lambda df, part: df.select(F.lit(0).alias("table"), part.alias("part"), "id", "vector",
                                     F.array(F.lit(0).cast("long")).alias("cells"))
    against_all = _placed(row(vectors, F.pmod(F.xxhash64("id"), F.lit(parts))), row(short, everywhere))
    return found.join(short, found.query_id == short.id, "left_anti") \
        .unionByName(_best(_search(against_all, k), k))


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    vectors = read_corpus(spark, tables_dir, "embeddings") \
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0"))
