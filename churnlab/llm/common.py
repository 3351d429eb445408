"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.session import materialize, ship_package

ROWS_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
#: A place where a text can be cut without splitting a word or a token: before a blank or a
#: line break that follows a letter or digit.
SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n])")


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers.

    Texts can be long, so Arrow batches are limited to ``BATCH_ROWS`` unless the session already
    asks for fewer rows, and a finished task gives its buffers back.
    """
    spark = df.sparkSession
    ship_package(spark)
    if int(spark.conf.get(ROWS_CONF)) > BATCH_ROWS:
        spark.conf.set(ROWS_CONF, BATCH_ROWS)

    def run(batches):
        yield from fn(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20,
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``max_bytes`` or are one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in pieces of ``size`` characters or a little more, cut at safe places."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def join_hot(left: DataFrame, right: DataFrame, key: str, spread: Column,
             how: str = "left", salts: int = 16) -> DataFrame:
    """Join narrow ``right`` (one row per key) to ``left``, where one key may hold a large share.

    Rows of ``left`` are dealt over ``salts`` copies of their key by the hash of ``spread``, and
    ``right`` is repeated once per copy, so no task gets all rows of a frequent key.
    """
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def one_row_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` (``key``, ``value``) with distinct keys: of rows that repeat one, the largest value stays.

    Keys are mostly distinct already.  Then only the keys are shuffled, and ``rows`` is used as it is.
    """
    repeated = materialize(rows.groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return rows
    merged = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.max(value).alias(value))
    return rows.join(repeated, key, "left_anti").unionByName(merged)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc`` and its UTF-8 text compressed with zstandard, for joins that must move whole texts.

    Reads the columns ``doc`` (long) and ``text``; a null text is packed as an empty one.
    """

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(3).compress
        for part in slices(batches, 1):
            packed = [squeeze((t or "").encode()) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())],
                                             ["doc", "packed"])

    return map_arrow(docs.select("doc", "text"), pack, "doc long, packed binary")
