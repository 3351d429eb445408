"""Exact removal of long repeated byte strings, keeping each string's first occurrence.

A byte is removed when a string of ``LEAST`` bytes over it also starts earlier in the corpus: when it
lies in a previous factor of at least that length.  The longest previous factor at a position is the
longest string that starts there and also starts earlier.  In suffix order, the nearest suffixes before
and after it that start earlier share most with it, so these two give its length.  The suffixes of the
corpus are sorted in buckets that keep equal strings together:

1. Every window of ``LEAST`` bytes is named after its anchor, the least hash of its ``ANCHOR``-byte
   parts.  Neighbouring windows mostly share one occurrence of it and travel as one run.  Anchors that occur
   once cannot repeat and are dropped.
2. A run that equals an earlier run is a repeat as a whole, so copies do not crowd a bucket.
3. The remaining runs are put in suffix order, bucket by bucket, and their longest previous factors are
   removed.  Anchors of very many different runs are compared by window hashes in the cluster instead,
   so that no bucket grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import (join_hot, map_arrow, one_row_per_key, packed_texts, read_corpus,
                                 slices)
from churnlab.llm.hashing import WindowHasher, mix
from churnlab.session import materialize, ship_package

LEAST, ANCHOR = 100, 40
#: Windows that are hashed at once; longer texts are taken in parts.
PART = 1 << 19
#: An anchor of more different runs than this is compared by window hashes.
CROWDED = 2000
#: Bytes of one bucket that is put in suffix order.
BUCKET_BYTES = 1 << 21


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach:width - reach + n])


def anchor_runs(text: bytes, hasher: WindowHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash of all bytes, first position and number of windows of each run of a text."""
    data, width = np.frombuffer(text, np.uint8), LEAST - ANCHOR + 1
    for start in range(0, len(data) - LEAST + 1, PART):
        part = data[start:start + PART + LEAST - 1]
        sums = hasher.sums(part)
        hashes = hasher.windows(sums, ANCHOR)
        anchor = _sliding_least(hashes, width)
        # A window that begins with its anchor is the last to use that occurrence of it.
        last = (anchor[1:] != anchor[:-1]) | (hashes[:len(anchor) - 1] == anchor[:-1])
        first = np.concatenate([[0], np.flatnonzero(last) + 1])
        count = np.diff(first, append=len(anchor))
        span = hasher.spans(sums, first, first + count + LEAST - 1)
        yield anchor[first], span + count.astype(np.uint64), first + start, count


def _runs(docs: DataFrame) -> DataFrame:
    """Runs of all documents.

    A run that equals an earlier one of its batch is known to be a repeat: it has no ``span``, and an
    anchor of its own, so that the copies of frequent strings are spread over all tasks.
    """
    def runs(batches):
        hasher = WindowHasher(PART + LEAST)
        for part in slices(batches, 1, 1 << 20):
            found = [(doc, run) for doc, text in zip(*(c.to_pylist() for c in part.columns))
                     for run in anchor_runs((text or "").encode(), hasher)]
            if found:
                anchor, span, at, n = map(np.concatenate, zip(*(run for _, run in found)))
                doc = np.repeat([d for d, _ in found], [len(run[0]) for _, run in found])
                order = np.lexsort((at, doc, span, anchor))
                again = np.zeros(len(order), bool)
                again[order[1:]] = ((anchor[order[1:]] == anchor[order[:-1]])
                                    & (span[order[1:]] == span[order[:-1]]))
                own = mix(doc.astype(np.uint64) << np.uint64(32) ^ at.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(again, own, anchor).view(np.int64)),
                     pa.array(span.view(np.int64), mask=again),
                     pa.array(doc, pa.int64()), pa.array(at << 8 | n, pa.int64())],
                    ["anchor", "span", "doc", "place"])

    return map_arrow(docs, runs, "anchor long, span long, doc long, place long")


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Where the nearest smaller value before each value stands; -1 where there is none.

    Whatever lies between a value and its present candidate is larger than the value.  A candidate that
    is larger too hands on its own, for all values at once.
    """
    values = np.append(values, -1)  # found at -1, and smaller than all
    at = np.arange(-1, len(values) - 2)
    open_ = np.flatnonzero(values[at] > values[:-1])
    while len(open_):
        at[open_] = at[at[open_]]
        open_ = open_[values[at[open_]] > values[open_]]
    return at


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks of ``keys`` from 0, equal for equal keys, in half the memory that keys take."""
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.zeros(len(keys), np.uint32)
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
    return ranks


class Suffixes:
    """Order and common beginnings of the suffixes of ``data``, by their first 192 bytes.

    No run is longer.  Suffixes are ranked by their first 8, 16, 32 and 64 bytes by doubling.
    """

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        word = np.zeros(self.size, np.uint64)
        for i in range(8):
            word <<= np.uint64(8)
            word[:self.size - i] |= data[i:]
        self.ranks = {8: dense_ranks(word)}
        self.word = word
        for reach in (8, 16, 32):
            key = self.ranks[reach].astype(np.uint64) << np.uint64(32)
            key[:-reach] |= self.ranks[reach][reach:]
            self.ranks[2 * reach] = dense_ranks(key)

    def _rank(self, reach: int, at: np.ndarray) -> np.ndarray:
        return self.ranks[reach][np.minimum(at, self.size - 1)]

    def order(self, at: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """The order of the suffixes that start ``at`` these places; equal ones by ``ties``."""
        return np.lexsort((ties, *(self._rank(64, at + i) for i in (128, 64, 0))))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes the suffixes at ``a`` and at ``b`` share."""
        length = np.zeros(len(a), np.int64)
        for reach in (64, 64, 64, 32, 16, 8):
            length += reach * (self._rank(reach, a + length) == self._rank(reach, b + length))
        last = self.size - 1
        differ = self.word[np.minimum(a + length, last)] ^ self.word[np.minimum(b + length, last)]
        for bits in (32, 16, 8):
            same = differ >> np.uint64(64 - bits) == 0
            length += bits // 8 * same
            differ = np.where(same, differ << np.uint64(bits), differ)
        return length


def previous_factors(data: np.ndarray, windows: np.ndarray, ends: np.ndarray, place: np.ndarray,
                     ) -> np.ndarray:
    """Length of the longest previous factor at each of ``windows``; 0 where it is below ``LEAST``.

    Windows start anywhere in ``data``, whose runs end at ``ends``; ``place`` is a window's rank in the
    order of the corpus.  Matches end with their runs; the windows behind have factors of their own.
    """
    suffixes = Suffixes(data)
    order = suffixes.order(windows, place)
    at, end, place = windows[order], ends[order], place[order]
    near = np.minimum(suffixes.common(at[1:], at[:-1]),
                      np.minimum(end[1:] - at[1:], end[:-1] - at[:-1])) >= LEAST
    # Only neighbours that share enough can match, so searches end where these groups do.
    group = np.cumsum(np.append(True, ~near))
    before = previous_smaller(group * len(at) + place)
    after = len(at) - 1 - previous_smaller((group[-1] - group[::-1]) * len(at) + place[::-1])[::-1]
    longest = np.zeros(len(at), np.int64)
    for other in (before, after):
        held = np.flatnonzero((other >= 0) & (other < len(at)))
        held = held[group[other[held]] == group[held]]
        match = other[held]
        shared = np.minimum(suffixes.common(at[held], at[match]),
                            np.minimum(end[held] - at[held], end[match] - at[match]))
        longest[held] = np.maximum(longest[held], shared)
    factors = np.empty(len(at), np.int64)
    factors[order] = longest
    return factors


def _open_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of each run, or for crowded anchors the hash of each of its windows."""
    def cut(batches):
        hasher, unpack = WindowHasher(2 * LEAST), zstandard.ZstdDecompressor().decompress
        for part in slices(batches, 1, 1 << 19):
            rows = []
            for doc, packed, found in zip(*(c.to_pylist() for c in part.columns)):
                text = unpack(packed)
                for run in found:
                    at, n = run["place"] >> 8, run["place"] & 255
                    data = text[at:at + n + LEAST - 1]
                    if run["spans"] <= CROWDED:
                        rows.append((run["anchor"], doc, run["place"], data))
                        continue
                    sums = hasher.sums(np.frombuffer(data, np.uint8))
                    hashes = hasher.windows(sums, LEAST).view(np.int64).tolist()
                    rows += [(h, doc, at + i << 8 | 1, None) for i, h in enumerate(hashes)]
            anchor, doc, place, data = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()),
                 pa.array(place, pa.int64()), pa.array(data, pa.binary())],
                ["anchor", "doc", "place", "data"])

    wanted = runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "spans"))
                                     .alias("runs"))
    return map_arrow(packed_texts(docs).join(wanted, "doc").select("doc", "packed", "runs"), cut,
                     "anchor long, doc long, place long, data binary")


def _repeated_in_buckets(runs: DataFrame) -> DataFrame:
    """The longest previous factors in ``runs`` (doc, place), without those that lie in another."""
    total = runs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def match(group):
        doc, place = (group.column(c).to_numpy() for c in ("doc", "place"))
        texts = group.column("data").to_pylist()
        at, n = place >> 8, place & 255
        end = np.cumsum([len(t) for t in texts])
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(end - n - LEAST + 1, n) + inside
        doc, at, end = np.repeat(doc, n), np.repeat(at, n) + inside, np.repeat(end, n)
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((at, doc))] = np.arange(len(doc))
        length = previous_factors(np.frombuffer(b"".join(texts), np.uint8), start, end, rank)
        reached = np.where(inside > 0, np.roll(start + length, 1), 0)
        new = (length > 0) & (start + length > reached)
        del group, texts
        pa.default_memory_pool().release_unused()
        return pa.table({"doc": doc[new], "place": at[new] << 8 | length[new] - LEAST + 1})

    ship_package(runs.sparkSession)
    return runs.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")) \
        .applyInArrow(match, "doc long, place long")


def _repeated_crowded(windows: DataFrame) -> DataFrame:
    """Windows (doc, place) with an earlier window of the same hash."""
    firsts = windows.groupBy("anchor").agg(F.min(F.struct("doc", "place")).alias("first"),
                                           F.count("*").alias("n")).where("n > 1").drop("n")
    return join_hot(windows.select("anchor", "doc", "place"), firsts, "anchor", F.col("doc"),
                    "inner").where(F.struct("doc", "place") > F.col("first")) \
        .select("doc", "place")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` (long), ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (bytes) per document.

    Earlier means a smaller key, or an earlier start in the same text.  Matches never cross
    documents and are judged on the texts as given.  What is kept may begin or end inside a
    character.  Null texts are empty; rows with a null key are left out; rows that repeat a key count as
    one (of differing texts, the last in order).
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")) \
        .where("doc is not null")
    docs = one_row_per_key(docs, "doc", "text")
    same = Window.partitionBy("anchor")
    shared = materialize(
        _runs(docs).withColumn("n", F.count("*").over(same)).where("n > 1 or span is null")
        .withColumn("again", F.col("span").isNull() | F.coalesce(
            F.lag("span").over(same.orderBy("span", "doc", "place")) == F.col("span"),
            F.lit(False)))
        .withColumn("spans", F.sum(F.when(F.col("again"), 0).otherwise(1)).over(same))
        .select("anchor", "doc", "place", "again", "spans"))
    opened = materialize(_open_runs(docs, shared.where("not again and spans > 1")))
    repeated = shared.where("again").select("doc", "place") \
        .unionByName(_repeated_in_buckets(opened.where("data is not null"))) \
        .unionByName(_repeated_crowded(opened.where("data is null"))) \
        .groupBy("doc").agg(F.collect_list("place").alias("places"))

    def remove(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in slices(batches, 1, 1 << 20):
            sizes, spans, kept = [], [], []
            for packed, places in zip(part.column(1).to_pylist(), part.column(2)):
                data = unpack(packed)
                sizes.append(len(data))
                if not places.is_valid:
                    spans.append([])
                    kept.append(data)
                    continue
                place = places.values.to_numpy()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, place >> 8, 1)
                np.add.at(change, (place >> 8) + (place & 255) + LEAST - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, spans_type),
                 pa.array(kept, pa.binary())], ["doc", "n_bytes", "removed", "kept"])

    joined = packed_texts(docs).join(repeated, "doc", "left").select("doc", "packed", "places")
    return map_arrow(joined, remove, "doc long, n_bytes long, "
                     "removed array<struct<start:long,end:long>>, kept binary") \
        .withColumnRenamed("doc", key)


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return remove_repeats(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
