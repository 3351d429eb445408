"""Exact Jaccard similarity join of documents on word shingles.

Sets of similar size and Jaccard similarity of at least 85 percent differ in at most H elements.
The universe of shingles is hashed into segments: with H + 1 + spare of them, similar sets agree
on more than ``spare`` segments.  Each set may therefore leave out its ``spare`` most frequent
segment signatures (the cheapest allocation: signatures of few documents are kept) and still shares
an indexed signature with every similar set.  Small sets use half the segments and index each
segment's one-deletion neighbourhood as well.

Documents connected through shared signatures form a class of candidates.  Classes are cut by set size
into blocks of bounded size.  Only blocks whose sizes are near enough for a link meet; all their pairs
are compared exactly, but only the links that hold the groups together are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import join_hot, map_arrow, packed_texts, read_corpus, slices
from churnlab.llm.components import connected_components
from churnlab.llm.hashing import WordHasher, byte_table, mix
from churnlab.session import discard, materialize, ship_package

#: Least similarity in percent, and words of a shingle.
SIMILAR, WORDS = 85, 4
SPACE = b" \t\n\r\x0b\x0c"
#: Sizes grow by this factor from band to band, or by more where the threshold links sets that differ
#: more in size.
BAND = 1.5
#: Sets up to this size use one-deletion neighbourhoods.
SMALL = 24
#: Shingles, and documents, of one block of a candidate class.
BLOCK_SHINGLES, BLOCK_DOCS = 400_000, 400
#: One more segment for every so many elements that similar sets may differ in.  These are enough to
#: leave out all empty segments and those that hold only a common phrase, which would connect texts
#: that have nothing else in common.
SPARE = 4
#: Blocks are cut where the set size has grown by this factor.
STEP = 1.05
#: Cells of the comparison matrix that are filled at once.
CELLS = 8 << 20


@cache
def space_hasher() -> WordHasher:
    """The worker's hasher of words between white space."""
    return WordHasher(byte_table(SPACE))


def band_starts(similar: int = SIMILAR) -> np.ndarray:
    """Least size of each band; sets that link are in the same band or in neighbouring ones."""
    starts, factor = [1], max(BAND, 100 / similar)
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * factor)))
    return np.array(starts)


def shingle_sets(texts: list[bytes], hasher: WordHasher, words: int = WORDS,
                 ) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; letters A-Z count as lower case."""
    hashes, counts = hasher.hashes([t.lower() for t in texts])
    weights = mix(np.arange(1, words + 1, dtype=np.uint64))
    start = 0
    for n in counts:
        h = hashes[start:start + n]
        start += n
        if n >= words:
            size = n - words + 1
            yield np.unique(mix(sum(h[i:i + size] * weights[i] for i in range(words))))
        else:
            yield mix((h * weights[:n]).sum(keepdims=True) + np.uint64(n)) if n else h


def signatures(shingles: np.ndarray, band: int, starts: np.ndarray, similar: int = SIMILAR,
               ) -> tuple[np.ndarray, int]:
    """Segment signatures of a set within a size band, and how many of them may be left out."""
    largest = int(starts[band + 1]) - 1
    differ = 2 * largest * (100 - similar) // (100 + similar)
    small = largest <= SMALL
    spare = 0 if small else differ // SPARE + 2
    segments = differ // 2 + 1 if small else differ + 1 + spare
    values = mix(shingles + np.uint64(band))
    segment = ((values >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
    total = np.zeros(segments, np.uint64)
    np.add.at(total, segment, values)
    salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    whole = mix(total ^ salt)
    if small and differ:
        whole = np.unique(np.concatenate([whole, mix((total[segment] - values) ^ salt[segment])]))
    return whole, spare


def _index(docs: DataFrame, similar: int, words: int) -> DataFrame:
    """Per document: set size, set hash, and signatures for its own band and the next."""

    def index(batches):
        hasher, starts = space_hasher(), band_starts(similar)
        known: set[tuple[int, int]] = set()
        for part in slices(batches, 1, 1 << 20):
            rows: list[tuple] = []
            texts = [(t or "").encode() for t in part.column(1).to_pylist()]
            for s in shingle_sets(texts, hasher, words):
                size, key = len(s), int(mix(s).sum()) if len(s) else 0
                own = other = np.zeros(0, np.uint64)
                spare = next_spare = 0
                if size and (size, key) not in known:
                    band = int(np.searchsorted(starts, size, "right")) - 1
                    own, spare = signatures(s, band, starts, similar)
                    if 100 * size >= similar * starts[band + 1]:
                        other, next_spare = signatures(s, band + 1, starts, similar)
                    if len(known) < 500_000:
                        known.add((size, key))
                rows.append((size, key, own, spare, other, next_spare))
            size, key, own, spare, other, next_spare = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(size, pa.int64()),
                pa.array(np.array(key, np.uint64).view(np.int64)),
                pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64())),
                pa.array(spare, pa.int32()),
                pa.array([s.view(np.int64) for s in other], pa.list_(pa.int64())),
                pa.array(next_spare, pa.int32())],
                ["doc", "size", "key", "own", "own_spare", "next", "next_spare"])

    return map_arrow(docs, index, "doc long, size long, key long, own array<long>, "
                     "own_spare int, next array<long>, next_spare int")


def _candidates(index: DataFrame, same: DataFrame) -> DataFrame:
    """Pairs (doc, first document of the bucket) over all indexed signatures that are shared."""
    by_signature, docs = Window.partitionBy("sig"), Window.partitionBy("doc", "spare")
    rows = index.select("doc", (F.col("own_spare") * 2).alias("spare"),
                        F.explode("own").alias("sig")).unionByName(
        index.select("doc", (F.col("next_spare") * 2 + 1).alias("spare"),
                     F.explode("next").alias("sig")))
    shared = rows.withColumn("n", F.count("*").over(by_signature)).where("n > 1").drop("n")
    firsts = materialize(shared.join(same, "doc", "left")
                         .withColumn("doc", F.coalesce("first", "doc")).drop("first").distinct())
    kept = firsts.withColumn("n", F.count("*").over(by_signature)).where("n > 1") \
        .withColumn("rank", F.row_number().over(docs.orderBy(F.desc("n"), "sig"))) \
        .where("rank > spare div 2").select("sig", "doc").distinct()
    pairs = materialize(kept.withColumn("first", F.min("doc").over(by_signature))
                        .where("first < doc").select("doc", "first").distinct())
    discard(firsts)
    return pairs


def links_within(sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """For each set the lowest position that it reaches by links among ``sets``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, where, count = np.unique(np.concatenate(sets), return_inverse=True,
                                     return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[where][shared[where]]
    owner = owner[shared[where]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    columns = int(shared.sum())
    common, step = np.zeros((n, n), np.float64), max(1, min(columns, CELLS // n))
    for start in range(0, columns, step):
        a, b = np.searchsorted(column, [start, start + step])
        block = np.zeros((n, step), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block @ block.T
    linked = 100 * common >= similar * (sizes[:, None] + sizes[None] - common)
    label = np.arange(n)
    while True:
        least = np.where(linked, label[None], n).min(1)
        least = np.minimum(least, label)[np.minimum(least, label)]
        if (least == label).all():
            return label
        label = least


def _placed(classes: DataFrame, similar: int) -> DataFrame:
    """``doc`` with the pairs of blocks (``class``, ``a``, ``b``) in which it is compared.

    A class has few sizes when they are told apart by ``STEP``.  Runs of them form groups of about one
    block; a group that holds more, as one size may be very common, is dealt over several blocks.
    """
    reach = int(np.log(100 / similar) / np.log(STEP)) + 1
    sized = classes.withColumn("step", F.floor(F.log("size") / float(np.log(STEP))))
    load = F.sum("size") / BLOCK_SHINGLES + F.count("*") / BLOCK_DOCS
    before = Window.partitionBy("class").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    groups = sized.groupBy("class", "step").agg(load.alias("load")) \
        .withColumn("group", F.floor(F.coalesce(F.sum("load").over(before), F.lit(0)))) \
        .groupBy("class", "group").agg(F.min("step").alias("low"), F.max("step").alias("high"),
                                       F.ceil(F.sum("load")).alias("blocks")) \
        .groupBy("class").agg(F.collect_list(F.struct("group", "low", "high", "blocks"))
                              .alias("groups"))
    step, block = F.col("step"), lambda group, i: F.struct(group.alias("group"), i.alias("i"))
    own = F.filter("groups", lambda g: step.between(g.low, g.high))[0]
    near = F.filter("groups", lambda g: step.between(g.low - reach, g.high + reach))
    others = F.flatten(F.transform(near, lambda g: F.transform(
        F.sequence(F.lit(0).cast("long"), g.blocks - 1), lambda i: block(g.group, i))))
    return join_hot(sized, groups, "class", F.col("doc")) \
        .withColumn("own", block(own.group, F.pmod(F.xxhash64("doc"), own.blocks))) \
        .withColumn("other", F.explode(others)) \
        .select("doc", "class", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def _verified(docs: DataFrame, classes: DataFrame, similar: int, words: int) -> DataFrame:
    """Links (doc, first) that hold together each group of similar documents of a class."""

    def compare(key, group):
        unpack = zstandard.ZstdDecompressor().decompress
        doc = group.column("doc").to_numpy()
        sets = [s for packed in group.column("packed").to_pylist()
                for s in shingle_sets([unpack(packed)], space_hasher(), words)]
        order = np.argsort(doc, kind="stable")
        label = links_within([sets[i] for i in order], similar)
        doc = doc[order]
        held = label != np.arange(len(doc))
        return pa.table({"doc": doc[held], "first": doc[label[held]]})

    ship_package(docs.sparkSession)
    return packed_texts(docs).dropDuplicates(["doc"]) \
        .join(_placed(classes, similar).hint("merge"), "doc") \
        .groupBy("class", "a", "b").applyInArrow(compare, "doc long, first long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   similar: int = SIMILAR, words: int = WORDS) -> DataFrame:
    """``key`` (long), ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of distinct ``words``-word
    shingles is at least ``similar`` percent; a component is named after its smallest key.  A text
    of fewer words is one shingle; null, empty and blank texts have none and link with nothing.
    Rows that repeat a key hold the same text and count as one; a row with a null key is left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")) \
        .where("doc is not null")
    index = materialize(_index(docs, similar, words))
    sizes = materialize(index.select("doc", "size", "key").dropDuplicates(["doc"]))
    repeated = materialize(sizes.where("size > 0").groupBy("size", "key")
                           .agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("size", "key", "first"))
    same = materialize(join_hot(sizes.withColumn("set", F.struct("size", "key")),
                                repeated.select(F.struct("size", "key").alias("set"), "first"),
                                "set", F.col("doc"), "inner")
                       .where("first < doc").select("doc", "first"))
    candidates = _candidates(index, same)
    discard(index, repeated)
    classes = materialize(connected_components(candidates).select(
        F.col("node").alias("doc"), F.col("component").alias("class"))
        .join(sizes.select("doc", "size"), "doc"))
    discard(candidates)
    links = materialize(_verified(docs, classes, similar, words)).unionByName(same)
    discard(classes)
    groups = connected_components(links)
    return sizes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))


def corpus_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are connected by near-equal sets of shingles."""
    return similar_groups(read_corpus(spark, tables_dir, "documents"))
