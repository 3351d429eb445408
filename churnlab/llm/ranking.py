"""Ranked search: the best documents for long queries, by best positions in lists of impacts.

Documents are indexed once, as their terms and how often each occurs.  Every task turns blocks of them
into one list for each query term, highest impact first, and searches all queries in each block.  A
search reads the heads of its terms' lists; each document that it meets is scored at once, by direct
access to all lists.  A list's best position is the last one up to which every document has been met.
No other document can score more than the impacts at the best positions add up to; once that sum is
strictly below the lowest score kept, the block holds nothing better, not even an equal score.

What a task has kept carries over to its next blocks, where searches then stop sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, read_corpus, slices
from churnlab.llm.hashing import WordHasher
from churnlab.session import materialize

#: Documents returned for each query.
BEST = 20
#: Terms of all queries that are searched in one pass over the index.
QUERY_TERMS = 100_000
#: Cells (query terms times documents) of a block, and its least number of documents.
CELLS, LEAST = 16 << 20, 64
#: Positions that are read from each list at first; the number doubles from read to read.
FIRST_READ = 8


@cache
def term_hasher() -> WordHasher:
    """The worker's hasher of terms: runs of ASCII letters and digits and all other characters."""
    table = np.zeros(256, bool)
    table[0x80:] = True
    table[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
    return WordHasher(table)


def count_terms(rows: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key``, ``length`` (all terms), and the distinct ``terms`` of each text with their ``counts``.

    Terms stand as 64-bit hashes, A-Z in lower case.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            texts = [(t or "").encode().lower() for t in part.column(1).to_pylist()]
            terms, lengths = term_hasher().hashes(texts)
            owner = np.repeat(np.arange(len(texts)), lengths)
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            first = np.flatnonzero((np.diff(terms, prepend=0) != 0)
                                   | (np.diff(owner, prepend=-1) != 0))
            counts = np.diff(first, append=len(terms)).astype(np.int32)
            ends = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(terms[first].view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(counts))],
                ["key", "length", "terms", "counts"])

    source = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_arrow(source, count, f"key {source.dtypes[0][1]}, length long, terms array<long>, "
                     "counts array<int>")


class Block:
    """Documents as lists of impacts, one for each query term, and as a table for direct access."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, owner: np.ndarray,
                 impact: np.ndarray, n_terms: int):
        self.documents = documents
        self.impact = np.zeros((n_terms, len(documents)), np.int32)
        self.impact[terms, owner] = impact
        order = np.lexsort((-impact, terms))
        terms, owner, impact = terms[order], owner[order], impact[order]
        self.length = np.bincount(terms, minlength=n_terms)
        self.start = np.cumsum(self.length) - self.length
        #: The lists one after another; a last entry stands for all that lies behind the end of one.
        self.listed = np.append(owner, len(documents))
        self.listed_impact = np.append(impact, 0).astype(np.int64)

    def _at(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Places in ``listed`` of positions (one row for each term), -1 behind the end of a list."""
        return np.where(positions < self.length[terms][:, None],
                        self.start[terms][:, None] + positions, -1)

    def search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray,
               best: int) -> tuple[np.ndarray, np.ndarray]:
        """The best scores and their documents, from those kept so far and this block."""
        used = self.length[terms] > 0
        terms, weights = terms[used], weights[used]
        length = self.length[terms]
        met = np.zeros(len(self.documents) + 1, bool)
        met[-1] = True
        position, read = np.zeros(len(terms), np.int64), FIRST_READ  # documents met without a gap
        while (position < length).any():
            lowest = scores[-1] if len(scores) == best else 0
            head = self._at(terms, np.maximum(position - 1, 0)[:, None])[:, 0]
            bound = weights * np.where(position < length, self.listed_impact[head], 0)
            if bound.sum() < lowest:
                break
            window = np.arange(read)
            documents = self.listed[self._at(terms, position[:, None] + window)].ravel()
            documents = np.unique(documents[~met[documents]])
            met[documents] = True
            score = weights @ self.impact[np.ix_(terms, documents)].astype(np.int64)
            better = (score >= lowest) & (score > 0)
            scores = np.concatenate([scores, score[better]])
            ids = np.concatenate([ids, self.documents[documents[better]]])
            kept = np.lexsort((ids, -scores))[:best]
            scores, ids = scores[kept], ids[kept]
            going = np.arange(len(terms))
            while len(going):
                known = met[self.listed[self._at(terms[going], position[going, None] + window)]]
                gap = np.where(known.all(1), read, known.argmin(1))
                position[going] = np.minimum(position[going] + gap, length[going])
                going = going[(gap == read) & (position[going] < length[going])]
            read *= 2
        return scores, ids


def _search(index: DataFrame, queries: DataFrame, n: int, total: int, best: int) -> DataFrame:
    """Each task's best documents for a bounded set of queries (``item``, ``term``, ``weight``)."""
    item_type, queries = queries.schema["item"].dataType.simpleString(), queries.toArrow()
    item = queries.column("item").combine_chunks().dictionary_encode()
    order = np.argsort(item.indices.to_numpy(), kind="stable")
    vocabulary, term = np.unique(queries.column("term").to_numpy(), return_inverse=True)
    bounds = np.searchsorted(item.indices.to_numpy()[order], np.arange(len(item.dictionary) + 1))
    shared = index.sparkSession.sparkContext.broadcast(
        (item.dictionary, vocabulary, term[order], queries.column("weight").to_numpy()[order], bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vocabulary, term, weight, bounds = shared.value
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        size = max(LEAST, CELLS // len(vocabulary))

        def search_block(rows: pa.Table) -> None:
            length = rows.column("length").to_numpy()
            m = 75 + 25 * length * n // total
            terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(length)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            asked = vocabulary[at] == terms
            at, owner, counts = at[asked], owner[asked], counts[asked]
            impact = 1_000_000_000 * counts // (1000 * counts + 12 * m[owner])
            block = Block(rows.column("key").to_numpy(), at, owner, impact, len(vocabulary))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                kept[i] = block.search(term[a:b], weight[a:b], *kept[i], best)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= size:
                search_block(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            search_block(pa.Table.from_batches(waiting))
        found = pa.array(np.repeat(np.arange(len(items)), [len(s) for s, _ in kept]))
        for start in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_arrays(
                [items.take(found), *(pa.array(np.concatenate(c)) for c in (
                    [ids for _, ids in kept], [scores for scores, _ in kept]))],
                ["item", "doc", "score"]).slice(start, 10_000)

    return map_arrow(index, search, f"item {item_type}, doc long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", item: str = "item_id",
                   text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents of each query: ``item``, ``rank`` from 1, ``key`` and ``score``.

    A query's score for a document sums, over its terms with repeats, the term's weight (rarer terms
    weigh more) times its impact (more occurrences in a shorter text count more), all in whole numbers.
    Equal scores rank by ``key``; scores of 0 are left out, so queries without a known term have no
    rows, nor have null or empty texts.  Rows that repeat a document rank each for itself, rows that
    repeat a query count as one (of differing texts, the longest), and documents without a ``key`` are
    left out.
    """
    index = materialize(count_terms(docs.select(F.col(key).cast("long").alias(key), text)
                                    .where(F.col(key).isNotNull()), key, text))
    n, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    asked = materialize(count_terms(queries, item, text).groupBy(F.col("key").alias("item"))
                        .agg(F.max(F.struct("length", "terms", "counts")).alias("q"))
                        .select("item", F.explode(F.arrays_zip("q.terms", "q.counts")).alias("q"))
                        .select("item", F.col("q.terms").alias("term"), "q.counts"))
    holding = index.select(F.explode("terms").alias("term")) \
        .join(asked.select("term").distinct(), "term", "left_semi") \
        .groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1)))
    weighted = materialize(asked.join(holding, "term").select(
        "item", "term", (F.col("counts") * weight).alias("weight")))
    passes = ceil(weighted.count() / QUERY_TERMS)
    turn = F.pmod(F.xxhash64("item"), F.lit(max(1, passes)))
    found = [_search(index, weighted.where(turn == i), n, max(1, total), best)
             for i in range(passes)] or [weighted.select("item", F.col("term").alias("doc"),
                                                         F.col("weight").alias("score"))]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= best) \
        .select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


def corpus_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, to see what a model may have read of it."""
    return rank_documents(read_corpus(spark, tables_dir, "documents"),
                          read_corpus(spark, tables_dir, "benchmark"))
