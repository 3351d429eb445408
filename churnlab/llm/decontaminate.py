"""Benchmark contamination found through a distributed positional inverted index.

Training documents are indexed in blocks: each block is one row that lists, for every term, the
positions at which it occurs.  A phrase is searched from its rarest term in the block: that term's
positions, less its offset in the phrase, are the possible starts, and the offset-adjusted lists
of the other terms are intersected with them, rarest first.  With ``slack`` above 0 a term may stand
that many words off its place (a proximity match); with 0 matches are exact.

Items are searched in groups of bounded size, so what is sent to the workers at once does not grow
with the benchmark, and all of the index is read for every group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, read_corpus, slices
from churnlab.llm.hashing import WordHasher, byte_table
from churnlab.session import materialize

WINDOW = 10
#: Bytes of benchmark text that are searched at once.
GROUP_BYTES = 4 << 20
#: Possible starts that one step holds in memory.
STARTS = 1 << 19
#: Words are runs of these bytes: digits, small letters, and everything beyond ASCII.
WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isdigit()
                              and not "a" <= chr(b) <= "z"))
INDEX = ("doc array<long>, n_words array<int>, term array<long>, count array<int>, "
         "position array<int>")
MATCHES = "array<struct<item:string,start:int,end:int>>"


def _lowered(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode().lower() for t in texts]


@dataclass
class Phrases:
    """Distinct windows of a group of items, and the items that hold each of them."""

    terms: np.ndarray  # windows x WINDOW, padded with 0
    length: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], window: int) -> Phrases:
        hashes, counts = WordHasher(WORD_BYTES).hashes(_lowered(texts))
        found: dict[tuple, dict[str, None]] = {}
        start = 0
        for item, n in zip(ids, counts.tolist()):
            words = hashes[start:start + n].tolist()
            start += n
            for i in range(max(1, n - window + 1) if n else 0):
                found.setdefault(tuple(words[i:i + window]), {})[item] = None
        terms = np.zeros((len(found), window), np.uint64)
        for row, words in zip(terms, found):
            row[:len(words)] = words
        return cls(terms, np.array([len(w) for w in found], np.int64), [[*i] for i in
                                                                       found.values()])


def build_index(docs: DataFrame, terms: np.ndarray, gap: int, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Postings of ``terms`` (sorted hashes) in blocks of documents, ``gap`` words apart."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches):
        hasher, terms = WordHasher(WORD_BYTES), wanted.value
        for part in slices(batches, 1, 2 << 20):
            hashes, counts = hasher.hashes(_lowered(part.column(1).to_pylist()))
            position = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * gap, counts)
            term = np.searchsorted(terms, hashes)
            term[term == len(terms)] = 0
            kept = terms[term] == hashes if len(terms) else np.zeros(len(hashes), bool)
            order = np.argsort(term[kept], kind="stable")
            found, n = np.unique(term[kept], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(kind)) for values, kind in (
                (part.column(0).to_pylist(), pa.int64()), (counts, pa.int32()),
                (terms[found].view(np.int64), pa.int64()), (n, pa.int32()),
                (position[kept][order], pa.int32()))],
                ["doc", "n_words", "term", "count", "position"])

    return map_arrow(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")),
                     index, INDEX)


def find_phrases(phrases: Phrases, term: np.ndarray, count: np.ndarray, position: np.ndarray,
                 slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences (window, start) in one block of the index."""
    at = np.searchsorted(term, phrases.terms)
    at[at == len(term)] = 0
    used = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
    possible = np.flatnonzero(((term[at] == phrases.terms) | ~used).all(1))
    often = np.where(used, count[at], np.iinfo(np.int64).max)[possible]
    rarest = np.argsort(often, axis=1, kind="stable")
    begin = np.cumsum(count) - count
    postings = np.repeat(np.arange(len(term)), count) << 32 | position
    windows, starts = [], []
    work = np.cumsum(often[np.arange(len(possible)), rarest[:, 0]])
    for rows in np.split(np.arange(len(possible)),
                         np.searchsorted(work, np.arange(STARTS, work[-1], STARTS))
                         if len(work) else []):
        offset = rarest[rows, 0]
        first = at[possible[rows], offset]
        n = count[first]
        row = np.repeat(rows, n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = position[np.repeat(begin[first], n) + inside] - np.repeat(offset, n)
        possible_start = start >= -slack
        row, start = row[possible_start], start[possible_start]
        for turn in range(1, phrases.terms.shape[1]):
            offset = rarest[row, turn]
            list_start, expected = at[possible[row], offset] << 32, start + offset
            lowest = list_start | np.maximum(expected - slack, 0)
            near = np.minimum(np.searchsorted(postings, lowest), len(postings) - 1)
            ok = (postings[near] >= lowest) & (postings[near] <= list_start + expected + slack)
            ok |= turn >= phrases.length[possible[row]]
            row, start = row[ok], start[ok]
        windows.append(possible[row])
        starts.append(start)
    if not windows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(windows), np.concatenate(starts)


def search_index(index: DataFrame, phrases: Phrases, gap: int, slack: int = 0) -> DataFrame:
    """``doc``, ``n_words`` and ``matches`` of every indexed document.

    A match is an item and a range of word positions; overlapping windows of an item are one.
    """
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches):
        phrases = sent.value
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in batches:
            for i in range(batch.num_rows):
                docs = batch.column(0)[i].values
                n_words, term, count, position = (
                    batch.column(c)[i].values.to_numpy().astype(np.int64) for c in range(1, 5))
                begin = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * gap
                matches: list[list[dict]] = [[] for _ in n_words]
                if len(term):
                    window, start = find_phrases(phrases, term.view(np.uint64), count, position,
                                                 slack)
                    doc = np.searchsorted(begin - slack, start, "right") - 1
                    open_at: dict[tuple[int, str], dict] = {}
                    for w, s, d in sorted(zip(window.tolist(), start.tolist(), doc.tolist()),
                                          key=lambda m: m[1]):
                        s -= int(begin[d])
                        end = s + int(phrases.length[w])
                        for item in phrases.items[w]:
                            last = open_at.get((d, item))
                            if last and s <= last["end"]:
                                last["end"] = max(last["end"], end)
                                continue
                            last = {"item": item, "start": max(s, 0), "end": end}
                            open_at[d, item] = last
                            matches[d].append(last)
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(n_words, pa.int64()), pa.array(matches, kind)],
                    ["doc", "n_words", "matches"])

    return map_arrow(index, search, f"doc long, n_words long, matches {MATCHES}")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       slack: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` (long), ``n_words`` and ``matches`` with ``benchmark`` of every document.

    An item (``item_id``, ``text``) occurs where ``window`` of its consecutive words do; an item
    of fewer words must occur whole.  Letters A-Z count as small.  Null and empty texts have no
    words.  Keys must be distinct if the benchmark is larger than one group.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.coalesce("text", F.lit("")).alias("text")).where("item is not null")
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    gap, found = window + 2 * slack, []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect()
        phrases = Phrases.of([r.item for r in rows], [r.text for r in rows], window)
        terms = np.unique(phrases.terms[phrases.terms > 0])
        index = materialize(build_index(docs, terms, gap, key, text))
        found.append(search_index(index, phrases, gap, slack))
    result = found[0] if groups == 1 else reduce(DataFrame.unionByName, found).groupBy("doc").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return result.withColumnRenamed("doc", key)


def matched_words(matches):
    """How many word positions lie in any match."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("at"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start, m.end)))
    return F.aggregate(spans, state, lambda s, m: F.struct(
        (s.n + F.greatest(m.end - F.greatest(m.start, s.at), F.lit(0))).alias("n"),
        F.greatest(s.at, m.end).alias("at")), lambda s: s.n)


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that occur in ten-word windows of benchmark items."""
    found = find_contamination(*(read_corpus(spark, tables_dir, t) for t in
                                 ("documents", "benchmark")))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item)))
    return found.select(
        "doc_id", "n_words", matched_words("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))
