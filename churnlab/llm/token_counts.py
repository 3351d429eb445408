"""Token counts that stay current while documents are edited.

A document is cut at places where no token can cross into segments of about ``SEGMENT`` characters,
and a segment tree keeps the characters and tokens below every node.  An edit encodes again only the
segments it touches, with their neighbours where the edit spoils the cut between them, and
updates the sums on the way to the root.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.byte_bpe import Encoder, sentencepiece_model
from churnlab.llm.common import map_arrow, pieces, slices

SEGMENT = 128
TREE = "struct<chars:array<int>,tokens:array<int>>"
_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def _clean_cut(before: str, after: str) -> bool:
    return (before.isalnum() or before == "_") and after in " \n"


class SegmentTree:
    """Sums over segments: node i has the children 2i and 2i + 1, and node 1 is the whole text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = list(chars), list(tokens)
        self.leaves = len(self.chars) // 2

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> SegmentTree:
        """A tree over (characters, tokens) of each segment."""
        leaves = 1 << max(0, (len(segments) - 1).bit_length())
        chars, tokens = [0] * (2 * leaves), [0] * (2 * leaves)
        for i, (c, n) in enumerate(segments, start=leaves):
            chars[i], tokens[i] = c, n
        for i in range(leaves - 1, 0, -1):
            chars[i] = chars[2 * i] + chars[2 * i + 1]
            tokens[i] = tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def segment_at(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place`` (or the last one), and its start."""
        node, start, place = 1, 0, min(place, max(self.chars[1] - 1, 0))
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def put(self, segment: int, chars: int, tokens: int) -> None:
        node = segment + self.leaves
        more, gain = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += gain
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; the new text and how much of it was encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, begin = self.segment_at(start)
        last, at = self.segment_at(max(end - 1, start))
        finish = at + self.chars[last + self.leaves]
        while True:
            part = text[begin:start] + new + text[end:finish]
            left, right = text[max(begin - 1, 0):begin], text[finish:finish + 1]
            if left and (part or right) and not _clean_cut(left, (part or right)[0]):
                first, begin = self.segment_at(begin - 1)
            elif right and (part or left) and not _clean_cut((part or left)[-1], right):
                last, at = self.segment_at(finish)
                finish = at + self.chars[last + self.leaves]
            else:
                break
        cut = [(len(p), count(p)) for p in pieces(part, SEGMENT)] if part else []
        if len(cut) > last - first + 1:
            leaves = [*zip(self.chars[self.leaves:], self.tokens[self.leaves:])]
            whole = leaves[:first] + cut + leaves[last + 1:]
            grown = SegmentTree.over([s for s in whole if s[0]])
            self.chars, self.tokens, self.leaves = grown.chars, grown.tokens, grown.leaves
        else:
            for i in range(first, last + 1):
                self.put(i, *(cut[i - first] if i - first < len(cut) else (0, 0)))
        return text[:begin] + part + text[finish:], len(part)


@lru_cache(1)
def worker_encoder(model: bytes) -> Encoder:
    """The worker's encoder, which keeps the pre-tokens it knows from task to task."""
    return Encoder(model)


def _counted(docs: DataFrame, vocabulary: list[bytes], step, columns: str) -> DataFrame:
    """Run ``step(encoder, row)`` on every row; ``columns`` describe what it adds to the key."""
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(vocabulary))
    key = docs.dtypes[0][1]
    types = [("text", pa.string()), ("n_tokens", pa.int64()), ("tree", _ARROW_TREE),
             ("n_encoded", pa.int64())]

    def run(batches):
        encoder = worker_encoder(model.value)
        for part in slices(batches, 1, 1 << 20):
            done = [step(encoder, *row[1:]) for row in zip(*(c.to_pylist() for c in part.columns))]
            values = [pa.array(v, t) for v, (_, t) in zip(zip(*done), types)]
            yield pa.RecordBatch.from_arrays([part.column(0), *values],
                                             ["key", *(n for n, _ in types)])

    return map_arrow(docs, run, f"key {key}, {columns}")


_STATE = f"text string, n_tokens long, tree {TREE}, n_encoded long"


def count_tokens(docs: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``text``, ``n_tokens``, ``tree`` and ``n_encoded`` (characters) of each document.

    This is the state to keep and to hand to ``update_counts``.  Null texts become empty ones with
    no tokens; repeated rows stay repeated.
    """
    def step(encoder, text):
        text = text or ""
        tree = SegmentTree.over([(len(p), encoder.count(p)) for p in pieces(text, SEGMENT)])
        return text, tree.tokens[1], {"chars": tree.chars, "tokens": tree.tokens}, len(text)

    return _counted(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), vocabulary,
                    step, _STATE).withColumnRenamed("key", key)


def update_counts(state: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
                  edits: str = "edits") -> DataFrame:
    """The state after ``edits``, an array of (``start``, ``end``, ``text``) for each document.

    Edits apply in order; places are characters of the text as the edit finds it, and are moved
    into the text if they lie outside.  Null edits and null replacements change or insert nothing.
    ``n_encoded`` tells how many characters had to be encoded again.
    """
    def step(encoder, text, tree, edits):
        tree, encoded = SegmentTree(tree["chars"], tree["tokens"]), 0
        for e in edits or []:
            if e is not None:
                text, n = tree.edit(text, e["start"] or 0, e["end"] or 0, e["text"] or "",
                                    encoder.count)
                encoded += n
        return text, tree.tokens[1], {"chars": tree.chars, "tokens": tree.tokens}, encoded

    return _counted(state.select(F.col(key).alias("key"), "text", "tree",
                                 F.col(edits).alias("edits")), vocabulary, step, _STATE) \
        .withColumnRenamed("key", key)
