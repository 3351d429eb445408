"""SentencePiece encoding and decoding for vocabularies of merges (BPE models).

A text is normalised as its model says and starts as single characters.  All adjacent pairs that form
a piece wait on an agenda; the pair of highest score (of equal ones, the leftmost) merges and makes
new pairs with its neighbours, until none is left.  Characters without a piece become bytes.

No piece of most vocabularies reaches over the start of a word, a line break or, with few exceptions,
the border of letters and signs.  Texts are cut there, and each worker remembers the ids of the words.  The new words of an Arrow batch are merged side by
side, each pass taking the best pair of every word's agenda; long ones have a heap of their own.  All
of them are also given to the sentencepiece library, and each text tells whether the two agreed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, read_corpus, slices

MODEL = "piece_bpe_32k.model"
#: Stands for a blank in normalised texts and in pieces.
BLANK = "▁"
#: The last character before a cut between words.
EDGE = re.compile(f"[^{BLANK}](?={BLANK})|\n")
#: New words that a worker remembers before it forgets those not seen for as long, and the longest
#: one that is remembered and merged beside others.
REMEMBERED, LONGEST = 400_000, 40
#: Characters of a long text that are split into words at once.
PART = 1 << 20
#: Cost of a pair that forms no piece.
NEVER = np.iinfo(np.int32).max


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the words of a normalised text that no piece connects.

    Letters and digits are cut from signs, but for those that stand beside a sign in some piece.
    """
    mixed = {letter for piece in pieces for pair in zip(piece, piece[1:]) if BLANK not in pair
             for letter in pair if letter.isalnum() and not all(map(str.isalnum, pair))}
    signs = rf"[\W_{''.join(sorted(mixed))}]"
    return re.compile(rf"{BLANK}*(?:(?:(?!{signs})\w)+|(?:(?![{BLANK}\n]){signs})+)|{BLANK}+|\n+")


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART and (cut := EDGE.search(text, start + PART)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class MergeEncoder:
    """Encodes texts by the merges of one model and compares new words with the library."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i)
                                        or library.is_unknown(i) or library.is_unused(i))]
        cost = np.unique([-library.get_score(i) for i in plain], return_inverse=True)[1]
        #: Cost (0 for the highest score) and id of every piece that merges can form.
        self.piece = {library.id_to_piece(i): (c, i) for i, c in zip(plain, cost.tolist())}
        self.apart = not any(map(EDGE.search, self.piece)) \
            and library.normalize("\na\n b").endswith(f"\na\n{BLANK}b")
        self.words = word_pattern(self.piece).findall
        #: Packed ids of remembered words, the same for less recent ones, and all words that the
        #: library encodes otherwise.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self._tabulate()

    def _tabulate(self) -> None:
        """Tables of the pairs of pieces that form a piece, and of the pieces of one character."""
        piece = self.piece
        pairs = sorted((piece[whole[:cut]][1] << 32 | piece[whole[cut:]][1], cost, i)
                       for whole, (cost, i) in piece.items() for cut in range(1, len(whole))
                       if whole[:cut] in piece and whole[cut:] in piece)
        keys, costs, merged = zip(*pairs, (np.iinfo(np.int64).max, NEVER, -1))
        self.pairs = np.array(keys, np.int64)
        self.costs, self.merged = np.array(costs, np.int32), np.array(merged, np.int32)
        self.single = np.full(0x110000, -1, np.int32)
        for whole, (_, i) in piece.items():
            if len(whole) == 1:
                self.single[ord(whole)] = i

    def merge(self, text: str) -> bytes:
        """Packed ids of a normalised text of any length, by a heap of its adjacent pairs."""
        piece, parts = self.piece, list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = [(piece[pair][0], left, left + 1, pair)
                  for left, pair in enumerate(map("".join, zip(parts, parts[1:])))
                  if pair in piece]
        heapify(agenda)
        while agenda:
            _, left, right, merged = heappop(agenda)
            if after[left] != right or len(parts[left]) + len(parts[right]) != len(merged):
                continue  # one of the two has merged with another neighbour since
            parts[left], parts[right] = merged, ""
            following = after[left] = after[right]
            after[right] = -1
            if following < len(parts):
                before[following] = left
                pair = merged + parts[following]
                if pair in piece:
                    heappush(agenda, (piece[pair][0], left, following, pair))
            if before[left] >= 0:
                pair = parts[before[left]] + merged
                if pair in piece:
                    heappush(agenda, (piece[pair][0], before[left], left, pair))
        out = array("i")
        for part in filter(None, parts):
            if part in piece:
                out.append(piece[part][1])
            else:
                out.extend(self.bytes[b] for b in part.encode())
        return out.tobytes()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and id of the pieces that pairs form; -1 on the right is the end of a word."""
        pair = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.searchsorted(self.pairs, pair)
        at[(self.pairs[at] != pair) | (right < 0)] = -1
        return self.costs[at], self.merged[at]

    def merge_beside(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of words whose characters all are pieces."""
        lengths = np.array([len(w) for w in words])
        column = np.arange(lengths.max() + 1)
        ids = np.full((len(words), len(column)), -1, np.int32)
        ids[column < lengths[:, None]] = self.single[_code_points("".join(words))]
        cost = np.full(ids.shape, NEVER, np.int32)
        cost[:, :-1] = self._look_up(ids[:, :-1], ids[:, 1:])[0]
        row, done = np.arange(len(words)), np.full_like(ids, -1)
        while len(row):
            at = cost.argmin(1)
            going = cost[np.arange(len(row)), at] < NEVER
            done[row[~going], :ids.shape[1]] = ids[~going]
            row, ids, cost, at = row[going], ids[going], cost[going], at[going]
            each = np.arange(len(row))
            merged = self._look_up(ids[each, at], ids[each, at + 1])[1]
            behind = column[:ids.shape[1] - 1] > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])  # the right one of each pair goes
            cost = np.where(behind, cost[:, 1:], cost[:, :-1])
            ids[each, at] = merged
            inner = at + 1 < ids.shape[1]
            cost[each, at] = NEVER
            cost[each[inner], at[inner]] = self._look_up(
                merged[inner], ids[each[inner], at[inner] + 1])[0]
            inner = at > 0
            cost[each[inner], at[inner] - 1] = self._look_up(
                ids[each[inner], at[inner] - 1], merged[inner])[0]
        packed, start = done[done >= 0].tobytes(), 0
        for end in (4 * np.cumsum((done >= 0).sum(1))).tolist():
            yield packed[start:end]
            start = end

    def _agrees(self, words: list[str]) -> bool:
        """Whether the library gives these words, each on a line of its own, their known ids."""
        begin = np.array(self.library.encode("\n"), np.int32)
        expected = begin.tobytes() + begin[-1:].tobytes().join(map(self.known.get, words))
        source = "\n" + "\n".join(words).replace(BLANK, " ")
        return np.array(self.library.encode(source), np.int32).tobytes() == expected

    def learn(self, words: list[str]) -> None:
        """Merge new words, remember their ids, and compare them with those of the library."""
        short = [w for w in words if len(w) <= LONGEST]
        if short:
            starts = np.cumsum([0, *map(len, short[:-1])])
            plain = np.minimum.reduceat(self.single[_code_points("".join(short))], starts) >= 0
            short = list(compress(short, plain.tolist()))
        if short:
            self.known.update(zip(short, self.merge_beside(short)))
        for word in set(words).difference(short):
            self.known[word] = self.merge(word)
        if not self._agrees(words):
            self.differing.update(w for w in words if not self._agrees([w]))

    def _encode_words(self, texts: list[list[str]]) -> list[tuple[bytes, bool]]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = set().union(*texts).difference(self.known)
        seen = new.intersection(self.older)
        self.known.update(zip(seen, map(self.older.__getitem__, seen)))
        new -= seen
        if new:
            self.learn(list(new))
        out = [(b"".join(map(self.known.__getitem__, words)), self.differing.isdisjoint(words))
               for words in texts]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Packed ids of each text, and whether the library gives the same for all of its words."""
        normal = list(map(self.library.normalize, texts))
        if not self.apart:
            ids = list(map(self.merge, normal))
            return [(i, self.library.encode(t) == array("i", i).tolist())
                    for i, t in zip(ids, texts)]
        if len(texts) > 1:
            return self._encode_words(list(map(self.words, normal)))
        parts = [self._encode_words([self.words(part)])[0] for t in normal for part in _parts(t)]
        return [(b"".join(ids for ids, _ in parts), all(agreed for _, agreed in parts))]


@lru_cache(1)
def worker_encoder(model: bytes) -> MergeEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return MergeEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                  ) -> DataFrame:
    """``key``, ``token_ids`` (array of int) and ``agrees`` of each row, without begin or end ids.

    ``agrees`` tells whether the sentencepiece library gives every word of the text the same ids.
    Null and empty texts have no ids; repeated rows stay repeated.  The broadcast model is as large
    as its vocabulary, whatever the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for part in slices(batches, 1, 1 << 20):
            packed, agrees = zip(*encoder.encode([t or "" for t in part.column(1).to_pylist()]))
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                 pa.array(agrees, pa.bool_())], ["key", "token_ids", "agrees"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_arrow(source, encode,
                     f"key {source.dtypes[0][1]}, token_ids array<int>, agrees boolean") \
        .withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: bytes, key: str = "doc_id",
                  ids: str = "token_ids") -> DataFrame:
    """``key``, ``token_ids`` and ``decoded``, the text that the library makes of the ids.

    Null and empty lists give an empty text; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for part in slices(batches, 1):
            texts = [library.decode(row) if row else "" for row in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string())],
                ["key", "token_ids", "decoded"])

    source = encoded.select(F.col(key).alias("key"), F.col(ids).alias("token_ids"))
    return map_arrow(source, decode,
                     f"key {source.dtypes[0][1]}, token_ids array<int>, decoded string") \
        .withColumnRenamed("key", key)


def corpus_piece_ids(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and decoded text."""
    content = read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    encoded = encode_pieces(read_corpus(spark, tables_dir, "documents"), content)
    return decode_pieces(encoded, content).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
