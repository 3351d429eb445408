"""Byte-level BPE through a sentencepiece model built from the vocabulary alone.

A rank file lists byte strings and their merge ranks.  The model is written directly in
sentencepiece's format: every byte becomes one printable character, every vocabulary entry a piece
whose score is its negative rank (so the lowest rank merges first, as byte-level BPE demands), and
the text is left as it is (no normalisation).  Texts are split by the vocabulary's pattern and
each distinct pre-token is encoded once per worker; decoding looks the bytes of each id up again.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, pieces, read_corpus, slices

#: The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_50k.tiktoken"
#: Byte b is written as the character FIRST_CHAR + b; none of these is white space.
FIRST_CHAR = 0x100
_SHIFTED = {b: FIRST_CHAR + b for b in range(256)}
#: A character that no piece holds, so nothing merges across it.
APART = chr(FIRST_CHAR + 256)
#: What follows a blank that may belong to the white space before it.
NO_WORD = regex.compile(r"\s|\Z").match
#: Distinct pre-tokens that a worker remembers, and the longest one it remembers.
REMEMBERED, LONGEST = 500_000, 40


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value & (1 << 64) - 1)


def as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_SHIFTED)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which the id of a piece is its rank.

    The unknown piece that the format demands takes the first free id and is never produced,
    because every single byte is in the vocabulary.
    """
    out = bytearray()
    for rank, token in enumerate(vocabulary):
        piece = _message(1, as_chars(token).encode()) + struct.pack("<Bf", 2 << 3 | 5, -rank)
        out += _message(1, piece)
    out += _message(1, _message(1, b"<unk>") + struct.pack("<Bf", 2 << 3 | 5, 0.0) + _number(3, 2))
    trainer = _number(3, 2) + _number(40, len(vocabulary))  # BPE, and the unknown piece's id
    trainer += b"".join(_number(field, -1) for field in (41, 42, 43))  # no begin, end or padding
    plain = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return bytes(out + _message(2, trainer) + _message(3, plain))


class Encoder:
    """Encodes texts in one worker, remembering the ids of frequent pre-tokens."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.words: dict[str, int] = {}

    def _encode(self, tokens: list[str]) -> list[bytes]:
        encode = self.model.encode  # one by one: encoding a list starts threads for every call
        return [array("I", encode(as_chars(t.encode()))).tobytes() for t in tokens]

    def parts(self, text: str) -> Iterator[bytes]:
        """Ids (packed, 32 bits each) of the text, piece by piece."""
        for piece in pieces(text):
            tokens = self.split(piece)
            new = [t for t in set(tokens) if t not in self.known]
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, list(set(tokens))
            self.known.update(zip(new, self._encode(new)))
            yield b"".join(map(self.known.__getitem__, tokens))
            for token in new:
                if len(token) > LONGEST:
                    del self.known[token]

    def encode(self, text: str) -> bytes:
        return b"".join(self.parts(text))

    def _learn(self, words: list[str]) -> None:
        """Remember the number of ids of each word with a blank before it, encoding all in one call."""
        tokens = [self.split(f" {w}") for w in words]
        chars = APART.join([t.encode().decode("latin-1") for ts in tokens for t in ts])
        ids, unknown = self.model.encode(chars.translate(_SHIFTED)), self.model.unk_id()
        ends = [-1, *(i for i, n in enumerate(ids) if n == unknown), len(ids)]
        start = 0
        for word, ts in zip(words, tokens):
            end = start + len(ts)
            self.words[word] = ends[end] - ends[start] - len(ts)
            start = end

    def count(self, text: str) -> int:
        """Number of ids, without putting them together.

        A pre-token has a blank only at its start, so the words between single blanks are counted each
        by itself, which needs no search for pre-tokens in words that are known.
        """
        first, *words = text.split(" ")
        new = [w for w in set(words) if w not in self.words]
        if any(map(NO_WORD, new)):
            return sum(map(len, self.parts(text))) // 4
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, list(set(words))
        if new:
            self._learn(new)
        n = sum(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > LONGEST:
                del self.words[word]
        return n + sum(map(len, self.parts(first))) // 4 if first else n


def encode_texts(docs: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` of each row: the ids packed as little-endian 32-bit integers.

    Null and empty texts give no ids; repeated rows stay repeated.  The model travels to the
    workers as a broadcast variable; its size is that of the vocabulary, whatever the corpus.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(vocabulary))

    def encode(batches):
        encoder = Encoder(model.value)
        for part in slices(batches, 1):
            ids = [encoder.encode(t) if t else b"" for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                             ["key", "token_ids"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_arrow(source, encode, f"key {source.dtypes[0][1]}, token_ids binary") \
        .withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
               ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for (null ids: none)."""
    table = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        of = table.value.__getitem__
        for part in slices(batches, 1):
            texts = [b"".join(map(of, array("I", packed or b""))) for packed in
                     part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1),
                                              pa.array(texts, pa.binary())],
                                             ["key", "token_ids", "decoded"])

    source = encoded.select(F.col(key).alias("key"), F.col(ids).alias("token_ids"))
    return map_arrow(source, decode,
                     f"key {source.dtypes[0][1]}, token_ids binary, decoded binary") \
        .withColumnRenamed("key", key)


def corpus_token_ids(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and decoded bytes."""
    vocabulary = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    docs = read_corpus(spark, tables_dir, "documents")
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
