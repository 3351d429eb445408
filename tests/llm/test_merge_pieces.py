"""Merges against the sentencepiece library; all texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from churnlab.llm import merge_pieces

ODD = [None, "", " ", "  two  blanks ", "\n\n lines\r\n\ttabs", "▁ a▁b ▁", "\x00nul", "漢字 かな 🎉é é",
       "<s> </s> <unk> <0x41>", "x" * 900, "=====--_{a}_.²." * 9, "don't (stop) f(x)=x_1", "٣٤ x²", "a " * 900]


def odd_texts(n=150):
    draw = random.Random(5)
    letters = "abcdeinorst" * 3 + " " * 6 + ".,'_\n-éñ1²漢▁"
    return ODD + ODD[:4] + ["".join(draw.choices(letters, k=draw.randrange(300))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return merge_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], merge_pieces.MODEL))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_ids_equal_the_library_and_decode(spark, model, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "other", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, key array<int>")
    encoded = merge_pieces.encode_pieces(docs.repartition(3), model)
    rows = merge_pieces.decode_pieces(encoded, model).collect()
    assert len(rows) == len(texts) and all(r.agrees for r in encoded.collect())
    for r in rows:
        assert r.token_ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == library.decode(r.token_ids)


def test_heap_and_side_by_side_merges_agree(model):
    encoder = merge_pieces.MergeEncoder(model)
    words = sorted({w for t in odd_texts() if t for w in encoder.words(encoder.library.normalize(t))
                    if len(w) <= 40 and min(encoder.single[list(map(ord, w))]) >= 0})
    assert list(encoder.merge_beside(words)) == list(map(encoder.merge, words))


def test_long_texts_are_cut_between_words(model, library, monkeypatch):
    monkeypatch.setattr(merge_pieces, "PART", 50)
    text = " ".join(t for t in odd_texts(40) if t)
    (ids, agrees), = merge_pieces.MergeEncoder(model).encode([text])
    assert agrees and np.frombuffer(ids, np.int32).tolist() == library.encode(text)


def test_forgotten_words_are_merged_again(model, library, monkeypatch):
    monkeypatch.setattr(merge_pieces, "REMEMBERED", 20)
    encoder = merge_pieces.MergeEncoder(model)
    for text in [t for t in odd_texts(30) if t] * 2:
        assert np.frombuffer(encoder.encode([text, ""])[0][0], np.int32).tolist() \
            == library.encode(text)


def test_a_differing_word_is_reported(model):
    encoder = merge_pieces.MergeEncoder(model)
    cost, _ = encoder.piece["lo"]
    encoder.piece["lo"] = cost, 300  # a wrong id, as a faulty vocabulary table would give
    encoder._tabulate()
    assert [agrees for _, agrees in encoder.encode(["zlo", "other words"])] == [False, True]


def test_query_returns_counts_and_digests(spark, tmp_path, library):
    texts = dict(enumerate(odd_texts(20)))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in merge_pieces.corpus_piece_ids(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert merge_pieces.decode_pieces(merge_pieces.encode_pieces(empty, model), model).count() == 0
