"""Spelling variants against brute force; all words are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from churnlab.llm import variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts
                     for w in variants.RUN.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    draw = random.Random(8)
    stems = ["".join(draw.choices("abcéo", k=draw.randrange(4, 9))) for _ in range(40)]
    texts = []
    for _ in range(300):
        word = draw.choice(stems[:1 + draw.randrange(40)])
        at = draw.randrange(len(word))
        changed = [word, word[:at] + word[at + 1:], word[:at] + "bÉx"[at % 3] + word[at:]]
        texts.append(f"{draw.choice(changed)} {word.upper() if at else word}, {word}1{draw.choice(changed)}")
    chain = ["aaaaaaaa"] * 40 + ["aaaaaaab"] * 20 + ["aaaaaabb"] * 10 + ["aaaaabbb"] * 5
    long = ["q" * 700, "q" * 701] * 3 + ["q" * 350 + "z" + "q" * 350] * 3
    return texts + chain + long + [None, "", " ", "Ünïcødé ÷× ÿ漢字"] + ["same row words"] * 3


def grouped(out):
    rows = out.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(t, "other", 1) for t in made_up_texts()],
                                 "text string, word string, n int").repartition(5).cache()


def test_groups_equal_brute_force(docs):
    want = expected(made_up_texts())
    assert grouped(variants.group_variants(docs)) == want
    assert want["aaaaabbb"][1] == "aaaaaaaa"  # over three forms


def test_split_indexes_find_the_same(docs, monkeypatch):
    monkeypatch.setattr(variants, "PART", 7)
    assert grouped(variants.group_variants(docs)) == expected(made_up_texts())


def test_each_pair_comes_once():
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("ab", k=draw.randrange(5, 9))) for _ in range(300)})
    half = np.array([len(w) // 2 for w in words])
    pairs = [(words[a], words[b]) for a, b in zip(*variants.one_edit_apart(words, half, words))]
    assert sorted(pairs) == sorted((a, b) for a, h in zip(words, half) for b in words
                                   if one_apart(a, b) and a[:h] == b[:h])


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert variants.group_variants(empty).count() == 0
    assert variants.group_variants(spark.createDataFrame([("one word",)], "text string")).count() == 0
