"""Ranked search against plain scoring of every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from churnlab.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, queries, best=20):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counted:
            m = 75 + 25 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in
                enumerate(sorted(s for s in scores if s[0])[:best], 1)]
    return sorted(out)


def made_up_rows(seed=4, n=400):
    draw = random.Random(seed)
    word = lambda: f"W{int(draw.paretovariate(0.7)) % 300}é"
    texts = [" ".join(word() for _ in range(draw.choice([1, 5, 40, 300]))) for _ in range(n)]
    texts += [None, "", "...", *texts[:60], "a-b_C1`{漢字}", "x" * 500, "W1é " * 3000]
    queries = [" ".join(word() for _ in range(draw.choice([1, 6, 60]))) for _ in range(25)]
    return list(enumerate(texts)), [(f"q{i}", q) for i, q in enumerate(
        queries + [texts[3], "nowhere", None, "", "A B 漢字 c1 b"])]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


def ranked(spark, docs, queries):
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in docs],
                                 "doc_id long, text string, score string, item string")
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, rank int")
    return sorted(map(tuple, ranking.rank_documents(docs.repartition(3), queries).collect()))


def test_ranks_equal_plain_scoring(spark, rows):
    assert ranked(spark, *rows) == expected(*rows)


def test_many_blocks_and_passes_rank_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(ranking, "CELLS", 1)
    monkeypatch.setattr(ranking, "QUERY_TERMS", 200)
    assert ranked(spark, *rows) == expected(*rows)


def test_repeated_rows(spark):
    docs, queries = [(1, "a b"), (1, "a b"), (2, "b c"), (3, "d")], [("q", "a b"), ("q", "a b")]
    assert ranked(spark, docs, queries) == expected(docs, queries[:1])


def test_empty_tables(spark):
    some = [(1, "a b")], [("q", "a")]
    assert ranked(spark, [], some[1]) == ranked(spark, some[0], []) == []
    assert ranked(spark, [(1, None), (2, "")], some[1]) == []
