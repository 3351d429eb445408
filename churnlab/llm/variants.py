"""Spelling variants: words one edit apart, found with FM-indexes, and the form each stems from.

Of two words one edit apart, the first or the second half of the one stands unchanged in the other.
So there are two searches: match the first half exactly and extend it to the right allowing one error,
or match the second half exactly and extend it to the left allowing one.  Each extends in one
direction only and uses the index of that direction, made of the delimited words read backwards or
forwards.  A set of matches is an interval of suffix ranks, and one more character narrows it.

Words that match share two letters at their unchanged end, so words are dealt by these letters to
indexes of bounded size.  Where one pair of letters has too many words for an index, they are split,
and the searching words visit every part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, pieces, slices
from churnlab.session import materialize, ship_package

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Least code points and occurrences of a word.  Half of the shortest one has two letters.
SHORTEST, RAREST = 5, 3
#: A form is at least this many times as frequent as its variant.
MORE = 2
#: Words of one index, and words that search it in one task.
PART = 50_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Characters of an index: the end of all, the end of a word; letters follow.
LAST, END = 0, 1


class SuffixRanks:
    """FM-index that puts characters in front of its matches.

    A match is an interval of ranks: those of all suffixes that begin with it.
    """

    def __init__(self, text: np.ndarray):
        """``text`` ends with ``LAST``, which occurs nowhere else."""
        n, width, rank = len(text), 1, text.astype(np.int64)
        while True:  # suffixes are told apart by beginnings of 2, 4, 8, ... characters
            behind = np.zeros(n, np.int64)
            behind[:max(0, n - width)] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + behind
            self.position = np.argsort(key, kind="stable")
            new = np.diff(key[self.position], prepend=-1) > 0
            rank[self.position] = np.cumsum(new) - 1
            if new.all():
                break
            width *= 2
        self.size = n + 1
        #: Pairs of a rank and the character before its suffix, sorted by character.  The place of
        #: (c, rank) among them is the rank of the suffix that has c in front.
        self.fronts = np.sort(text[self.position - 1].astype(np.int64) * self.size + np.arange(n))

    def extend(self, low: np.ndarray, high: np.ndarray, char: np.ndarray) -> tuple:
        """The intervals of [low, high) with ``char`` in front; empty ones have no match."""
        front = char * self.size
        return np.searchsorted(self.fronts, front + low), np.searchsorted(self.fronts, front + high)


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by ``END``, and where each word starts."""
    joined = np.frombuffer(("\x01".join(words) + "\x01").encode("utf-32-le"), np.uint32)
    return joined, np.cumsum([0, *(len(w) + 1 for w in words)])


def one_edit_apart(asking: list[str], exact: np.ndarray, words: list[str],
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs (asking word, word) of which one edit makes the other.

    Only edits behind the first ``exact`` letters of the asking word count.  ``words`` are distinct;
    every pair comes once.
    """
    letters, starts = _joined(asking)
    stored, stored_starts = _joined(words)
    alphabet = np.union1d([LAST, END], np.union1d(letters, stored))
    letters = np.searchsorted(alphabet, letters).astype(np.int64)
    # Putting characters in front extends to the right, as the words are stored backwards.
    text = np.concatenate([[END], np.searchsorted(alphabet, stored)])[::-1]
    index = SuffixRanks(np.append(text, LAST))
    others = np.arange(END + 1, len(alphabet))
    length = np.diff(starts) - 1

    query, at = np.arange(len(asking)), 0
    low, high = index.extend(np.zeros(len(asking), int), np.full(len(asking), len(text) + 1),
                             np.full(len(asking), END))
    branches = [(np.zeros(0, int),) * 4]
    while len(query):
        following = letters[starts[query] + at]
        open_ = np.flatnonzero(exact[query] <= at)
        if len(open_):
            # Equal beginnings have equal intervals, so each is extended by all letters once.
            first, same = np.unique(low[open_], return_index=True, return_inverse=True)[1:]
            once = open_[first]
            lows, highs = index.extend(low[once, None], high[once, None], others[None])
            which, letter = np.nonzero(highs > lows)
            n = np.bincount(which, minlength=len(once))
            owner = np.repeat(open_, n[same])
            entry = np.arange(len(owner)) + np.repeat(
                (np.cumsum(n) - n)[same] - (np.cumsum(n[same]) - n[same]), n[same])
            which, letter = which[entry], letter[entry]
            error = others[letter] != following[owner]
            owner, which, letter = owner[error], which[error], letter[error]
            l, h = lows[which, letter], highs[which, letter]
            branches.append((query[owner], np.full(len(owner), at), l, h))  # one letter more
            inside = following[owner] != END
            branches.append((query[owner[inside]], np.full(inside.sum(), at + 1),  # another letter
                             l[inside], h[inside]))
            less = open_[following[open_] != END]  # one letter less: the last one of equal letters
            less = less[letters[starts[query[less]] + at + 1] != following[less]]
            branches.append((query[less], np.full(len(less), at + 1), low[less], high[less]))
        low, high = index.extend(low, high, following)
        going = (at < length[query]) & (high > low)
        query, low, high, at = query[going], low[going], high[going], at + 1

    query, at, low, high = map(np.concatenate, zip(*branches))
    pairs = [(np.zeros(0, int),) * 2]
    while len(query):
        following = letters[starts[query] + at]
        low, high = index.extend(low, high, following)
        found = high > low
        ended = found & (following == END)
        pairs.append((query[ended], low[ended]))
        going = found & (following != END)
        query, at, low, high = query[going], at[going] + 1, low[going], high[going]
    query, rank = map(np.concatenate, zip(*pairs))
    # A match begins with the end of its word, counted from the end of the stored text.
    ends = len(text) - 1 - index.position[rank]
    return query, np.searchsorted(stored_starts, ends) - 1


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of Latin letters, A-Z in lower case.

    Null and empty texts have none; repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        batch = lambda: pa.RecordBatch.from_pydict(
            {"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for part in slices(batches, 0):
            for source in part.column(0).to_pylist():
                for piece in pieces(source or ""):
                    counts.update(RUN.findall(piece.encode().lower().decode()))
            if len(counts) > COUNTED:
                yield batch()
                counts.clear()
        yield batch()

    return map_arrow(docs.select(text), count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(words: DataFrame) -> DataFrame:
    """Every word for both searches, as a stored and as an asking one, dealt to tasks.

    The letters that choose an index are few, so the table of their counts is small.
    """
    both = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("ends", F.when(F.col("backwards"), F.substring("word", -2, 2))
                    .otherwise(F.substring("word", 1, 2)))
    order = Window.partitionBy("backwards").orderBy("ends").rowsBetween(Window.unboundedPreceding, -1)
    groups = both.groupBy("backwards", "ends").agg(F.count("*").alias("size")) \
        .withColumn("group", F.floor(F.coalesce(F.sum("size").over(order), F.lit(0)) / PART)) \
        .withColumn("parts", F.ceil(F.sum("size").over(Window.partitionBy("backwards", "group")) / PART))
    own, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("other")
    return both.join(groups.drop("size"), ["backwards", "ends"]) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("place", F.explode(F.array(
            F.struct(F.lit(False).alias("asks"), own.alias("part"), other.alias("turn")),
            F.struct(F.lit(True).alias("asks"), other.alias("part"), own.alias("turn"))))) \
        .select("backwards", "group", "place.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of words that differ by one letter inserted, deleted or replaced.

    ``words`` has distinct values ``word`` of at least ``SHORTEST`` code points and their ``n``, which
    comes back for ``near``.
    """

    def search(group: pa.Table) -> pa.Table:
        backwards = group.num_rows > 0 and group.column("backwards")[0].as_py()
        asks = group.column("asks")
        asking = group.filter(asks).column("word").to_pylist()
        stored = group.filter(pa.compute.invert(asks))
        words = stored.column("word").to_pylist()
        half = np.array([len(w) // 2 for w in asking])
        if backwards:
            turned = lambda some: [w[::-1] for w in some]
            query, near = one_edit_apart(turned(asking), np.array([len(w) for w in asking]) - half,
                                         turned(words))
            # Pairs with equal first halves are found by the other search.
            new = np.array([not words[b].startswith(asking[a][:half[a]])
                            for a, b in zip(query.tolist(), near.tolist())], bool)
            query, near = query[new], near[new]
        else:
            query, near = one_edit_apart(asking, half, words)
        return pa.table({"word": pa.array(asking, pa.string()).take(pa.array(query)),
                         "near": pa.array(words, pa.string()).take(pa.array(near)),
                         "n": stored.column("n").combine_chunks().take(pa.array(near))})

    ship_package(words.sparkSession)
    return _dealt(words).groupBy("backwards", "group", "part", "turn") \
        .applyInArrow(search, "word string, near string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following forms from word to word ends.

    Every round doubles the steps taken.  Counts at least double from form to form, so no path is
    longer than the binary logarithm of the largest count and few rounds do.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = materialize(now.join(ahead, "root", "left")
                            .select("word", F.coalesce("ahead", "root").alias("root"),
                                    F.col("ahead").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return now
        now = moved.drop("moved")


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of at least 5 letters and 3 occurrences with the form that it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The form is the most
    frequent word one edit away (of equal ones the first in code-point order) if it occurs at least
    twice as often, else null; ``root`` follows the forms to the last.  No texts, no words.
    """
    words = materialize(count_words(docs, text)
                        .where((F.col("n") >= RAREST) & (F.char_length("word") >= SHORTEST)))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), F.col("near"))).alias("best"))
    is_form = -F.col("best.col1") >= MORE * F.col("n")
    known = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")))
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
