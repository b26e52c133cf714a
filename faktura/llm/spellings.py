"""Spelling variants: words one letter apart, each led to its common form.

Near words are found with a trie over letter-group counts: its levels are groups of
letters, and a word goes down by how many letters it has of each. One inserted,
deleted or replaced letter changes these counts by at most one letter too many and
one too few, so a depth-first search that spends this budget meets every near word.
The words at the leaves it reaches are compared letter by letter.

The vocabulary is never in one place: words of one length and equal counts in the
first ``SPREAD_LEVELS`` levels form a subtree, which one task searches for all words
whose budget reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faktura.llm.words import raw_bytes, spans, word_texts
from faktura.operators.ordered import ensure_checkpoint_dir

SHORTEST = 6        # letters of a word, at least
LEAST_COUNT = 5     # occurrences of a word, at least
FORM_RATIO = 5      # how many times as common a word's form is, at least
# Levels of the trie, common letters first; letters outside a to z form the last one.
LETTER_GROUPS = ("e", "n", "i", "s", "r", "a", "t", "d", "h", "u", "l", "o", "cgm", "bwfk", "pvzjyxq")
SPREAD_LEVELS = 3
COMPARED = 1 << 12  # word pairs at which a branch is compared instead of split further
BLOCK = 1 << 22     # letters compared at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a"):ord("z") + 1] = True
_LATIN = 0xC3       # first byte of the letters U+00C0 to U+00FF

_GROUP = np.full(256, len(LETTER_GROUPS))
for _level, _group in enumerate(LETTER_GROUPS):
    _GROUP[[ord(letter) for letter in _group]] = _level


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often all texts together hold each word of ``SHORTEST``
    letters or more.

    A word is a run of Latin letters up to U+00FF; only A to Z are lower-cased. Null
    and empty texts have no words; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in word_texts(batch):
                data, offsets = raw_bytes(texts)
                data = _LOWER[data]
                latin = data == _LATIN
                inside = _LETTERS[data] | latin
                inside[1:] |= latin[:-1]
                starts, ends = spans(inside, offsets)
                double = np.concatenate([[0], np.cumsum(latin)])
                long = (ends - starts) - (double[ends] - double[starts]) >= SHORTEST
                inside[inside] = np.repeat(long, ends - starts)
                places = np.concatenate([[0], np.cumsum((ends - starts)[long])]).astype(np.int64)
                words = pa.Array.from_buffers(pa.large_binary(), int(long.sum()), [None, pa.py_buffer(places), pa.py_buffer(data[inside])])
                counts = words.value_counts()
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()).cast(pa.string()), counts.field(1)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: pa.ChunkedArray, length: int) -> np.ndarray:
    """One row of letter codes per word; all words have ``length`` letters."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def _counts(codes: np.ndarray) -> np.ndarray:
    groups = _GROUP[codes]
    return np.stack([(groups == level).sum(axis=1) for level in range(len(LETTER_GROUPS) + 1)], axis=1)


def _one_apart(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by exactly one letter."""
    if long.shape[1] == short.shape[1]:
        return (long != short).sum(axis=1) == 1
    ahead = np.cumprod(long[:, :-1] == short, axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    behind = np.cumprod((long[:, 1:] == short)[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return ahead + behind >= short.shape[1]


class CountTrie:
    """Words of one length in the order of their letter-group counts. A node of the
    trie is a range of words with equal counts in all levels above."""

    def __init__(self, codes: np.ndarray):
        counts = _counts(codes)
        self.order = np.lexsort(counts.T[::-1])
        self.codes, self.counts = codes[self.order], counts[self.order]

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (own word, given word) one letter apart; the given words are as long
        as the own ones, or one letter shorter."""
        self._given, self._given_counts, self._found = codes, _counts(codes), []
        missing = self.codes.shape[1] - codes.shape[1]
        everyone = np.arange(len(codes))
        self._descend(0, 0, len(self.codes), everyone, np.ones(len(codes), int), np.full(len(codes), 1 - missing))
        own, given = (np.concatenate(side) for side in zip(*self._found)) if self._found else (np.zeros(0, int),) * 2
        return self.order[own], given

    def _descend(self, level: int, low: int, high: int, given: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if not len(given):
            return
        if level == self.counts.shape[1] or (high - low) * len(given) <= COMPARED:
            self._compare(low, high, given)
            return
        column = self.counts[low:high, level]
        stops = [*(low + 1 + np.flatnonzero(column[1:] != column[:-1])).tolist(), high]
        for start, stop in zip([low, *stops], stops):
            change = self.counts[start, level] - self._given_counts[given, level]
            open_ = (change <= surplus) & (-change <= deficit)
            self._descend(level + 1, start, stop, given[open_], (surplus - np.maximum(change, 0))[open_], (deficit - np.maximum(-change, 0))[open_])

    def _compare(self, low: int, high: int, given: np.ndarray) -> None:
        step = max(1, BLOCK // ((high - low) * self.codes.shape[1]))
        for at in range(0, len(given), step):
            some = given[at:at + step]
            own, other = np.repeat(np.arange(low, high), len(some)), np.tile(some, high - low)
            near = _one_apart(self.codes[own], self._given[other])
            self._found.append((own[near], other[near]))


def _reached() -> list[tuple[int, ...]]:
    """Steps (length, counts of the first levels) from a word to the subtrees that can
    hold near words, for equal lengths only one of each opposite two."""
    steps = [(longer, *change) for longer in (0, 1) for change in product((-1, 0, 1), repeat=SPREAD_LEVELS)
             if change.count(1) <= 1 and change.count(-1) <= 1 - longer]
    return [step for step in steps if step >= (0,) * len(step)]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of different ``words(word, n)`` one
    letter apart, once. Each word must stand there once, in letters up to U+00FF."""
    def search(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        own = table.filter(pa.compute.equal(table["shorter"], -1))
        parts = []
        if len(own):
            trie = CountTrie(_codes(own["word"], length))
            for shorter in (0, 1):
                given = table.filter(pa.compute.equal(table["shorter"], shorter))
                if len(given):
                    i, j = trie.near(_codes(given["word"], length - shorter))
                    a, b = own.take(pa.array(i)), given.take(pa.array(j))
                    pairs = pa.table({"word": a["word"], "n": a["n"], "near": b["word"], "near_n": b["n"], "inner": b["inner"]})
                    # words of one subtree meet twice
                    parts.append(pairs.filter(pa.compute.or_(pa.compute.invert(pairs["inner"]), pa.compute.less(pairs["word"], pairs["near"]))))
        empty = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *(part.drop_columns(["inner"]) for part in parts)])

    levels = [f"level_{i}" for i in range(SPREAD_LEVELS)]
    letters = [(F.length("word") - F.length(F.translate("word", group, ""))).alias(level) for level, group in zip(levels, LETTER_GROUPS)]
    counted = words.select("word", "n", F.length("word").alias("length"), *letters)

    def step(shorter: int, change: tuple[int, ...], inner: bool) -> Column:
        values = [F.lit(shorter).alias("shorter"), F.lit(inner).alias("inner"), (F.col("length") + max(shorter, 0)).alias("length")]
        return F.struct(*values, *((F.col(level) + by).alias(level) for level, by in zip(levels, change)))

    steps = [step(-1, (0,) * SPREAD_LEVELS, False), *(step(longer, tuple(change), not longer and not any(change)) for longer, *change in _reached())]
    rows = counted.select("word", "n", F.explode(F.array(*steps)).alias("at")).select("word", "n", "at.*")
    return rows.groupBy("length", *levels).applyInArrow(search, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form reached from each word of ``forms(word, form)``.
    Every round doubles the steps taken; a form is ``FORM_RATIO`` times as common as
    its word, so chains are short."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if after.where("moved").isEmpty():
            return roots
        roots = after.drop("moved")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word with ``LEAST_COUNT``
    occurrences or more in all texts.

    ``n_near`` counts the words one letter apart. The most common of them is the
    word's form if it is ``FORM_RATIO`` times as common as the word (of equally common
    ones the first in code-point order); ``root`` is the last form of the chain, or the
    word itself.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = word_counts(documents).where(F.col("n") >= LEAST_COUNT).checkpoint()
    both = near_words(words).select(F.explode(F.array(
        F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    common = -F.col("first.less") >= FORM_RATIO * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("first.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
