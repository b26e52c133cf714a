"""Periodic runs: stretches of words that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q, at least
``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long, that no neighbouring
word extends. Runs are found in three steps.

* Harmonic grid: every run of period p has ``LEAST_REPEATS - 1`` periods of words
  that equal the word p places on, so it covers a multiple of that many words. It
  is enough to look at these places, a number of n / p for each period.
* From such a place the run reaches as far as the texts from there and from p
  words on agree, forwards and backwards.
* How far two places agree is answered by a difference cover: among any ``COVER``
  consecutive shifts one brings both places to sampled ones. Up to there words are
  compared one by one; from there the answer is a range minimum over the sorted
  sampled suffixes. Only texts in which some comparison gets that far are sorted.

A word is a run of characters other than white space in ASCII. Empty and null
texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.llm.words import raw_bytes, spans, word_texts

LEAST_REPEATS = 4
LEAST_WORDS = 6
# Every shift below COVER is a difference of two of these places, modulo COVER.
COVER, COVER_PLACES = 21, (0, 1, 4, 14, 16)
GRID_PLACES = 1 << 20  # places of the harmonic grid looked at together

INSIDE = np.ones(256, bool)
INSIDE[[*range(9, 14), 32]] = False

_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _shifts() -> np.ndarray:
    """For places i and j modulo COVER: the least shift that brings both to sampled places."""
    inside = np.isin(np.arange(2 * COVER) % COVER, COVER_PLACES)
    both = np.array([[inside[i:i + COVER] & inside[j:j + COVER] for j in range(COVER)] for i in range(COVER)])
    return both.argmax(axis=2)


_SHIFTS = _shifts()


class SampledSuffixes:
    """Lengths to which two suffixes of a word sequence agree.

    ``texts`` holds word numbers from 1 up; every text must end with a number that
    occurs nowhere else.
    """

    def __init__(self, texts: np.ndarray):
        blocks = -(-len(texts) // COVER) + 1
        self.words = np.concatenate([texts, np.zeros((blocks + 1) * COVER - len(texts), np.int32)]).astype(np.int32)
        places = (np.arange(blocks)[:, None] * COVER + np.array(COVER_PLACES)).ravel()
        self.number = np.zeros(COVER, np.int64)
        self.number[list(COVER_PLACES)] = np.arange(len(COVER_PLACES))

        # Rank the samples by COVER words, then by twice as many, until all differ.
        windows = np.lib.stride_tricks.sliding_window_view(self.words, COVER)[places]
        rows = np.ascontiguousarray(windows).view(np.dtype((np.void, windows.itemsize * COVER))).ravel()
        real = int(np.searchsorted(places, len(texts)))
        ranks = [np.unique(rows, return_inverse=True)[1]]
        step = len(COVER_PLACES)
        while len(np.unique(ranks[-1][:real])) < real:
            later = np.concatenate([ranks[-1][step:], np.full(min(step, len(places)), -1)])
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + later + 1, return_inverse=True)[1])
            step *= 2

        order = np.argsort(ranks[-1][:real], kind="stable")
        self.rank = np.empty(real, np.int64)
        self.rank[order] = np.arange(real)
        self.minima = self._sparse_table(self._neighbours(places, order, ranks))

    def _neighbours(self, places: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted sample shares with the next one."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            in_range = np.maximum(a, b) < len(places)
            same = in_range.copy()
            same[in_range] = ranks[level][a[in_range]] == ranks[level][b[in_range]]
            for side in (a, b):
                side[same] += len(COVER_PLACES) << level
            common[same] += COVER << level
        i, j = places[order[:-1]] + common, places[order[1:]] + common
        return common + self._step(i, j, np.full(len(i), COVER))

    def _step(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in which places i and j agree, compared one by one up to ``most``."""
        common, left = np.zeros(len(i), np.int64), np.arange(len(i))
        for done in range(int(most.max(initial=0))):
            left = left[most[left] > done]
            left = left[self.words[i[left] + done] == self.words[j[left] + done]]
            common[left] += 1
        return common

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words in which the texts from i and from j agree; i < j, in one text."""
        shift = _SHIFTS[i % COVER, j % COVER]
        common = self._step(i, j, shift)
        far = np.flatnonzero(common == shift)
        i, j = i[far] + shift[far], j[far] + shift[far]
        inside = j < len(self.words) - 2 * COVER  # a place past the end agrees with nothing
        far, i, j = far[inside], i[inside], j[inside]
        ranks = np.sort([self.rank[at // COVER * len(COVER_PLACES) + self.number[at % COVER]] for at in (i, j)], axis=0)
        level = np.log2(ranks[1] - ranks[0]).astype(int) if len(far) else far
        for some in np.unique(level):
            own = level == some
            low, high = ranks[0][own], ranks[1][own] - (1 << some)
            common[far[own]] += np.minimum(self.minima[some][low], self.minima[some][high])
        return common


def _grid(sizes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of the harmonic grid's points, in bounded parts."""
    periods = sizes // LEAST_REPEATS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum((LEAST_REPEATS - 1) * period, LEAST_WORDS - period)
    points = (sizes[text] - period - 1) // width + 1
    ends = np.cumsum(points)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + GRID_PLACES, "right")))
        n = points[start:stop]
        row = np.repeat(np.arange(start, stop), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield text[row], firsts[text[row]] + step * width[row], period[row]
        start = stop


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts: rows (text, start, length, period), sorted, and the
    words to drop, which are those that a run holds after its first period.

    Text i has the word numbers ``words[bounds[i]:bounds[i + 1]]``, from 1 up.
    """
    sizes = np.diff(bounds)
    # One mark after each text, different for all.
    marks = words.max(initial=0) + 1 + np.arange(len(sizes))
    joined = np.insert(words, bounds[1:], marks).astype(np.int32)
    firsts = bounds[:-1] + np.arange(len(sizes))

    found = []
    for text, place, period in _grid(sizes, firsts):
        same = np.flatnonzero(joined[place] == joined[place + period])
        # A run agrees for some words on both sides of the place together: most places end here.
        text, place, period = text[same], place[same], period[same]
        need = np.maximum((LEAST_REPEATS - 1) * period, LEAST_WORDS - period)
        near = np.ones(len(place), np.int64)
        for sign in (1, -1):
            left = np.arange(len(place))
            for step in range(1, COVER + 1):
                at = place[left] + sign * step
                left = left[(at >= firsts[text[left]]) & (joined[at] == joined[np.minimum(at + period[left], len(joined) - 1)])]
                near[left] += 1
                if not len(left):
                    break
            near[left] = np.iinfo(np.int64).max // 4  # agrees as far as looked
        likely = near >= need
        found.append(np.stack([text[likely], place[likely], period[likely]], axis=1))
    points = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if not len(points):
        return np.zeros((0, 4), np.int64), np.zeros(len(words), bool)

    # Only texts that hold such places are sorted.
    chosen = np.unique(points[:, 0])
    lengths = sizes[chosen] + 1
    begins = np.cumsum(lengths) - lengths
    part = joined[np.repeat(firsts[chosen] - begins, lengths) + np.arange(lengths.sum())]
    own = np.searchsorted(chosen, points[:, 0])
    place, period = points[:, 1] - firsts[points[:, 0]] + begins[own], points[:, 2]
    forwards = SampledSuffixes(part).agree(place, place + period)
    # Backwards, each text must end with its mark again.
    turned = np.concatenate([part[-2::-1], part[-1:]])
    last = len(part) - 2
    backwards = np.zeros(len(place), np.int64)
    inner = np.flatnonzero(place > begins[own])
    backwards[inner] = SampledSuffixes(turned).agree(last - (place[inner] + period[inner] - 1), last - (place[inner] - 1))

    length = forwards + backwards + period
    start = place - backwards - begins[own]
    runs = np.stack([chosen[own], start, length, period], axis=1)[length >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats with multiples of its smallest period.
    new = np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)]) if len(runs) else np.zeros(0, bool)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    return runs, np.cumsum(change[:-1]) > 0


@dataclass
class CutTexts:
    """The words of several texts as one run of bytes, and as numbers."""

    data: np.ndarray      # bytes of all texts
    inside: np.ndarray    # which of them belong to words
    offsets: np.ndarray   # where each text begins in them
    starts: np.ndarray    # where each word begins
    ends: np.ndarray
    numbers: np.ndarray   # from 1 up; equal words have equal numbers
    bounds: np.ndarray    # the first word of each text

    @classmethod
    def of(cls, texts: pa.Array) -> CutTexts:
        data, offsets = raw_bytes(texts)
        inside = INSIDE[data]
        starts, ends = spans(inside, offsets)
        places = np.concatenate([[0], np.cumsum(ends - starts)])
        large = places[-1] >= 1 << 31
        words = pa.Array.from_buffers(
            pa.large_binary() if large else pa.binary(), len(starts),
            [None, pa.py_buffer(places.astype(np.int64 if large else np.int32)), pa.py_buffer(data[inside])])
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        return cls(data, inside, offsets, starts, ends, numbers, np.searchsorted(starts, offsets))

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """The kept words of each text with one space between them."""
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[kept]
        chosen = self.inside.copy()
        chosen[self.inside] = np.repeat(kept, self.ends - self.starts)
        # the character after each word but a text's last becomes its space
        spaces = self.ends[kept][:-1][text[1:] == text[:-1]]
        chosen[spaces] = True
        data = self.data.copy()
        data[spaces] = 32
        places = np.concatenate([[0], np.cumsum(chosen)])[self.offsets]
        whole = data[chosen].tobytes()
        return [whole[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist())]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of every row.

    ``runs`` lists (start, length, period) by start and period, counted in words from
    0. ``collapsed`` is the text without what runs repeat: each keeps its first
    period, and one space stands between words. Every row is handled alone, so
    repeated rows and ids, also null ids, give a row each.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in word_texts(batch):
                cut = CutTexts.of(texts)
                runs, dropped = periodic_runs(cut.numbers, cut.bounds)
                fields = [pa.array(runs[:, i]) for i in (1, 2, 3)]
                offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, stop - start), "n_words": pa.array(np.diff(cut.bounds)),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    "collapsed": pa.array(cut.joined(~dropped), pa.binary()).cast(pa.string())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _SCHEMA)
