"""Periodic runs against a search of all periods, on small made-up rows."""

import random
import re

import pyarrow as pa

from faktura.llm import repetition


def slow_runs(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def made_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        few = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, rng.choice([3, 8, 40])))]
        words += few * rng.choice([1, 1, 2, 4, 5, 9])
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", "  ", "\t\r\n"]).join(words) + rng.choice(["", " "])


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(60):
        texts = [made_text(rng) for _ in range(12)] + [None]
        cut = repetition.CutTexts.of(pa.array(texts, pa.string()))
        runs, dropped = repetition.periodic_runs(cut.numbers, cut.bounds)
        collapsed = cut.joined(~dropped)
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            expected = slow_runs(words)
            assert [tuple(run[1:]) for run in runs.tolist() if run[0] == i] == expected
            again = {k for start, length, period in expected for k in range(start + period, start + length)}
            assert collapsed[i].decode() == " ".join(w for k, w in enumerate(words) if k not in again)


def test_every_shift_meets_two_sampled_places():
    inside = set(repetition.COVER_PLACES)
    for i in range(repetition.COVER):
        for j in range(repetition.COVER):
            shift = repetition._SHIFTS[i, j]
            assert {(i + shift) % repetition.COVER, (j + shift) % repetition.COVER} <= inside


def test_odd_rows(spark):
    long = " ".join(f"w{i % 9000}" for i in range(40_000))  # longer than any comparison word by word
    rows = [(1, "ha " * 7, 0, "x"), (1, "ha " * 7, 0, "x"), (None, "a b a b", 0, "x"), (2, None, 0, "x"), (3, "", 0, "x"), (4, long, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")  # the last two clash with results
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition.repeated_passages(docs).collect()), key=str)
    assert found == sorted([(1, 7, [(0, 7, 1)], "ha"), (1, 7, [(0, 7, 1)], "ha"), (None, 4, [], "a b a b"), (2, 0, [], ""), (3, 0, [], ""),
                            (4, 40_000, [(0, 40_000, 9000)], " ".join(long.split()[:9000]))], key=str)
    assert repetition.repeated_passages(docs.limit(0)).count() == 0
