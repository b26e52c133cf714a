"""Spelling variants against a comparison of all words, on small made-up rows."""

import random
from collections import Counter

import numpy as np

from faktura.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words(rng, n):
    words = {"".join(rng.choice("enä") for _ in range(rng.randint(6, 8))) for _ in range(n)}
    return sorted(words)


def test_trie_finds_all_near_words():
    words = made_words(random.Random(5), 900)
    for length in (7, 8):
        own = [w for w in words if len(w) == length]
        codes = np.frombuffer("".join(own).encode("latin-1"), np.uint8).reshape(-1, length)
        trie = spellings.CountTrie(codes)
        for given in ([w for w in words if len(w) == length], [w for w in words if len(w) == length - 1]):
            i, j = trie.near(np.frombuffer("".join(given).encode("latin-1"), np.uint8).reshape(len(given), -1))
            found = [(own[a], given[b]) for a, b in zip(i, j)]
            assert len(set(found)) == len(found) > 50
            assert set(found) == {(a, b) for a in own for b in given if one_apart(a, b)}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = made_words(rng, 250)
    texts = [" ".join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, [1.3 ** (i % 20) for i in range(len(words))], k=400)) for _ in range(15)]
    rows = [(i, t, 0) for i, t in enumerate([*texts, texts[0], None, "", "1234567 short" + "Ä" * 6000 + "."])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    # only A to Z are lower-cased: an upper-case Ä makes another word
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in [*texts, texts[0]] for w in t.split())
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((x for x in counts if one_apart(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= 5 * counts[w] else None for w, x in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    found = [tuple(r) for r in spellings.spelling_variants(docs).collect()]
    assert len(found) == len(expected) and set(found) == expected and any(f is not None for f in form.values())
    assert spellings.spelling_variants(docs.limit(0)).count() == 0
