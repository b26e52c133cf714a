"""Document fingerprints that can be updated paragraph by paragraph.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is
the sum of its paragraphs' vectors, modulo 2 ** 32. Equal texts thus have
equal fingerprints, whatever the order of their paragraphs, and a paragraph is
added or removed by adding or subtracting its vector.

The first ``NAME_LANES`` numbers come from a cryptographic hash and tell texts
apart. The other ``LIKENESS_LANES`` hold a signed count of word pairs, so that
the angle between two fingerprints estimates how much text two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faktura.llm.words import shingles_of, slices, words_of

NAME_LANES = 16        # 32-bit numbers
LIKENESS_LANES = 128   # 32-bit numbers, so that no count of word pairs in a text wraps
NAME_BYTES = 4 * NAME_LANES


def fingerprints_of(texts: pa.Array) -> list[bytes]:
    """Fingerprints of whole texts; a null text equals an empty one."""
    split = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    paragraphs, bounds = split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)
    digests = b"".join(blake2b(p, digest_size=NAME_BYTES).digest() for p in paragraphs.cast(pa.large_binary()).to_pylist())
    names = np.add.reduceat(np.frombuffer(digests, np.uint32).reshape(-1, NAME_LANES), bounds[:-1], axis=0, dtype=np.uint32)

    pairs = shingles_of(words_of(paragraphs)[0], 2)
    text_of = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), pairs.counts)
    lane = (pairs.hashes & np.uint64(LIKENESS_LANES - 1)).astype(np.int64)
    sign = 1.0 - 2.0 * ((pairs.hashes >> np.uint64(32)) & np.uint64(1))
    counts = np.bincount(text_of * LIKENESS_LANES + lane, sign, len(texts) * LIKENESS_LANES)
    counts = counts.astype(np.int64).astype(np.uint32).reshape(-1, LIKENESS_LANES)
    return [n.tobytes() + c.tobytes() for n, c in zip(names, counts)]


def combine(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint of both texts' paragraphs; with ``sign`` -1, of the first
    text without the other's paragraphs."""
    a, b = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
    return (a + b if sign > 0 else a - b).tobytes()


def likeness(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """0 (nothing shared) to 1 (equal) for each pair of fingerprints; for
    different texts an estimate, off by about 0.1."""
    if not one:
        return np.zeros(0)
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (one, other))
    x, y = (np.ascontiguousarray(v[:, NAME_BYTES:]).view(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    angle = np.clip((x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, angle)


def compared_fingerprints(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns by hexadecimal fingerprints, and add ``near_<name>``
    for each of ``others``: its likeness to ``text``. Other columns stay."""
    texts = [text, *others]
    kept = [f for f in rows.schema if f.name not in texts]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(text)):
                part = batch.slice(start, stop - start)
                prints = {name: fingerprints_of(part.column(name)) for name in texts}
                near = {f"near_{name}": likeness(prints[text], prints[name]) for name in others}
                yield pa.RecordBatch.from_pydict(
                    {f.name: part.column(f.name) for f in kept} | {name: [p.hex() for p in x] for name, x in prints.items()} | near)

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{t}` string" for t in texts] + [f"`near_{o}` double" for o in others]
    return rows.select(*[f.name for f in kept], *texts).mapInArrow(compare, ", ".join(schema))
