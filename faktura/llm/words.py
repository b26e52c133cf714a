"""Words and word shingles of whole texts, hashed in bulk inside Spark tasks.

An Arrow text column already is one run of UTF-8 bytes plus offsets, so words
are found and hashed with a few numpy passes over those bytes instead of a
Python loop per word. A word is a run of letters and digits after lower-casing;
characters outside ASCII count as letters. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass
class Words:
    """The words of several texts, in order: hashes, and where each text begins."""

    hashes: np.ndarray   # uint64, one per word
    bounds: np.ndarray   # int64, text i has the words bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) ^ (x >> np.uint64(32))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text in it."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``size`` bytes together."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > 4 * SLICE_BYTES:  # one very long text: tables of its own
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if not _POWERS or len(_POWERS["up"]) < n:
        _POWERS.update(up=_powers(_BASE, max(n, SLICE_BYTES)), down=_powers(_BASE_INVERSE, max(n, SLICE_BYTES)))
    return _POWERS["up"], _POWERS["down"]


def spans(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of set flags; no run crosses a text's end."""
    before = np.empty_like(flags)
    before[:1] = False
    before[1:] = flags[:-1]
    inner = offsets[:-1][offsets[:-1] < len(flags)]
    before[inner] = False
    starts = np.flatnonzero(flags & ~before)
    after = np.empty_like(flags)
    after[-1:] = False
    after[:-1] = flags[1:]
    after[inner[inner > 0] - 1] = False
    return starts, np.flatnonzero(flags & ~after) + 1


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_spans`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def words_of(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> list[Words]:
    """The words of the texts; then, for each length in ``beginnings``, the same
    words cut to that many bytes."""
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    starts, ends = spans(WORD_BYTES[data], offsets)
    bounds = np.searchsorted(starts, offsets)
    cuts = [ends, *(np.minimum(ends, starts + n) for n in beginnings)]
    sums = running_hash(data)
    return [Words(hash_spans(sums, starts, cut), bounds) for cut in cuts]


_STEPS = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingles_of(words: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a shorter text with words has one
    shingle, of all its words."""
    counts = words.counts
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    # index of each shingle's first word
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(bounds[-1], np.uint64)
    for i in range(size):
        total += padded[first + i] * _STEPS[i]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        own = words.hashes[words.bounds[text]:words.bounds[text + 1]]
        total[bounds[text]] = (own * _STEPS[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return Words(mix(total), bounds)


def keys_by_text(shingles: Words, bits: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (text, shingle) keys in one array of whole numbers: the text's
    position above ``bits``, the top bits of the shingle's hash below."""
    owner = np.repeat(np.arange(len(shingles.counts), dtype=np.uint64), shingles.counts)
    keys = (owner << np.uint64(bits)) | (shingles.hashes >> np.uint64(64 - bits))
    keys.sort()
    return keys, shingles.bounds


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values of ``keys``, sorted (sorts in place)."""
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def word_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, pa.Array]]:
    """The batch's texts in slices of bounded size: first row, last row, texts."""
    texts = batch.column(column)
    for start, stop in slices(texts):
        yield start, stop, texts.slice(start, stop - start)
