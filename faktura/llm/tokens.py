"""Token ids of whole texts, with a memory of words already seen."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MOST_WORDS = 800_000   # words remembered per task process, about 160 MB
WORD_END = "</w>"

SPACE, LETTER, NUMBER, OTHER, UNASSIGNED = range(5)


def _kinds() -> np.ndarray:
    """Kind of every code point; those past the last known letters count as unassigned."""
    kinds = np.full(0x110000, UNASSIGNED, np.uint8)
    named = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    for point in range(0x33500):
        category = unicodedata.category(chr(point))
        kinds[point] = UNASSIGNED if category == "Cn" else named.get(category[0], OTHER)
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def word_starts(points: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Which code points begin a word: a run of letters, one digit, a run of other
    characters, or an English short form such as ``'s`` and ``'ll``."""
    first = kind != SPACE
    first[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    quotes = np.flatnonzero(first & (points == ord("'")))
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for found, size in ((quotes[short], 2), (quotes[long], 3)):
        first[found + 1] = False
        after = (found + size)[found + size < len(points)]
        first[after[kind[after] == LETTER]] = True
    return first


def _values(column: pa.Array) -> list[bytes]:
    data, bounds = column.buffers()[2].to_pybytes(), np.frombuffer(column.buffers()[1], np.int32)[:len(column) + 1].tolist()
    return [data[a:b] for a, b in zip(bounds, bounds[1:])]


class WordTokenizer:
    """Encodes like its vocabulary file, for vocabularies that ignore case, drop
    white space and end each word with a mark, so that a word's ids never depend on
    its neighbours. Words are cut in bulk, and only new ones reach the tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary = settings["model"]["vocab"]
        self.whole = Tokenizer.from_file(path)
        self.controls = [token["content"] for token in settings["added_tokens"]]
        # The same merges, for words that are already lower-cased and cut.
        settings["normalizer"], settings["added_tokens"] = None, []
        settings["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]}
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.kinds = _kinds()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        text = b" ".join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
        packed = ids.tobytes()
        self.known.update(zip(words, [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as packed 32-bit numbers; a null text has none.

        Texts with the vocabulary's control strings, or with characters that this
        Python does not know yet, are left whole to the tokenizer.
        """
        plain = [t or "" for t in texts]
        odd = [i for i, t in enumerate(plain) if any(c in t for c in self.controls)]
        # each capital sigma becomes the plain small one, wherever it stands in a word
        texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in plain]
        joined = "\n".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = self.kinds[points]
        first, inside = word_starts(points, kind), kind != SPACE
        data = np.frombuffer(joined.encode(), np.uint8)
        width = np.ones(len(points), np.int32)
        if len(data) > len(points):
            width += (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
        data = data[np.repeat(inside, width)]
        ends = np.cumsum(width * inside, dtype=np.int32)
        starts = np.flatnonzero(first)
        offsets = np.append(ends[starts] - width[starts], np.int32(len(data))).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()

        distinct = _values(words.dictionary)
        if len(self.known) > MOST_WORDS:
            self.known = {}
        fresh = [word for word in distinct if word not in self.known]
        if fresh:
            self._learn(fresh)
        found = [self.known[word] for word in distinct]
        pool = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        pool_starts = np.cumsum(sizes) - sizes

        rows = words.indices.to_numpy()
        counts = sizes[rows]
        stops = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat(pool_starts[rows] - stops[:-1], counts) + np.arange(stops[-1])].tobytes()
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        bounds = 4 * stops[np.searchsorted(starts, begins)]
        encoded = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for i in {*odd, *(np.searchsorted(begins, np.flatnonzero(kind == UNASSIGNED), "right") - 1).tolist()}:
            encoded[i] = np.array(self.whole.encode(plain[i], add_special_tokens=False).ids, np.uint32).tobytes()
        return encoded


_OPEN: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, opened once per task process."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    return _OPEN[path]
