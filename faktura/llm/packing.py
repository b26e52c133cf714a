"""Pack tokenized documents into few sequences of bounded length.

Which documents share a sequence depends on lengths alone, and there are only
``capacity`` different ones. So the packing is planned on a count per length, in
time and memory that do not grow with the corpus, and the plan is then dealt out
to the pieces in parallel.

The plan first reduces the instance by dominance: where one partner fills up the
longest piece's sequence at least as well as any other choice could, the two are
fixed for good. What remains is packed best-fit, longest pieces first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.llm.numbering import number_within
from faktura.llm.tokens import word_tokenizer
from faktura.llm.words import slices
from faktura.operators.ordered import ensure_checkpoint_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0

# length, first rank within the length, pieces, first sequence, place in the sequence
Deal = tuple[int, int, int, int, int]


class _Counts:
    """Pieces left of each length, with the lengths in use as bits of a number."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: v for k, v in counts.items() if v}
        self.next_rank = dict.fromkeys(counts, 0)
        self.bits = sum(1 << k for k in self.left)

    def longest(self, most: int) -> int:
        """Longest length in use up to ``most``; 0 if there is none."""
        return max((self.bits & ((1 << (most + 1)) - 1)).bit_length() - 1, 0) if most > 0 else 0

    def shortest(self) -> int:
        return (self.bits & -self.bits).bit_length() - 1

    def take(self, length: int, n: int) -> int:
        """Remove ``n`` pieces; return the rank of the first."""
        rank = self.next_rank[length]
        self.next_rank[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.bits ^= 1 << length
        return rank


def _two_shortest(counts: _Counts) -> int:
    """Length of the two shortest pieces together."""
    one = counts.shortest()
    if counts.left[one] > 1:
        return 2 * one
    rest = counts.bits ^ (1 << one)
    return one + ((rest & -rest).bit_length() - 1) if rest else 1 << 40


def plan_packing(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Deal]:
    """Deal out ``lengths`` (pieces per length) to sequences numbered from 0."""
    counts, deals, sequence = _Counts(lengths), [], 0

    # Dominance: from the longest length down, fix what no other choice can beat.
    length = counts.longest(capacity)
    while length:
        room = capacity - length
        counted = counts.left[length]
        partner = counts.longest(min(room, length))
        if partner == length and counted == 1:
            partner = counts.longest(length - 1) if length > 1 else 0
        if partner != room and counts.longest(room) > length:  # a longer piece left open fits too: best fit decides
            length = counts.longest(length - 1)
            continue
        if not partner:  # nothing fits beside it
            deals.append((length, counts.take(length, counted), counted, sequence, 0))
            sequence += counted
        elif partner == room or _two_shortest(counts) > room:  # fills it up, or only one more fits
            n = counted // 2 if partner == length else min(counted, counts.left[partner])
            deals.append((length, counts.take(length, n), n, sequence, 0))
            deals.append((partner, counts.take(partner, n), n, sequence, length))
            sequence += n
        else:
            length = counts.longest(length - 1)
            continue
        length = counts.longest(length)

    # Best fit: each length goes where the least room is left over.
    free: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, sequences)
    rooms = 0
    while counts.left:
        length = counts.longest(capacity)
        while counts.left.get(length):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, some = free[room].pop()
            else:
                room, first, some = capacity, sequence, -(-counts.left[length] // (capacity // length))
                sequence += some
            n = min(some, counts.left[length])
            deals.append((length, counts.take(length, n), n, first, capacity - room))
            if some > n:
                free.setdefault(room, []).append((first + n, some - n))
            free.setdefault(room - length, []).append((first, n))
            for changed in (room, room - length):
                rooms = rooms | (1 << changed) if free.get(changed) else rooms & ~(1 << changed)
    return deals


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``, and ``ids`` if they are kept.

    A document is its text's ids and one end id; only documents longer than the
    capacity are cut. A null text counts as empty.
    """
    end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        for batch in batches:
            for start, stop in slices(batch.column("text"), 1 << 22):
                part = batch.slice(start, stop - start)
                packed = [ids + end for ids in word_tokenizer(tokenizer_path).encode(part.column("text").to_pylist())]
                places = [(row, at) for row, ids in enumerate(packed) for at in range(0, len(ids), width)]
                pieces = [packed[row][at:at + width] for row, at in places]
                at = np.array([at for _, at in places], np.int64) // 4
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array([row for row, _ in places], pa.int64())),
                    "piece": pa.array((at // capacity).astype(np.int32)), "start": pa.array(at),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array([np.frombuffer(p, np.int32) for p in pieces], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    kept = ", ids array<int>" if keep_ids else ""
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id long, piece int, start long, length long, ids_crc32 long{kept}")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens."""
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    deals = sorted(plan_packing(counts, capacity))
    table = np.array(deals, np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, _, sequences, offsets = shared.value.T
        starts = lengths * (1 << 48) + ranks
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            row = np.searchsorted(starts, batch.column("length").to_numpy() * (1 << 48) + rank, "right") - 1
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_rank"]
            names = [name for name in batch.schema.names if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences[row] + rank - ranks[row]), pa.array(offsets[row])], [*names, "sequence_id", "offset"])

    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "_rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(deal, f"{fields}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place in the packed sequences."""
    return pack_pieces(token_pieces(documents, tokenizer_path, capacity, keep_ids), capacity)
