"""Raw token ids of many documents in files, with access by document id.

``ids`` below the folder is a Parquet table of blocks in ascending order of the
document ids. A block's ``records`` are raw bytes, one record per document: the
header ``RECORD`` and its ids, ``width`` bytes each, the end id last. ``index`` finds
the record of an id without a search: ids are dealt to buckets by a hash, and a
minimal perfect hash of each bucket gives every id its own slot, which holds a
fingerprint of the id and the place of its record.

Rows that share an id lie next to each other in one block and are found together.
Rows without an id come first and are found by a null id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faktura.llm.tokens import word_tokenizer
from faktura.llm.words import mix, slices

FILE_BYTES = 128 << 20    # text per file, about; its ids take a third to a half of that
BLOCK_BYTES = 1 << 20     # ids per block, about; a longer document has a block of its own
BUCKET_KEYS = 50_000      # ids per bucket of the index, about
RECORD = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("width", "<u2"), ("has_id", "<u2")])
_PART_BITS = 32           # a block's number: its file above, its place in the file below
SPREAD = 2                # bits per key in each level of the hash

_PLACE = "doc_id long, block long, at long, records long, start long"
_FOUND = ("block", "at", "records", "start")


class PerfectHash:
    """Maps n different 64-bit keys to the slots 0 to n - 1, one key each.

    Each level is a table of bits. A key that meets no other key at its bit of the
    first level owns that bit; the others go on to the next level. A key's slot
    is the number of owned bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.first = np.cumsum([0, *(bits.sum() for bits in levels)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + step) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = cls._places(keys, len(levels), SPREAD * len(keys))
            alone = np.bincount(places, minlength=SPREAD * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that were not hashed."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = self._places(keys[left], level, len(bits))
            own = bits[places]
            found[left[own]] = self.first[level] + (np.cumsum(bits) - 1)[places[own]]
            left = left[~own]
        return found

    def packed(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(bits).tobytes() for bits in self.levels), [len(bits) for bits in self.levels]

    @classmethod
    def unpacked(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        ends = np.cumsum([0, *(-(-size // 8) for size in sizes)])
        whole = np.frombuffer(data, np.uint8)
        return cls([np.unpackbits(whole[a:b], count=size).astype(bool) for a, b, size in zip(ends, ends[1:], sizes)])


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(0).to_numpy()


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return _numbers(column).astype(np.int64).view(np.uint64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


def _bucket(buckets: int) -> Column:
    """Rows without an id have a bucket of their own."""
    return F.when(F.col("doc_id").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(buckets))).cast("int")


class _Block:
    """Records collected for one row of the table of blocks."""

    def __init__(self, number: int):
        self.number, self.size, self.tokens = number, 0, 0
        self.records: list[bytes] = []
        self.places: list[dict] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if self.places and self.places[-1]["doc_id"] == doc_id:
            self.places[-1]["records"] += 1
        else:
            self.places.append({"doc_id": doc_id, "at": self.size, "records": 1, "start": self.tokens})
        header = np.array((doc_id or 0, len(ids), ids.itemsize, doc_id is not None), RECORD)
        self.records += [header.tobytes(), ids.tobytes()]
        self.size += RECORD.itemsize + ids.nbytes
        self.tokens += len(ids)

    def row(self) -> pa.RecordBatch:
        rows = {"block": self.number, "tokens": self.tokens, "places": self.places, "records": b"".join(self.records)}
        return pa.RecordBatch.from_pylist([rows], _BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema({
    "block": pa.int64(), "tokens": pa.int64(), "records": pa.binary(),
    "places": pa.list_(pa.struct({"doc_id": pa.int64(), "at": pa.int64(), "records": pa.int64(), "start": pa.int64()}))})


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, file_bytes: int = FILE_BYTES) -> None:
    """Tokenize whole texts and write them with their index to a new ``folder``.

    Every text is followed by ``end_id``; a null text counts as empty. Each file
    is written by one task from its own range of document ids.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = word_tokenizer(tokenizer_path)
        width = 2 if len(tokenizer.ends) <= 1 << 16 and end_id < 1 << 16 else 4
        end = np.array([end_id], np.uint32).tobytes()
        block, last = _Block(TaskContext.get().partitionId() << _PART_BITS), None
        for batch in batches:
            for start, stop in slices(batch.column("text"), 1 << 22):
                part = batch.slice(start, stop - start)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                    if block.size >= BLOCK_BYTES and doc_id != last:
                        yield block.row()
                        block = _Block(block.number + 1)
                    block.add(doc_id, np.frombuffer(ids + end, np.uint32).astype(f"<u{width}"))
                    last = doc_id
        if block.size:
            yield block.row()

    spark, order = documents.sparkSession, F.col("doc_id").asc_nulls_first()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // file_bytes))
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, order).sortWithinPartitions(order, "text")
    rows.mapInArrow(blocks, f"block long, tokens long, records binary, places array<struct<{_PLACE.replace('block long, ', '')}>>") \
        .write.parquet(f"{folder}/ids")
    _write_index(spark, folder)


def _write_index(spark: SparkSession, folder: str) -> None:
    def hashed(table: pa.Table) -> pa.Table:
        keys = _keys(table["doc_id"])
        perfect = PerfectHash.of(keys)
        by_slot = np.argsort(perfect.slots(keys))
        levels, sizes = perfect.packed()
        return pa.table({
            "bucket": table["bucket"][:1], "levels": pa.array([levels], pa.binary()), "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "prints": pa.array([_prints(keys)[by_slot].tobytes()], pa.binary()),
            **{name: pa.array([_numbers(table[name])[by_slot]], pa.list_(pa.int64())) for name in _FOUND}})

    blocks = spark.read.parquet(f"{folder}/ids").withColumn("part", F.shiftright("block", _PART_BITS))
    # ids in all blocks before: those of the same file, and those of the files before, one row each
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    files = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("files_before"))
    own = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    before = blocks.select("part", "block", own.alias("before")).join(files, "part").select("block", (F.col("before") + F.col("files_before")).alias("before"))
    places = blocks.select("block", F.explode("places").alias("place"))
    buckets = -(-places.count() // BUCKET_KEYS) or 1
    places.join(before, "block").select("place.doc_id", "block", "place.at", "place.records", (F.col("place.start") + F.col("before")).alias("start")) \
        .withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(
            hashed, f"bucket int, levels binary, sizes array<int>, prints binary, {', '.join(f'{name} array<long>' for name in _FOUND)}") \
        .withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index")


def record_places(keys: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, block, at, records, start)`` of the ids in ``keys``: block and byte of
    the first of its ``records``, and the number of token ids in all records before.

    An id that no document has gives no row, but for about one in four billion,
    whose place belongs to another id.
    """
    index = keys.sparkSession.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()

    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        keys, known, place = _keys(wanted["doc_id"]), np.zeros(0, np.int64), dict.fromkeys(_FOUND, np.zeros(0, np.int64))
        if len(index) and len(keys):
            row = {name: index[name][0] for name in index.column_names}
            slots = PerfectHash.unpacked(row["levels"].as_py(), row["sizes"].as_py()).slots(keys)
            known = np.flatnonzero((slots >= 0) & (np.frombuffer(row["prints"].as_py(), np.uint32)[slots] == _prints(keys)))
            place = {name: row[name].values.to_numpy()[slots[known]] for name in _FOUND}
        return pa.table({"doc_id": wanted["doc_id"].take(pa.array(known)), **place})

    wanted = keys.select(F.col("doc_id").cast("long")).distinct().withColumn("bucket", _bucket(first["buckets"] if first else 1))
    return wanted.groupBy("bucket").cogroup(index.drop("buckets").groupBy("bucket")).applyInArrow(look_up, _PLACE)


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document whose id is in ``keys``.

    ``ids`` are packed unsigned 32-bit numbers, the lowest byte first; ``start`` is
    the number of ids in all documents before. Only places come from the index:
    the id, the length and the token ids are read from the document's record.
    """
    def cut(places: pa.Table, blocks: pa.Table) -> pa.Table:
        rows = []
        content = blocks["bytes"][0].as_buffer() if len(places) else b""
        for doc_id, at, records, start in zip(*(places[name].to_pylist() for name in ("doc_id", "at", "records", "start"))):
            for _ in range(records):
                header = np.frombuffer(content, RECORD, 1, at)[0]
                own, n, width = (int(header["doc_id"]) if header["has_id"] else None), int(header["n_tokens"]), int(header["width"])
                at += RECORD.itemsize
                if own == doc_id:
                    rows.append((own, start, n, np.frombuffer(content, f"<u{width}", n, at).astype("<u4").tobytes()))
                at, start = at + n * width, start + n
        ids, starts, sizes, packed = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                         "n_tokens": pa.array(sizes, pa.int64()), "ids": pa.array(packed, pa.binary())})

    blocks = keys.sparkSession.read.parquet(f"{folder}/ids").select("block", F.col("records").alias("bytes"))
    return record_places(keys, folder).groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(
        cut, "doc_id long, start long, n_tokens long, ids binary")
