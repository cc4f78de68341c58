"""Token-id shards with keyed access through a minimal perfect hash index.

A shard holds documents in ascending key order, as four files in one folder:

* ``ids``    the documents' token ids laid end to end, each document closed by an end id,
             as little-endian unsigned integers of the width named in the manifest;
* ``ends``   where each document's ids end, counted in ids, as 64-bit integers;
* ``keys``   each distinct key as a 64-bit integer, in order, with the number of its first
             document (pairs);
* ``index``  a minimal perfect hash function over the keys, and for each slot a
             fingerprint of its key and the number of the key's entry in ``keys``.

A lookup hashes the key to its slot, compares the fingerprint and reads one slice of
``ids``.  The manifest table has one row per shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.encoding import encoder
from rosterkit.llm.tables import documents
from rosterkit.llm.words import mix
from rosterkit.session import run_dir

END_ID = 2

# Stands for a null key in the files; Spark's ascending order puts it first as well.
NULL_KEY = -(2**63)

MANIFEST_SCHEMA = "shard int, folder string, width int, n_docs long, n_ids long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


@dataclass
class PerfectHash:
    """Minimal perfect hash of 64-bit keys, which takes the same time among any number of them.

    At each level the remaining keys are hashed into twice as many bits; a key alone on its
    bit keeps it, the others go on.  A key's slot is the number of set bits before its own.
    The bits of all levels lie in 64-bit words, each stored with the number of bits set before it.
    """

    sizes: np.ndarray
    words: np.ndarray
    before: np.ndarray

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
        return (mix(mix(keys.view(np.uint64) + seed)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            at = cls._hash(keys, len(levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        sizes = np.array([*map(len, levels)], "<i8")
        bits = np.concatenate([*levels, np.zeros(-sizes.sum() % 64, bool)])
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(sizes, words, (np.cumsum(counts) - counts).astype("<u4"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for some keys that were not indexed, any slot for others."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            if not len(open_):
                break
            at = start + self._hash(keys[open_], level, size)
            word, own = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & own) != 0
            ranks = self.before[at >> 6] + np.bitwise_count(word & (own - np.uint64(1)))
            out[open_[hit]] = ranks[hit]
            open_, start = open_[~hit], start + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, independent of its slot."""
    return (mix(keys.view(np.uint64) ^ np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)).astype("<u4")


def _put(store: fs.FileSystem, folder: str, name: str, parts: list[np.ndarray]) -> None:
    with store.open_output_stream(f"{folder}/{name}") as out:
        for part in parts:
            out.write(np.ascontiguousarray(part).tobytes())


def _write_index(store: fs.FileSystem, folder: str, keys: np.ndarray) -> None:
    function = PerfectHash.build(keys)
    slots = function.slots(keys)
    marks, entries = np.empty(len(keys), "<u4"), np.empty(len(keys), "<i8")
    marks[slots], entries[slots] = fingerprints(keys), np.arange(len(keys))
    head = np.array([len(function.sizes), *function.sizes], "<i8")
    _put(store, folder, "index", [head, function.words, function.before, marks, entries])


class Shard:
    """One shard's files, opened for keyed access."""

    def __init__(self, folder: str, width: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.dtype = np.dtype(f"<u{width}")
        self.ends = np.frombuffer(self._read("ends"), "<i8")
        self.keys = np.frombuffer(self._read("keys"), "<i8").reshape(-1, 2)
        raw = self._read("index")
        n, at = int(np.frombuffer(raw, "<i8", 1)[0]), 0

        def part(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(raw, kind, count, at)
            at += found.nbytes
            return found

        sizes = part("<i8", n + 1)[1:]
        words = -(-int(sizes.sum()) // 64)
        self.function = PerfectHash(sizes, part("<u8", words), part("<u4", words))
        self.marks, self.entries = part("<u4", len(self.keys)), part("<i8", len(self.keys))

    def _read(self, name: str) -> bytes:
        with self.store.open_input_file(f"{self.path}/{name}") as file:
            return file.read()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents when unknown."""
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slots = self.function.slots(keys)
        known = np.flatnonzero(slots >= 0)
        known = known[self.marks[slots[known]] == fingerprints(keys[known])]
        entry = self.entries[slots[known]]
        last, following = len(self.keys) - 1, self.keys[np.minimum(entry + 1, len(self.keys) - 1), 1]
        first[known] = self.keys[entry, 1]
        count[known] = np.where(entry == last, len(self.ends), following) - first[known]
        return first, count

    def documents(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Start and ids of each numbered document."""
        with self.store.open_input_file(f"{self.path}/ids") as file:
            for k in numbers:
                start = int(self.ends[k - 1]) if k else 0
                size = (int(self.ends[k]) - start) * self.dtype.itemsize
                yield start, np.frombuffer(file.read_at(size, start * self.dtype.itemsize), self.dtype)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, shards: int | None = None) -> DataFrame:
    """Encode every text of ``docs`` and write the shards below ``folder``; the manifest.

    Null texts count as empty: such documents consist of the end id.  Rows that repeat a
    ``doc_id`` are all kept, next to each other, and share one index entry; a null key is an
    entry of its own.  An empty table gives a manifest without rows.  A task that runs
    again writes the same shard anew under another name, and only the manifest names the
    folder that counts.  ``shards`` defaults to the session's shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, model = TaskContext.get(), encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"shard-{task.partitionId():05d}-{task.taskAttemptId()}"
        end = np.array([END_ID], model.dtype).tobytes()
        keys, sizes, out = [], [], None
        for batch in batches:
            if out is None:
                store.create_dir(f"{root}/{name}", recursive=True)
                out = store.open_output_stream(f"{root}/{name}/ids")
            keys.append(batch.column("doc_id").fill_null(NULL_KEY).to_numpy())
            for text in batch.column("text"):
                ids = model.ids(text.as_py() or "") + end
                sizes.append(len(ids) // model.dtype.itemsize)
                out.write(ids)
        if out is None:
            return
        out.close()
        ends = np.cumsum(sizes).astype("<i8")
        distinct, first = np.unique(np.concatenate(keys), return_index=True)
        _put(store, f"{root}/{name}", "ends", [ends])
        _put(store, f"{root}/{name}", "keys", [np.stack([distinct, first], 1).astype("<i8")])
        _write_index(store, f"{root}/{name}", distinct)
        row = [task.partitionId(), f"{folder}/{name}", model.dtype.itemsize, len(ends), int(ends[-1])]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("shard", "folder", "width", "n_docs", "n_ids"), row))],
            pa.schema([("shard", pa.int32()), ("folder", pa.string()), ("width", pa.int32()),
                       ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
        )

    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_shards(manifest: DataFrame) -> DataFrame:
    """Every document as the shards hold it, each found through its shard's index.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over its ids
    as little-endian unsigned 32-bit integers.
    """
    # One row per shard, so a single task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    placed = manifest.withColumn("before", before)
    spread = placed.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["folder"], row["width"])
                first, count = shard.find(shard.keys[:, 0])
                numbers = np.repeat(first, count) + _counting(count)
                found = [(row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for start, ids in shard.documents(numbers)]
                keys = np.repeat(shard.keys[:, 0], count)
                columns = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_KEY), *map(pa.array, columns)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return spread.mapInArrow(read, READ_SCHEMA)


def _counting(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one run after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def encode_documents(docs: DataFrame) -> DataFrame:
    """``docs`` written as shards to a new folder of the shared storage, and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_shards(write_shards(docs, f"{run_dir(docs.sparkSession, 'llm')}/token_shards", tokenizer))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's token ids lie in the shards, with their number and checksum."""
    return encode_documents(documents(spark, data_dir))
