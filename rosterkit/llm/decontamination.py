"""Benchmark items found inside documents, by MinHash containment and an exact check.

A benchmark item is much shorter than most documents, so the Jaccard similarity of their
shingle sets says little.  What counts is how much of the item a document contains.  An
item's signature holds the minimum of its shingles under each of several hash functions;
a signature shingle lies in a document with a probability equal to the contained share, so
a document that holds 0.8 of an item misses all of them with a probability of 0.2 to their
number.  Items are partitioned by size: those with few shingles use all of them, which
finds them for certain.  Documents with a signature shingle are then compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import blocks, documents, utf8
from rosterkit.llm.words import SHINGLE_WORDS, hash_words, mix, shingle_hashes

CONTAINMENT = 0.8
# Hash functions of a signature: 0.2 ** 16 is below 1e-11.
SIGNATURE = 16
# Benchmark items searched in one pass over the documents: bounds what is broadcast.
ITEMS_PER_PASS = 20_000
# Bits of a shingle hash that pick an entry of the quick membership table.
_QUICK_BITS = 22

LEAK_SCHEMA = "doc_id long, item_id long, n_shingles long, n_found long, containment double"


class Signatures:
    """Signatures and shingle sets of one pass's items, by the width of their shingles."""

    def __init__(self, items: list[tuple[int, bytes]]):
        words = hash_words([text for _, text in items], fold_case=True)
        self.items: list[tuple[int, np.ndarray]] = []
        by_width: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, (item_id, _) in enumerate(items):
            own = words.of(k)
            shingles = np.unique(shingle_hashes(own))
            for h in self._signature(shingles):
                by_width[min(len(own), SHINGLE_WORDS)][int(h)].append(len(self.items))
            self.items.append((item_id, shingles))
        self.widths = {width: self._table(found) for width, found in by_width.items()}

    @staticmethod
    def _signature(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) <= SIGNATURE:
            return shingles
        order = [mix(shingles + np.uint64(0x9E3779B97F4A7C15 * k & (2**64 - 1))) for k in range(SIGNATURE)]
        return np.unique([shingles[np.argmin(o)] for o in order])

    @staticmethod
    def _table(found: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        keys = np.array(sorted(found), np.uint64)
        quick = np.zeros(1 << _QUICK_BITS, bool)
        quick[keys >> np.uint64(64 - _QUICK_BITS)] = True
        return keys, quick, dict(found)

    def leaks(self, words: np.ndarray, containment: float) -> Iterator[tuple[int, int, int]]:
        """Items of which the text with these words contains enough: id, shingles, found."""
        for width, (keys, quick, found) in self.widths.items():
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            hits = shingles[quick[shingles >> np.uint64(64 - _QUICK_BITS)]]
            hits = np.intersect1d(hits, keys) if len(hits) else hits
            if not len(hits):
                continue
            shingles = np.unique(shingles)
            for k in sorted({k for h in hits for k in found[int(h)]}):
                item_id, own = self.items[k]
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                n = int((shingles[at] == own).sum())
                if n >= containment * len(own):
                    yield item_id, len(own), n


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document and benchmark item of which it holds ``containment`` or more.

    Words are compared with A-Z in lower case, as five-word shingles; an item of fewer words
    is one shingle.  Null and empty texts on either side match nothing, and a repeated
    document or item row gives its own result rows.  ``doc_id`` may be null.  Larger
    benchmarks are searched in passes of ``ITEMS_PER_PASS`` items.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for items in _passes(benchmark):
        found = found.unionByName(_search(texts, Signatures(items), containment))
    return found


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The non-empty items, in lists of at most ``ITEMS_PER_PASS``."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    part: list[tuple[int, bytes]] = []
    for row in rows.toLocalIterator():
        part.append((row["item_id"], row["text"].encode()))
        if len(part) == ITEMS_PER_PASS:
            yield part
            part = []
    if part:
        yield part


def _search(texts: DataFrame, signatures: Signatures, containment: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(signatures)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, all_texts = batch.column("doc_id").to_pylist(), utf8(batch.column("text"))
            rows = []
            for i, j in blocks(all_texts):
                words = hash_words(all_texts[i:j], fold_case=True)
                for k in range(i, j):
                    rows += [(keys[k], *leak) for leak in shared.value.leaks(words.of(k - i), containment)]
            doc, item, size, n = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4))
            share = pa.array([f / s for f, s in zip(n.to_pylist(), size.to_pylist())], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [doc, item, size, n, share], ["doc_id", "item_id", "n_shingles", "n_found", "containment"]
            )

    return texts.mapInArrow(search, LEAK_SCHEMA)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows that ``find_leaks`` would report; all columns and other rows stay."""
    for items in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Signatures(items))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = utf8(batch.column("text"))
                keep = []
                for i, j in blocks(texts):
                    words = hash_words(texts[i:j], fold_case=True)
                    keep += [next(shared.value.leaks(words.of(k), containment), None) is None for k in range(j - i)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the contained share."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
