"""Ranked search for words: the documents that score highest for each item.

The index keeps every document's terms with their numbers of occurrences.  A search folds
the impacts of a document's terms into a max-sketch: terms are hashed to a fixed number of
coordinates, each holding the largest impact that fell on it.  Weighted with an item's
terms, a sketch gives an upper bound of the document's score.  One matrix product bounds a block of
documents for a whole batch of items; then each item's documents are scored exactly in the
order of their bounds, until a bound falls below the tenth best score found.

The index does not depend on the items or on corpus totals, so it serves any later search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.tables import blocks, documents, save, utf8
from rosterkit.llm.words import hash_words

TOP = 10

# A term is a run of ASCII digits and letters and of all characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Coordinates of a sketch: 2 to this power.
COORDINATE_BITS = 14

# Occurrences tf count as SCALE * tf / (1000 * tf + 8 * m), with m from the document's length.
SCALE = 1_000_000_000
# Bounds are summed in single precision; this covers its rounding.
SLACK = 1.001

# Items searched in one pass, and their terms: bounds what is broadcast (16 bytes a term).
BATCH_ITEMS = 1000
BATCH_TERMS = 1_000_000
# Documents bounded by one matrix product, and scored exactly before the threshold is looked at again.
BLOCK_DOCUMENTS = 1024
STEP = 8

_INDEX = "doc_id long, n_terms long, terms binary, counts binary"


def _terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct terms, as ascending hashes, and how often they occur."""
    words = hash_words(texts, fold_case=True, gaps=_GAPS)
    for k in range(len(texts)):
        terms, counts = np.unique(words.of(k), return_counts=True)
        yield terms, counts.astype(np.int32)


def index_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_terms`` (with repeats), ``terms`` and ``counts`` of every row's whole text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for i, j in blocks(texts):
                rows = [(int(c.sum()), t.tobytes(), c.tobytes()) for t, c in _terms(texts[i:j])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], *map(pa.array, zip(*rows))], ["doc_id", "n_terms", "terms", "counts"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX)


def _coordinate(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - COORDINATE_BITS)).astype(np.int64)


@dataclass
class Queries:
    """A batch of items with their distinct terms and weights."""

    items: list[int | None]
    terms: list[np.ndarray]
    weights: list[np.ndarray]

    def by_coordinate(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of each coordinate, -1 where no item has a term, and all weights by row and item."""
        row = np.full(1 << COORDINATE_BITS, -1)
        used = np.unique(_coordinate(np.concatenate(self.terms)))
        row[used] = np.arange(len(used))
        weights = np.zeros((len(used), len(self.items)), np.float32)
        for q, terms in enumerate(self.terms):
            np.add.at(weights[:, q], row[_coordinate(terms)], self.weights[q])
        return row, weights


class Best:
    """The best documents found so far for each item of a batch."""

    def __init__(self, queries: Queries, n_docs: int, n_terms: int, top: int):
        self.queries, self.n_docs, self.n_terms, self.top = queries, n_docs, n_terms, top
        self.row, self.weights = queries.by_coordinate()
        self.found: list[list[tuple]] = [[] for _ in queries.items]
        self.least = np.full(len(queries.items), 1e-3)  # scores have to be above 0

    def _score(self, q: int, terms: np.ndarray, impacts: np.ndarray) -> int:
        wanted = self.queries.terms[q]
        at = np.minimum(terms.searchsorted(wanted), len(terms) - 1)
        return int(((terms[at] == wanted) * impacts[at]) @ self.queries.weights[q])

    def _sketches(self, terms: list[np.ndarray], impacts: np.ndarray) -> np.ndarray:
        """For each document, the largest impact on each coordinate that the items use."""
        at = self.row[_coordinate(np.concatenate(terms))]
        at[at >= 0] += np.repeat(np.arange(len(terms)) * len(self.weights), [*map(len, terms)])[at >= 0]
        out = np.zeros(len(terms) * len(self.weights), np.float32)
        np.maximum.at(out, at[at >= 0], impacts[at >= 0].astype(np.float32))
        return out.reshape(len(terms), len(self.weights))

    def add(self, batch: pa.RecordBatch) -> None:
        """Takes in a block of index rows."""
        keys, length = batch.column("doc_id").to_pylist(), batch.column("n_terms").to_numpy()
        terms = [np.frombuffer(t.as_buffer(), np.uint64) for t in batch.column("terms")]
        sizes = [*map(len, terms)]
        tf = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).astype(np.int64)
        m = 25 + 75 * length * self.n_docs // self.n_terms
        impacts = SCALE * tf // (1000 * tf + 8 * np.repeat(m, sizes))
        first = np.cumsum([0, *sizes]).tolist()
        bounds = self._sketches(terms, impacts) @ self.weights * SLACK
        for q in np.flatnonzero((bounds >= self.least).any(axis=0)):
            near = np.flatnonzero(bounds[:, q] >= self.least[q])
            near = near[np.argsort(-bounds[near, q], kind="stable")]
            found = self.found[q]
            for i in range(0, len(near), STEP):
                if bounds[near[i], q] < self.least[q]:
                    break
                for d in near[i : i + STEP].tolist():
                    score = self._score(q, terms[d], impacts[first[d] : first[d + 1]])
                    if score > 0:
                        found.append((-score, keys[d] is None, keys[d] or 0))
                found.sort()
                del found[self.top :]
                if len(found) == self.top:
                    self.least[q] = -found[-1][0]

    def rows(self) -> Iterator[tuple]:
        for item, found in zip(self.queries.items, self.found):
            for score, no_key, key in found:
                yield item, None if no_key else key, -score


def _batches(items: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """The items' terms, in batches of a bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t.tobytes(), c.tobytes(), len(t)) for t, c in _terms(utf8(batch.column("text")))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id"), *map(pa.array, zip(*rows))], ["item_id", "terms", "counts", "n"]
                )

    own = items.select(F.col("item_id").cast("long"), "text").distinct()
    own = save(own.mapInArrow(count, "item_id long, terms binary, counts binary, n long").where("n > 0"), "items")
    n, terms = own.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Half full on average, so that an uneven deal stays within the bounds.
    parts = 1 + 2 * n // BATCH_ITEMS + 2 * terms // BATCH_TERMS
    for part in range(parts if n else 0):
        batch: dict[int | None, Counter] = {}
        for row in own.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            counts = np.frombuffer(row["counts"], np.int32).tolist()
            batch.setdefault(row["item_id"], Counter()).update(dict(zip(np.frombuffer(row["terms"], np.uint64).tolist(), counts)))
        if batch:
            yield batch


def _documents_with(index: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How many documents hold each term of an ascending ``vocabulary``."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint64)
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            total += np.bincount(at[known[at] == terms], minlength=len(known))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = index.select("terms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    shared.destroy()
    return {int(vocabulary[r["at"]]): r["n"] for r in found}


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are not read.
    Terms are compared with A-Z in lower case.  A term found in fewer documents weighs more;
    repeats within a document count less and less, and less in long documents.  Equal scores are ordered
    by ``doc_id``, null last.  Repeated document rows are ranked as rows of their own; equal items count
    once, and several texts of one ``item_id`` are one item.  Items and documents without terms
    are in no result.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    index = save(index_documents(docs), "index")
    n_docs, n_terms = index.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for batch in _batches(items) if n_docs else ():
        vocabulary = np.unique(np.fromiter((t for own in batch.values() for t in own), np.uint64))
        holders = _documents_with(index, vocabulary)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
        known = [sorted(t for t in own if t in weight) for own in batch.values()]
        weights = [np.array([own[t] * weight[t] for t in terms], np.int64) for own, terms in zip(batch.values(), known)]
        shared = spark.sparkContext.broadcast(Queries([*batch], [np.array(t, np.uint64) for t in known], weights))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = Best(shared.value, n_docs, n_terms, top)
            for rows in batches:
                for i in range(0, rows.num_rows, BLOCK_DOCUMENTS):
                    state.add(rows.slice(i, BLOCK_DOCUMENTS))
            columns = zip(*state.rows()) if any(state.found) else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

        found = found.unionByName(save(index.where("n_terms > 0").mapInArrow(best, found.schema), "best"))
        shared.destroy()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
