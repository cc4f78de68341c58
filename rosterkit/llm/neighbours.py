"""Nearest vectors by inner product, as a product of matrix blocks.

Queries and candidates are packed into blocks, and every pair of a query block and a
candidate block is one tile.  A tile multiplies 8-bit copies of its vectors, which bounds
each exact product from both sides; only candidates whose upper bound reaches the k-th
best lower bound are multiplied again in double precision.  Each query keeps its best k per
tile, and the tiles' lists are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import save

NEAREST = 20
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16_384
# Query blocks that one task multiplies with its candidate block, at most.
TILES_PER_TASK = 64
# Rows of a tile multiplied at once: bounds its scratch matrices.
_ROWS = 128
# Products of bytes add up exactly in single precision for this many components.
_EXACT = 1000

TILE_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Left out are null vectors, zero vectors and vectors with null or non-finite components,
    and rows without an id.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)
    )


def _pack(vectors: DataFrame, size: int, n: int, name: str) -> DataFrame:
    """One row per block of about ``size`` vectors: block number, ids and components.

    Vectors are dealt to blocks by the hash of their id, so no block can grow with one label.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // size)))).cast("int")
    return vectors.groupBy(block.alias(name)).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias(f"{name}_rows")
    )


def _matrix(rows: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed block, in ascending order of id; short vectors end in zeros."""
    fields = rows.values
    ids, vectors = fields.field("vec_id").to_numpy(), fields.field("embedding")
    out = np.zeros((len(ids), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def _width(rows: pa.StructScalar) -> int:
    return int(rows.values.field("embedding").value_lengths().to_numpy().max())


class Quantised:
    """8-bit copies of vectors, and the length of what the copies leave out."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        whole = np.rint(vectors / self.scale).astype(np.int8)
        self.bytes = whole.astype(np.float32)
        copies = whole * self.scale
        self.lengths = np.linalg.norm(copies, axis=1)
        self.rest = np.linalg.norm(vectors - copies, axis=1)

    def bounds(self, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products with ``other`` and the most that each can be off."""
        slices = [slice(i, i + _EXACT) for i in range(0, self.bytes.shape[1], _EXACT)]
        near = sum((self.bytes[:, s] @ other.bytes[:, s].T).astype(float) for s in slices) * self.scale * other.scale.T
        off = np.outer(self.rest, other.lengths + other.rest) + np.outer(self.lengths, other.rest)
        return near, off * (1 + 1e-6) + np.abs(near) * 1e-6 + 1e-12


def best_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` nearest of the tile: ids and exact products, nearest first."""
    all_candidates = Quantised(vectors)
    for i in range(0, len(queries), _ROWS):
        near, off = Quantised(queries[i : i + _ROWS]).bounds(all_candidates)
        # The query itself is no candidate; one more is kept to make up for it.
        keep = min(k + 1, len(ids))
        reached = np.partition(near - off, len(ids) - keep, axis=1)[:, len(ids) - keep]
        for row in range(len(near)):
            q = i + row
            left = np.flatnonzero(near[row] + off[row] >= reached[row])
            left = left[ids[left] != query_ids[q]]
            exact = (vectors[left] * queries[q]).sum(axis=1)
            order = np.lexsort((ids[left], -exact))[:k]
            yield int(query_ids[q]), ids[left[order]], exact[order]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a shorter vector counts as ending in zeros.  Equal products go to the
    smaller id; a query with fewer than ``k`` candidates gets them all, and one without any
    gets no row.  Candidates with the query's own id are not compared.  Rows that repeat an
    id count once (the largest vector in array order), so results do not repeat.  Unusable
    vectors (see ``usable``) take no part; any other column is ignored.
    """
    queries, candidates = (
        save(usable(v).groupBy("vec_id").agg(F.max("embedding").alias("embedding")), name)
        for v, name in ((queries, "queries"), (candidates, "candidates"))
    )
    n_queries, n_candidates = queries.count(), candidates.count()
    left = _pack(queries, QUERY_BLOCK, n_queries, "q")
    right = _pack(candidates, CANDIDATE_BLOCK, n_candidates, "c")
    # A tile is a query block with a candidate block.  The query blocks are dealt to groups, and a task
    # multiplies one group with one candidate block.  More groups mean more copies of the candidates, so there
    # are only as many as keep all cores busy and every task short.
    n_left, n_right = -(-n_queries // QUERY_BLOCK), max(1, -(-n_candidates // CANDIDATE_BLOCK))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    groups = max(1, min(n_left, max(-(-cores // n_right), -(-n_left // TILES_PER_TASK))))
    tiles = (
        left.withColumns({"group": F.col("q") % groups, "c": F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)))})
        .join(right.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))), ["group", "c"])
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, c in zip(batch.column("q_rows"), batch.column("c_rows")):
                width = max(_width(q), _width(c))
                found = list(best_in_tile(*_matrix(q, width), *_matrix(c, width), k))
                ids, lists, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(lists, pa.list_(pa.int64())),
                     pa.array(scores, pa.list_(pa.float64()))],
                    ["query_id", "vec_id", "score"],
                )

    def merge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps a heap of at most ``k`` results for each query; rows come sorted by query."""
        query, best = None, []
        for batch in tables:
            rows = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))):
                if row[0] != query:
                    rows += _ranked(query, best)
                    query, best = row[0], []
                best = heapq.nsmallest(k, [*best, *((-s, v) for v, s in zip(row[1], row[2]))])
            yield _result(rows)
        yield _result(_ranked(query, best))

    partial = tiles.select("q_rows", "c_rows").mapInArrow(multiply, TILE_SCHEMA)
    return partial.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, RESULT_SCHEMA)


def _ranked(query: int | None, best: list[tuple[float, int]]) -> list[tuple[int, int, int, float]]:
    return [(query, rank, vec_id, -negative) for rank, (negative, vec_id) in enumerate(best, 1)]


def _result(rows: list[tuple[int, int, int, float]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["query_id", "rank", "vec_id", "score"]
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
