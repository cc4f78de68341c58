"""Document quality by votes of the most similar labelled documents.

A text becomes a latent-semantic vector: relative counts of its byte trigrams (hashed),
weighted by rarity and projected on the main directions of the labelled sample.  Every
document is compared with every labelled vector in blocks of matrix products, and its
nearest labels vote, each weighted by its cosine similarity.  Of voters that are equally
similar, any may be the last that counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rosterkit.llm.tables import documents, fold, save, utf8

# Labelled documents that are broadcast as voters, the first in hash order of their keys.
VOTERS = 4000
FEATURES = 4096
DIMENSIONS = 32
# Steps towards the main directions, and tasks that share the labelled sample.
ITERATIONS = 6
SLICES = 8
NEIGHBOURS = 15
# Similarities are raised to this power, so that near ties in distance weigh much alike
# and far neighbours count little.
SHARPNESS = 8
BLOCK = 256


def trigram_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in the whole text."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(FEATURES, np.float32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(codes, minlength=FEATURES) / len(codes)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """The labelled sample in latent-semantic space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of similarity that the nearest voters give to label 1."""
        prior = float(self.labels.mean())
        similar = _unit(features @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(similar, near, axis=1), 0, 1).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1)
        return np.where(total > 1e-9, np.minimum(votes / np.maximum(total, 1e-9), 1), prior)


def _in_tasks(sample: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over the sample of ``work``, which turns features of several rows into one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                total = total + work(_rows(batch.column("features").slice(i, BLOCK)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()])], ["total"])

    return sum(np.frombuffer(r["total"]) for r in sample.select("features").mapInArrow(run, "total binary").toLocalIterator())


def _rows(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(-1, FEATURES)


def _main_directions(sample: DataFrame, rarity: np.ndarray, size: int) -> np.ndarray:
    """The main directions of the weighted sample, by subspace iteration.

    Each step multiplies a thin matrix by the sample and its transpose.  The products are summed in
    tasks, so that only thin matrices reach the driver.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((FEATURES, size)))[0]
    for _ in range(ITERATIONS):
        thin = basis.astype(np.float32)

        def product(features: np.ndarray, thin=thin) -> np.ndarray:
            rows = _unit(features * rarity)
            return rows.T @ (rows @ thin)

        moved = _in_tasks(sample, product).reshape(FEATURES, size)
        _, turn = np.linalg.eigh(basis.T @ moved)
        directions = (basis @ turn[:, ::-1])[:, :DIMENSIONS]
        basis = np.linalg.qr(moved)[0]
    return directions


def fit_voters(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Voters | None:
    """Voters from at most ``voters`` labelled rows of ``docs``; None when there are none."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(voters)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_features(t).tobytes() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.binary()), batch.column("quality")],
                ["doc_id", "features", "quality"],
            )

    # The chosen labels are bounded by `voters`, so they may be sent to every task.  Where a
    # key names several documents, one of them votes.
    sample = save(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(features, "doc_id long, features binary, quality int")
        .groupBy("doc_id").agg(F.max("features").alias("features"), F.max("quality").alias("quality"))
        .repartition(SLICES, "doc_id").sortWithinPartitions("doc_id"), "voters",
    )
    n = sample.count()
    if not n:
        return None
    present = _in_tasks(sample, lambda rows: (rows > 0).sum(axis=0))
    rarity = (np.log((1 + n) / (1 + present)) + 1).astype(np.float32)
    directions = _main_directions(sample, rarity, min(DIMENSIONS + 8, n))
    projection = (rarity[:, None] * directions).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                vectors = _unit(_rows(part.column("features")) @ projection)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([v.tobytes() for v in vectors], pa.binary()), part.column("quality")],
                    ["doc_id", "vector", "quality"],
                )

    found = sample.mapInArrow(project, "doc_id long, vector binary, quality int").orderBy("doc_id").collect()
    vectors = np.frombuffer(b"".join(r["vector"] for r in found), np.float32).reshape(n, -1)
    return Voters(projection, vectors, np.array([r["quality"] for r in found], np.float32))


def _score(part: pa.RecordBatch, voters: Voters) -> np.ndarray:
    return voters.scores(np.stack([trigram_features(t) for t in utf8(part.column("text"))]))


def score_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher when label 1 is likelier.

    Every row is scored from its whole text, repeated rows alike.  Null texts and texts
    under three bytes have no trigram and get the share of label 1 among the voters; without
    voters every score is 0.5.  An existing ``score`` column is replaced.
    """
    docs = docs.drop("score")
    if voters is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                scores = pa.array(_score(part, shared.value), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "score"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(score, schema)


def drop_rejected(docs: DataFrame, voters: Voters | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` gives ``least`` or more, with all their columns unchanged."""
    if voters is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                yield part.filter(pa.array(_score(part, shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the keys is held out from learning."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    voters = fit_voters(docs, labels.where(fold("doc_id", 3) != 1))
    scored = score_quality(docs.select("doc_id", "text"), voters)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
