"""Reading inputs, saving intermediate tables and slicing batches for the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.session import run_dir

# Bytes of text handled at once inside a task; longer single texts are handled alone.
BLOCK_BYTES = 2 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: ``doc_id``, ``text`` and descriptive columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared checkpoint folder and read back.

    Later branches prune columns of the saved table, and a lost executor costs only the
    tasks that were reading it.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int):
    """Which of ``folds`` parts a row is in, by the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``i, j`` of consecutive texts that together hold about ``limit`` bytes."""
    i = size = 0
    for j, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield i, j
            i, size = j, 0
        size += len(text)
    if i < len(texts):
        yield i, len(texts)
