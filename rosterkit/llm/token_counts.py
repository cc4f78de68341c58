"""Token counts through a digest cache: every distinct content is encoded once, ever.

The cache is a table of (content digest, tokenizer version, token count).  A run joins the
digests of its documents to it, encodes only those that are missing, appends them, and
reads every document's count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.encoding import encoder
from rosterkit.llm.tables import documents
from rosterkit.session import run_dir

CACHE_SCHEMA = "digest binary, version string, n_tokens long"

# Context window that `over_limit` tests against.
TOKEN_LIMIT = 2048


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: counts of another file are never reused."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()[:16]


def normalised(text: Column, spacing_matters: bool) -> Column:
    """The content that decides the count.

    Null is the empty text.  For tokenizers that drop white space, runs of spaces, tabs and
    line breaks count as one space, so that re-flowed copies share one cache entry.
    """
    text = F.coalesce(text, F.lit(""))
    return text if spacing_matters else F.trim(F.regexp_replace(text, "[ \\t\\n\\x0B\\f\\r]+", " "))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an absent or empty cache has no rows."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
    if not exists:
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, spacing_matters: bool = True, by_word: bool = True
) -> DataFrame:
    """``docs`` with ``n_tokens``, encoding only contents that ``cache`` does not hold.

    Repeated rows keep their own result rows; null and empty texts count 0 tokens unless
    the tokenizer itself gives them some.  An existing ``n_tokens`` column is replaced.
    ``by_word`` is for tokenizers that split at spaces (see ``encoding``).
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    content = normalised(F.col("text"), spacing_matters)
    digest = F.unhex(F.md5(content))
    stored = read_cache(spark, cache).where(F.col("version") == version)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer, by_word)
        for batch in batches:
            counts = [model.length(text.as_py()) for text in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * len(counts)), pa.array(counts, pa.int64())],
                ["digest", "version", "n_tokens"],
            )

    missing = (
        docs.select(digest.alias("digest"), content.alias("content"))
        .join(stored.select("digest"), "digest", "left_anti")
        .dropDuplicates(["digest"])
    )
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs that append at once may both store a content; the counts are equal.
    counts = (
        read_cache(spark, cache).where(F.col("version") == version)
        .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    )
    return (
        docs.drop("n_tokens").withColumn("_digest", digest).join(counts, "_digest", "left").drop("_digest")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    )
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(docs, tokenizer, f"{run_dir(spark, 'llm')}/token_counts", spacing_matters=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
