"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as read back from Parquet, and
returns those that go on, with unchanged columns.  The last stage writes token-id shards and
returns where each document lies in them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.decontamination import drop_leaks
from rosterkit.llm.mixing import TARGETS, draw, labelled_domains
from rosterkit.llm.quality import drop_rejected, fit_voters
from rosterkit.llm.similar import keep_one_of_each
from rosterkit.llm.tables import documents, save
from rosterkit.llm.token_counts import document_token_counts
from rosterkit.llm.token_shards import encode_documents


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    voters = fit_voters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return drop_rejected(docs, voters)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All good documents, with poor and toxic ones up to their target shares of tokens."""
    return draw(docs, labelled_domains(spark, data_dir), TARGETS, upper_limits=True)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token-id shards."""
    return encode_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_domains),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table below ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs


def source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of each source before the first stage (step 0) and after every stage.

    Shows which sources a stage thins out.  A source that a stage drops as a whole has no row for it.
    The stages do not need the counts, so both run at once: tokens are counted on cores that a stage leaves idle.
    """
    docs = documents(spark, data_dir)
    sources = docs.select("doc_id", "source")

    def count() -> DataFrame:
        counts = document_token_counts(spark, data_dir).select("doc_id", "n_tokens")
        return save(sources.join(counts, "doc_id"), "source_tokens")

    left = []
    with ThreadPoolExecutor(1) as beside:
        counting = beside.submit(inheritable_thread_target(spark)(count))
        for name, stage in STAGES:
            docs = save(stage(spark, docs, data_dir), name.replace(" ", "_"))
            left.append((name, docs.select("doc_id")))
    known = counting.result()
    steps = known.withColumns({"step": F.lit(0), "stage": F.lit("input")})
    for step, (name, ids) in enumerate(left, 1):
        kept = known.join(ids, "doc_id", "left_semi")
        steps = steps.unionByName(kept.withColumns({"step": F.lit(step), "stage": F.lit(name)}))
    return steps.groupBy("step", "stage", "source").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
