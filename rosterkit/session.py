"""Session settings every job relies on, and the shared folder jobs write their state to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct results (UTC wall-clock times) and for skew-tolerant
# plans (AQE re-plans joins from runtime sizes and splits skewed shuffle partitions).
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``JOB_CONFIG`` to the session and return it."""
    for key, value in JOB_CONFIG.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach, and all job state
    (saved intermediate tables, rosters between steps, outboxes, stream checkpoints) goes
    below it.  It has to be set when the session is built, or by
    ``SparkContext.setCheckpointDir``; a folder of one machine would lose files on a cluster.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise ValueError("Set spark.checkpoint.dir to a folder that every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/rosterkit/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession) -> str:
    """The standing folder of logs and tables that all runs share: errors, checkpoints, the snapshot."""
    return f"{shared_dir(spark)}/rosterkit/state"


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved below the shared checkpoint folder.

    Used where one derived table feeds several branches of a plan (hub checks, the
    attendance roll-up, rows about to be numbered): later branches read the saved data
    instead of re-running the whole lineage, and a lost executor does not send the job back
    to the raw inputs.  The checkpoint is reliable (written by one job to the shared
    storage named by ``spark.checkpoint.dir``), never local, and keeps the partitioning of
    its plan so a following join on the same keys needs no new shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to a new folder below the shared one and read back.

    For tables as large as the inputs, of which later steps read some columns each: the files take a
    fraction of a checkpoint's space, and their known size lets Spark broadcast the small ones
    instead of shuffling what they are joined with.  Long-running streams use ``cut``, whose
    files Spark can clean up.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
