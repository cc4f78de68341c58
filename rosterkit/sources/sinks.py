"""Writers for rosters, logs and the snapshot.

Jobs never overwrite a path their own plan is reading: every roster version goes to a new
folder, and the next step reads that folder back, which also cuts the lineage so a lost
executor only recomputes the current step.  Logs and tables that outlast a run are kept in
versions, so that neither a repeated nor a stopped run loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterkit.sources.roster import ROSTER_SCHEMA

# The only run of a table that is always replaced as a whole.
TABLE_RUN = "current"


def write_roster(roster: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist rosters of all hubs, each file sorted by (hub, row_seq).

    Rows are written where the step that made them left them, so a whole roster is not shuffled
    once more.  The sort packs them well and gives Parquet statistics that prune by hub within a
    file.  ``path`` must be a folder of this run (the default mode replaces an interrupted
    attempt's output).
    """
    roster.sortWithinPartitions("hub", "row_seq").write.mode(mode).option("compression", "zstd").parquet(path)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a Hadoop glob pattern, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def write_run(df: DataFrame, path: str, run: str) -> None:
    """Write what one ``run`` adds to the log at ``path``; the rows of other runs stay.

    Every attempt writes a new folder, ``path/<run>/<number>``.  It counts from the moment that it is
    complete, and then replaces what the same run wrote before.  An attempt that stops halfway
    changes nothing, and readers keep the version they began with.
    """
    earlier = _found(df.sparkSession, f"{path}/{run}/*")
    number = 1 + int(earlier[-1].rsplit("/", 1)[-1]) if earlier else 0
    df.write.option("compression", "zstd").parquet(f"{path}/{run}/{number:08d}")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log's rows, from the last complete version of every run; an empty table when there is none."""
    latest = {}
    # Spark marks a folder as complete after its last file.
    for done in _found(spark, f"{path}/*/*/_SUCCESS"):
        version = done.rsplit("/", 1)[0]
        latest[version.rsplit("/", 1)[0]] = version
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*latest.values())


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table, and return it as written.  It stays readable throughout."""
    write_run(df, path, TABLE_RUN)
    return read_log(df.sparkSession, path, df.schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def snapshot_overwrite(df: DataFrame, path: str, spread: bool = True) -> DataFrame:
    """Replace the whole snapshot, range-partitioned and sorted by email.

    Without ``spread``, rows that lie in ranges of emails already are only sorted.
    """
    rows = df.repartitionByRange("email") if spread else df
    return replace_table(rows.sortWithinPartitions("email"), path)


def write_letters_csv(letters: DataFrame, path: str) -> None:
    """Dead letters as CSV for correction by hand; ``read_corrected_csv`` gives back equal text."""
    (
        letters.write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_corrected_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Hand-corrected rows saved as CSV with a header, every column read as text.

    Reading as text keeps leading zeros of zips and phones.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
