"""What a stream has to know of the rosters that it appends to, kept so that little of it is read.

Emails lie in folders by a hash of hub and email: a micro-batch reads only the folders that
its own contacts fall into.  Row numbers and watermarks are one row per hub and batch.  Every
micro-batch adds what it appended under its own number, so a replayed one replaces its part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.sources import sinks

# Folders that the emails are spread over.
BUCKETS = 256
# The number under which the roster from before the stream is kept.
GIVEN = -1


def bucket() -> Column:
    return F.pmod(F.xxhash64("hub", "email"), F.lit(BUCKETS)).cast("int")


def add_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep the emails, last row number and watermark of roster ``rows``."""
    emails = rows.where("email IS NOT NULL").select("hub", "email").distinct().withColumn("bucket", bucket())
    emails.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/emails/batch_id={batch_id}")
    national = F.when(F.col("source") == config.SOURCE_NATIONAL, F.col("date_joined"))
    marks = rows.groupBy("hub").agg(F.max("row_seq").alias("row_seq"), F.max(national).alias("date_joined"))
    marks.write.mode("overwrite").parquet(f"{path}/marks/batch_id={batch_id}")


def start(roster: DataFrame, path: str) -> None:
    """Keep the given ``roster``, unless an earlier run of the stream has done so."""
    if not sinks.path_exists(roster.sparkSession, f"{path}/marks/batch_id={GIVEN}/_SUCCESS"):
        add_rows(roster, path, GIVEN)


def last_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """One roster row per hub as it was before ``batch_id``: the last row number, and the watermark
    as the join time of a national row."""
    marks = spark.read.schema("hub string, row_seq long, date_joined timestamp_ntz, batch_id int").parquet(f"{path}/marks")
    return marks.where(F.col("batch_id") < batch_id).groupBy("hub").agg(
        F.max("row_seq").alias("row_seq"), F.max("date_joined").alias("date_joined")
    ).withColumn("source", F.lit(config.SOURCE_NATIONAL))


def emails_beside(contacts: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Hub and email of roster rows from before ``batch_id``, from the folders that ``contacts`` fall into."""
    wanted = [r[0] for r in contacts.select(bucket()).distinct().collect()]  # BUCKETS numbers at most
    emails = contacts.sparkSession.read.schema("hub string, email string, batch_id int, bucket int").parquet(f"{path}/emails")
    return emails.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(wanted)).select("hub", "email")
