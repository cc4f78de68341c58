"""Incremental jobs as Structured Streaming queries over arriving input files.

Each stream reads new Parquet files of one input table (``readStream``, offsets kept in a
checkpoint folder) and runs the batch logic in ``foreachBatch``.  A micro-batch writes its
output to its own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its earlier partial output and nothing is counted or sent twice; a restart from
the checkpoint resumes with the first file not yet committed.

The attendance stream keeps the newest version of every sign-up in Spark's streaming
state store and re-derives the roll-up only for the emails a batch touched; the digest
stream rebuilds only the records a batch touched.  Both log their per-batch results, and
the current result is, per key, the row of the latest batch that wrote it.  The national
sync and CRM export streams run the batch operators on each micro-batch against the state
earlier batches left (appended roster rows, outbox).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.operators import attendance, crm, members, responses
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans import national as national_plan
from rosterkit.plans import responses as response_plan
from rosterkit.plans.inputs import Inputs
from rosterkit.functions import scalars as fx
from rosterkit.session import cut, prepare, run_dir
from rosterkit.sources import sinks
from rosterkit.sources.roster import roster_scan
from rosterkit.sources.tables import SCHEMAS, table_path
from rosterkit.streaming import roster_keys

BATCH = "batch_id"


def stream_table(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming scan of table ``name`` below ``source`` with its declared schema.

    ``source/name.parquet`` may be a folder of files (each new file is new input) or a
    single file, which is then picked out of ``source`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def run_to_end(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """Every committed batch folder below ``base`` with its ``batch_id``, or None if none."""
    if not sinks.path_exists(spark, base):
        return None
    return spark.read.parquet(base)


def _current(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row written by the latest batch of a per-batch log."""
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in cols]
    )


def stream_attendance_rollup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    source_dir: str | None = None,
    as_of: dt.datetime = config.AS_OF,
    max_files: int | None = None,
) -> DataFrame:
    """Attendance roll-up kept current over sign-up files as they arrive.

    Spark's streaming aggregation keeps the newest version of every sign-up in its state
    store (checkpointed with the stream), whatever the arrival order.  Each micro-batch gets
    the sign-ups whose newest version changed, logs them, and recomputes the roll-up only
    for the emails those sign-ups had before or have now; a roll-up row whose email lost all
    its sign-ups is logged as gone.  The current roll-up is, per hub and email, the row of
    the latest batch that touched it.
    """
    prepare(spark)
    state = state_dir or run_dir(spark, "stream_attendance_rollup")
    inputs = Inputs(spark, data_dir, as_of)
    latest_log, rollup_log = f"{state}/latest", f"{state}/rollup"
    stream = stream_table(spark, source_dir or data_dir, "participations", max_files)
    newest = attendance.latest_participation(attendance.hub_signups(stream, inputs.host_events, inputs.hubs))
    email = fx.blank_to_null("user__email_address").alias("email")

    def each(changed: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, latest_log)
        before = None if before is None else before.where(F.col(BATCH) < batch_id)
        sinks.write_table(changed, batch_path(latest_log, batch_id), mode="overwrite")
        if before is None or before.isEmpty():
            # Nothing came earlier: this batch's versions are the whole state.
            core = attendance.rollup_core(sinks.read_table(spark, batch_path(latest_log, batch_id)))
            sinks.write_table(core.withColumn("gone", F.lit(False)), batch_path(rollup_log, batch_id), mode="overwrite")
            return
        earlier = _current(before.join(changed.select("hub", "id"), ["hub", "id"], "left_semi"), ["hub", "id"])
        touched = changed.select("hub", email).unionByName(earlier.select("hub", email))
        touched = cut(touched.where(F.col("email").isNotNull()).distinct())
        of_touched = touched.withColumnRenamed("email", "_email")

        def filed(versions: DataFrame) -> DataFrame:
            """Versions filed under a touched email."""
            keyed = versions.withColumn("_email", fx.blank_to_null("user__email_address"))
            return keyed.join(of_touched, ["hub", "_email"], "left_semi").drop("_email")

        # Only sign-ups that ever had a touched email are reduced to their newest version.
        log = read_batches(spark, latest_log).where(F.col(BATCH) <= batch_id)
        ids = filed(log).select("hub", "id").distinct()
        mine = filed(_current(log.join(ids, ["hub", "id"], "left_semi"), ["hub", "id"]))
        core = attendance.rollup_core(mine).withColumn("gone", F.lit(False))
        gone = touched.join(core.select("hub", "email"), ["hub", "email"], "left_anti").withColumn("gone", F.lit(True))
        sinks.write_table(core.unionByName(gone, allowMissingColumns=True), batch_path(rollup_log, batch_id),
                          mode="overwrite")

    run_to_end(newest, each, f"{state}/checkpoint", output_mode="update")
    log = read_batches(spark, rollup_log)
    if log is None:
        return attendance.attendance_rollup(inputs.signups.limit(0), as_of)
    current = _current(log, ["hub", "email"]).where(~F.col("gone"))
    return attendance.with_days_since(current, as_of)


def stream_response_digests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    source_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Response digests kept current over form and data-entry rows as they arrive.

    Each micro-batch logs its scheduled hubs' rows, then rebuilds the digests of only the
    (hub, channel, email) records those rows belong to, from every row logged so far, in
    row_seq order; arrival order does not matter.  The current digest of a record is the one
    written by the latest batch that touched it.
    """
    prepare(spark)
    state = state_dir or run_dir(spark, "stream_response_digests")
    inputs = Inputs(spark, data_dir)
    rows_log, digest_log = f"{state}/rows", f"{state}/digests"
    scheduled = inputs.scheduled.select("hub")
    key = ["hub", "channel", "email"]

    def each(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch.join(scheduled, "hub", "left_semi"), batch_path(rows_log, batch_id), mode="overwrite")
        logged = read_batches(spark, rows_log).where(F.col(BATCH) <= batch_id)
        if batch_id > 0:
            touched = sinks.read_table(spark, batch_path(rows_log, batch_id)).select(*key).distinct()
            logged = logged.join(touched, key, "left_semi")
        # A sheet row is keyed by (hub, channel, row_seq); a replayed file adds no second copy.
        rows = logged.drop(BATCH).dropDuplicates(["hub", "channel", "row_seq"])
        digests = responses.response_digest(responses.collapse_responses(rows))
        sinks.write_table(digests, batch_path(digest_log, batch_id), mode="overwrite")

    run_to_end(stream_table(spark, source_dir or data_dir, "responses", max_files), each, f"{state}/checkpoint")
    log = read_batches(spark, digest_log)
    if log is None:
        return responses.response_digest(responses.collapse_responses(inputs.responses.limit(0)))
    return _current(log, key).select(*key, "digest", "overflow")


NATIONAL_STREAM_COLUMNS = [
    "hub", "email", "first_name", "last_name", "phone", "date_joined", "birthyear", "status", "source",
]


def stream_national_contacts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    source_dir: str | None = None,
    as_of: dt.datetime = config.AS_OF,
    max_files: int | None = None,
) -> DataFrame:
    """The national sync over address files as they arrive.

    Each micro-batch runs the national sync over its own addresses against the roster as
    earlier batches left it and appends its rows.  Of that roster it reads one row per hub and the
    emails beside its own contacts (``roster_keys``): an email appended once is known to every
    later batch.
    """
    prepare(spark)
    state = state_dir or run_dir(spark, "stream_national_contacts")
    inputs = Inputs(spark, data_dir, as_of)
    appended = f"{state}/appended"
    # Identity and consent do not change during a run: prepared once for all micro-batches.
    inputs.share_persons()
    keys = f"{state}/roster_keys"
    roster_keys.start(inputs.roster, keys)
    hubs = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SCHEDULED).select("hub")

    def each(batch: DataFrame, batch_id: int) -> None:
        last = cut(roster_keys.last_rows(spark, keys, batch_id))
        contacts = cut(national_plan.changed_contacts(inputs, hubs, last, as_of, batch))
        fresh = members.new_feed_rows(contacts, roster_keys.emails_beside(contacts, keys, batch_id))
        folder = batch_path(appended, batch_id)
        sinks.write_table(national_plan.numbered_rows(last, fresh), folder, mode="overwrite")
        roster_keys.add_rows(sinks.read_roster(spark, folder), keys, batch_id)

    run_to_end(stream_table(spark, source_dir or data_dir, "addresses", max_files), each, f"{state}/checkpoint")
    out = read_batches(spark, appended)
    if out is None:
        return spark.createDataFrame([], "hub string, email string, first_name string, last_name string, "
                                         "phone string, date_joined timestamp_ntz, birthyear int, "
                                         "status string, source string")
    return out.select(*NATIONAL_STREAM_COLUMNS)


def stream_crm_export(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    source_dir: str | None = None,
    as_of: dt.datetime = config.AS_OF,
    send: crm.Sender | None = None,
    max_files: int | None = None,
    min_interval: float = config.CRM_MIN_INTERVAL_SECONDS,
) -> DataFrame:
    """The CRM export over roster rows as they arrive, with no lower time bound.

    Every arriving row of a scheduled hub is judged once at ``as_of``, so rows added late
    with an older join time are still exported.  A batch's outbox is written once per
    batch id; a batch already delivered is not sent again after a restart.
    """
    prepare(spark)
    state = state_dir or run_dir(spark, "stream_crm_export")
    inputs = Inputs(spark, data_dir, as_of)
    outbox = f"{state}/outbox"
    scheduled = inputs.scheduled.select("hub")
    no_marks = scheduled.select("hub", F.lit(None).cast("timestamp_ntz").alias("last_sync")).limit(0)

    def each(batch: DataFrame, batch_id: int) -> None:
        folder = batch_path(outbox, batch_id)
        if sinks.path_exists(spark, f"{state}/delivered/{batch_id}"):
            return
        rows = roster_scan(batch).join(scheduled, "hub", "left_semi")
        sinks.write_table(crm.payloads(crm.export_candidates(rows, no_marks, as_of)), folder, mode="overwrite")
        if send is not None:
            sent = sinks.read_table(spark, folder)
            results = f"{state}/deliveries/{BATCH}={batch_id}"
            sinks.write_table(crm.deliver(sent, send, min_interval), results, mode="overwrite")
            letters = crm.dead_letters(sent, sinks.read_table(spark, results), as_of)
            sinks.write_table(letters, f"{state}/dead_letters/{BATCH}={batch_id}", mode="overwrite")
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{state}/delivered/{batch_id}"
        )

    run_to_end(stream_table(spark, source_dir or data_dir, "roster", max_files), each, f"{state}/checkpoint")
    out = read_batches(spark, outbox)
    if out is None:
        return spark.createDataFrame([], "hub string, row_seq bigint, email string, reason string, payload string")
    return out.select("hub", "row_seq", "email", "reason", "payload")



# Reference SQL (DuckDB): each stream's result once the whole table has arrived.
STREAM_ATTENDANCE_ROLLUP_SQL = inputs_sql.ATTENDANCE_ROLLUP_SQL

STREAM_NATIONAL_CONTACTS_SQL = f"""
SELECT hub, email, first_name, last_name, phone, date_joined, birthyear, status, source
FROM ({national_plan.SYNC_NATIONAL_SQL})
"""

STREAM_CRM_EXPORT_SQL = f"""
WITH r AS ({inputs_sql.SCHEDULED_ROSTER_SQL}),
c AS (
  SELECT hub, row_seq, 'claimed' AS reason, email, first_name, last_name, phone, zipcode FROM r
  WHERE date_claimed <= TIMESTAMP '2021-07-01 00:00:00'
  UNION ALL
  SELECT hub, row_seq, 'joined', email, first_name, last_name, phone, zipcode FROM r
  WHERE (source IS NULL OR source <> 'National Email List') AND date_joined <= TIMESTAMP '2021-07-01 00:00:00'
),
n AS (
  SELECT *, coalesce(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), '') AS p,
    coalesce(left(regexp_replace(zipcode, '[^0-9]', '', 'g'), 5), '') AS z
  FROM c
)
SELECT hub, row_seq, email, reason,
  CAST(CASE WHEN p <> '' THEN json_object(
      'firstName', coalesce(first_name, ''), 'lastName', coalesce(last_name, ''),
      'emails', json_array(json_object('email', coalesce(email, ''), 'isSubscribed', 'true')),
      'addresses', json_array(json_object('zipOrPostalCode', z)),
      'phones', json_array(json_object('phoneNumber', p)))
    ELSE json_object(
      'firstName', coalesce(first_name, ''), 'lastName', coalesce(last_name, ''),
      'emails', json_array(json_object('email', coalesce(email, ''), 'isSubscribed', 'true')),
      'addresses', json_array(json_object('zipOrPostalCode', z)))
  END AS VARCHAR) AS payload
FROM n
"""

STREAM_RESPONSE_DIGESTS_SQL = response_plan.RESPONSE_DIGEST_SQL
