"""End-to-end jobs: bootstrap of new hubs, the daily cycle, backfills and run summaries.

The daily cycle runs every sync over all hubs in one plan per step and writes the roster
after each step to a new folder below the run's state folder (only the new rows, where a step
leaves the others as they are); the next step reads that folder back.  Writing cuts the lineage, so a lost executor only recomputes the current
step, and no step ever overwrites a path its own plan is reading.  A finished day leaves
a ``_DONE`` marker, so a stopped backfill resumes after the last finished day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.operators import crm, members, quality, snapshot
from rosterkit.operators import responses as response_ops
from rosterkit.operators.ordering import sequence_within
from rosterkit.plans import attendance, national, responses
from rosterkit.plans import crm as crm_plan
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.attendance import HUB_QUARANTINE_SQL, SYNC_ATTENDANCE_SQL
from rosterkit.plans.national import SYNC_NATIONAL_SQL
from rosterkit.plans.responses import SYNC_RESPONSES_SQL
from rosterkit.plans.inputs import Inputs, StepResult
from rosterkit.plans.known import (
    KnownRosters, add_rows, answers_change, look_up, new_rows, next_day, outline, sync_attendance, sync_responses, with_added,
)
from rosterkit.session import run_dir, stored
from rosterkit.sources import sinks
from rosterkit.sources.roster import ROSTER_COLUMNS, conform_roster

BACKFILL_START = dt.datetime(2021, 6, 25)
BACKFILL_END = dt.datetime(2021, 7, 1)


def bootstrap_rows(inputs: Inputs) -> StepResult:
    """First rosters of 'set up' hubs passing the zip and radius checks.

    National contacts absent from the hub's events come first, then every event contact;
    each part is numbered by join time then email.  No status is set.
    """
    cfg = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SETUP)
    hubs = cfg.select("hub")
    failed = quality.failed_hubs(inputs.cfg, inputs.geo_checks, config.GEO_CHECKS, config.STAGE_SETUP)
    rows = national.national_and_event_rows(inputs, hubs)
    numbered = sequence_within(rows, "hub", ["part", "date_joined", "email"], out="row_seq")
    roster = conform_roster(numbered, status=F.lit(None).cast("string"))
    return StepResult(roster, hubs, roster, failed)


def bootstrap_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """First roster of every hub still in stage 'set up'."""
    return bootstrap_rows(Inputs(spark, data_dir)).roster


def promoted_registry(inputs: Inputs) -> DataFrame:
    """Every hub's settings with its new ``stage``, and ``moved``.

    Built 'set up' hubs move to 'scheduled'; failed ones stay.
    """
    built = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SETUP).select("hub", F.lit(True).alias("moved"))
    return inputs.hubs.join(built, "hub", "left").withColumns({
        "stage": F.when(F.col("moved"), F.lit(config.STAGE_SCHEDULED)).otherwise(F.col("stage")),
        "moved": F.coalesce(F.col("moved"), F.lit(False)),
    })


def promote_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub stages after a bootstrap run."""
    return promoted_registry(Inputs(spark, data_dir)).select("hub", "stage", "moved")


def run_bootstrap(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                  as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Bootstrap job: write the new rosters, the promoted hub registry and error rows."""
    state = state_dir or run_dir(spark, "bootstrap_roster")
    inputs = Inputs(spark, data_dir, as_of)
    step = bootstrap_rows(inputs)
    sinks.write_roster(step.roster, f"{state}/roster")
    sinks.write_table(promoted_registry(inputs), f"{state}/hubs", mode="overwrite")
    log_errors(step.failed, "bootstrap_roster", as_of, state)
    return sinks.read_roster(spark, f"{state}/roster")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: hubs considered, failed and succeeded, and roster rows added, for one run of
    each of the four roster jobs on the original tables.

    Only counts are needed, so the rows each job would add are counted before they are
    numbered or merged: the same selections the jobs make, without their writes.
    """
    inputs = Inputs(spark, data_dir)
    roster, as_of = inputs.roster, inputs.as_of
    scheduled = inputs.scheduled.select("hub")

    setup_built = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SETUP).select("hub")
    boot_failed = quality.failed_hubs(inputs.cfg, inputs.geo_checks, config.GEO_CHECKS, config.STAGE_SETUP)
    boot_rows = national.national_and_event_rows(inputs, setup_built)

    checks = inputs.attendance_checks(roster)
    att_cfg = quality.passing_hubs(inputs.cfg, checks, config.ATTENDANCE_CHECKS, config.STAGE_SCHEDULED)
    att_failed = quality.failed_hubs(inputs.cfg, checks, config.ATTENDANCE_CHECKS, config.STAGE_SCHEDULED)
    att_hubs = att_cfg.select("hub")
    att_rows = members.new_feed_rows(
        inputs.rollup.join(att_hubs, "hub", "left_semi"), roster.join(att_hubs, "hub", "left_semi")
    )

    _, _, nat_rows, nat_failed = national.new_national_rows(inputs, roster, as_of)

    on_roster = roster.join(scheduled, "hub", "left_semi").where(F.col("email").isNotNull()).select("hub", "email")
    form = inputs.collapsed.where(F.col("channel") == config.CHANNEL_FORM).select("hub", "email")
    entry = inputs.collapsed.where(F.col("channel") == config.CHANNEL_ENTRY).select("hub", "email")
    form_new = form.join(on_roster, ["hub", "email"], "left_anti")
    entry_new = entry.join(on_roster.unionByName(form_new), ["hub", "email"], "left_anti")
    resp_rows = form_new.unionByName(entry_new)
    resp_failed = inputs.cfg.limit(0).select("hub")

    parts = []
    for job, stage, failed, added in (
        ("bootstrap_roster", config.STAGE_SETUP, boot_failed, boot_rows),
        ("sync_attendance", config.STAGE_SCHEDULED, att_failed, att_rows),
        ("sync_national", config.STAGE_SCHEDULED, nat_failed, nat_rows),
        ("sync_responses", config.STAGE_SCHEDULED, resp_failed, resp_rows),
    ):
        considered = inputs.cfg.where(F.col("stage") == stage).select(F.lit(1).alias("c"), F.lit(0).alias("f"))
        skipped = failed.select("hub").distinct().select(F.lit(0).alias("c"), F.lit(1).alias("f"))
        tagged = considered.unionByName(skipped).select(F.lit(job).alias("job"), "c", "f", F.lit(0).alias("a"))
        rows = added.select(F.lit(job).alias("job"), F.lit(0).alias("c"), F.lit(0).alias("f"), F.lit(1).alias("a"))
        parts.extend([tagged, rows])
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    totals = counts.groupBy("job").agg(
        F.sum("c").cast("bigint").alias("hubs_considered"),
        F.sum("f").cast("bigint").alias("hubs_failed"),
        F.sum("a").cast("bigint").alias("rows_added"),
    )
    jobs = spark.createDataFrame(
        [(j,) for j in ("bootstrap_roster", "sync_attendance", "sync_national", "sync_responses")], "job string"
    )
    return jobs.join(totals, "job", "left").select(
        "job",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("hubs_considered", "hubs_failed")],
        (F.coalesce(F.col("hubs_considered"), F.lit(0)) - F.coalesce(F.col("hubs_failed"), F.lit(0)))
        .cast("bigint")
        .alias("hubs_succeeded"),
        F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"),
    )


STEPS = {
    national.JOB: national.sync_national_step,
    responses.JOB: responses.sync_responses_step,
    attendance.JOB: attendance.sync_attendance_step,
}


# Jobs that only append to the rosters: their new rows are written, the others stay where they are.
APPENDING = {national.JOB}


def run_sync(
    spark: SparkSession,
    data_dir: str,
    job: str,
    roster_path: str | None = None,
    state_dir: str | None = None,
    as_of: dt.datetime = config.AS_OF,
) -> DataFrame:
    """Run one sync job (``sync_national``, ``sync_responses`` or ``sync_attendance``).

    Reads the roster from ``roster_path`` (the input table by default), writes every hub's
    updated roster to a new folder below ``state_dir``, logs one error row per hub the job
    skipped, writes the unrestricted list for the response sync, and returns the new roster.
    Skipped hubs keep their rows unchanged.
    """
    state = state_dir or run_dir(spark, job)
    inputs = Inputs(spark, data_dir, as_of)
    roster = inputs.roster if roster_path is None else sinks.read_roster(spark, roster_path)
    step = STEPS[job](inputs, roster, as_of)
    sinks.write_roster(step.roster, f"{state}/roster")
    log_errors(step.failed, job, as_of, state)
    if job == responses.JOB:
        write_unrestricted(inputs, as_of, state)
    return sinks.read_roster(spark, f"{state}/roster")


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub after the attendance sync: roster rows, rows with a sign-up, rows that
    attended, and active members; shows where each chapter loses people."""
    synced = attendance.sync_attendance(spark, data_dir)
    return synced.groupBy("hub").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_signups") > 0).alias("signed_up"),
        F.count_if(F.col("total_attendances") > 0).alias("attended"),
        F.count_if(F.col("status") == config.STATUS_ACTIVE).alias("active"),
    )


def _done(spark: SparkSession, folder: str) -> bool:
    return sinks.path_exists(spark, f"{folder}/_DONE")


def _mark_done(spark: SparkSession, folder: str) -> None:
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{folder}/_DONE")


def log_errors(failed: DataFrame, job: str, as_of: dt.datetime, state_dir: str) -> None:
    """Append an error row for each ``failed`` hub; a job repeated on one day replaces its own rows."""
    sinks.write_run(quality.run_errors(failed, job, as_of), f"{state_dir}/errors", f"{as_of:%Y-%m-%d}-{job}")


def write_unrestricted(inputs: Inputs, as_of: dt.datetime, state_dir: str) -> DataFrame:
    """Replace the list of every form and data-entry person, and return it."""
    people = response_ops.unrestricted_rows(inputs.respondents, as_of)
    return sinks.replace_table(people.sortWithinPartitions("hub", "email"), f"{state_dir}/unrestricted")


def replace_snapshot(members: DataFrame, state_dir: str, spread: bool = True) -> DataFrame:
    """Replace the warehouse snapshot and the report of its over-long phones; return the snapshot."""
    written = sinks.snapshot_overwrite(members, f"{state_dir}/snapshot", spread)
    sinks.replace_table(snapshot.long_phones(written), f"{state_dir}/long_phones")
    return written


def read_errors(spark: SparkSession, state_dir: str) -> DataFrame:
    """The error log of all jobs run on ``state_dir``."""
    return sinks.read_log(spark, f"{state_dir}/errors", quality.ERROR_SCHEMA)


def read_day(spark: SparkSession, state_dir: str, day: dt.datetime) -> DataFrame:
    """Every hub's roster as the daily cycle of ``day`` left it."""
    return sinks.read_roster(spark, f"{state_dir}/day={day:%Y-%m-%d}/roster_after_{attendance.JOB}")


def daily_cycle_run(
    spark: SparkSession,
    data_dir: str,
    roster: DataFrame,
    state_dir: str,
    as_of: dt.datetime,
    send: crm.Sender | None = None,
    inputs: Inputs | None = None,
    min_interval: float = config.CRM_MIN_INTERVAL_SECONDS,
) -> DataFrame:
    """One daily cycle at ``as_of`` over the typed ``roster``; returns the final roster of
    every hub (hubs no step processed keep their rows).  ``inputs`` may carry tables built
    for an earlier day (``Inputs.at``).

    Steps: national sync, response sync, attendance sync (each reading the roster the
    previous one left, skipped hubs keeping theirs), then the CRM export against the
    checkpoint log in ``state_dir`` and the snapshot.  The day's rosters are below
    ``state_dir/day=<date>``; the logs (errors, checkpoints, dead letters) and the tables that each day
    replaces (snapshot, long phones, unrestricted list) are directly below ``state_dir``.
    """
    inputs = inputs.at(as_of) if inputs is not None else Inputs(spark, data_dir, as_of)
    return _run_day(spark, inputs, roster.select(*ROSTER_COLUMNS), None, state_dir, send, min_interval).roster.select(*ROSTER_COLUMNS)


def _run_day(spark: SparkSession, inputs: Inputs, roster: DataFrame, known: KnownRosters | None, state_dir: str,
             send: crm.Sender | None, min_interval: float) -> KnownRosters:
    """One daily cycle over ``known``, the rosters of the day before, or else over the typed ``roster``.

    A step that leaves all existing rows as they are writes only the rows it appends.
    """
    as_of, first = inputs.as_of, known is None
    day = f"{state_dir}/day={as_of.strftime('%Y-%m-%d')}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        sinks.write_roster(rows, f"{day}/{name}")
        return sinks.read_table(spark, f"{day}/{name}", rows.schema)

    if not first:
        known = next_day(known)
    last = stored(outline(roster)) if first else known.outline
    step = national.sync_national_step(inputs, roster if first else known.roster, as_of, outline=last)
    added = written(step.added, f"rows_of_{national.JOB}")
    log_errors(step.failed, national.JOB, as_of, state_dir)
    if first:
        known = look_up(inputs, roster.unionByName(added), with_added(last, added))

    # Rows of the day before took their answers then: only new ones may still need them.
    changed = first or answers_change(inputs, new_rows(known, added), as_of)
    if not first and not added.isEmpty():
        known = add_rows(known, added)
    synced, added = sync_responses(inputs, known, as_of)
    if changed:
        current = written(synced.roster.unionByName(added), f"roster_after_{responses.JOB}")
    else:
        added = written(added, f"rows_of_{responses.JOB}")
        current = known.roster.unionByName(added)
    write_unrestricted(inputs, as_of, state_dir)
    log_errors(inputs.cfg.limit(0).select("hub", F.lit("").alias("reason")), responses.JOB, as_of, state_dir)

    synced, failed = sync_attendance(inputs, KnownRosters(current, synced.waiting, with_added(synced.outline, added)), as_of)
    # Laid out by email once: the next days' rosters and every snapshot leave the rows where they lie.
    rows = synced.roster.repartitionByRange("email", "hub", "row_seq") if first else synced.roster
    current = written(rows, f"roster_after_{attendance.JOB}")
    log_errors(failed, attendance.JOB, as_of, state_dir)

    scheduled = inputs.scheduled.select("hub")
    crm_plan.export_run(spark, current, scheduled, state_dir, as_of, send, min_interval)
    replace_snapshot(snapshot.snapshot_members(current.join(scheduled, "hub", "left_semi")), state_dir, spread=False)
    _mark_done(spark, day)
    # Many rows are new on the first day: their outline is then taken from the written roster.
    return KnownRosters(current, synced.waiting, None if first else synced.outline)


def daily_cycle(spark: SparkSession, data_dir: str, send: crm.Sender | None = None,
                state_dir: str | None = None, as_of: dt.datetime = config.AS_OF,
                min_interval: float = config.CRM_MIN_INTERVAL_SECONDS) -> DataFrame:
    """Full daily cycle over all hubs at ``as_of``; returns the final scheduled rosters."""
    state = state_dir or run_dir(spark, "daily_cycle")
    inputs = Inputs(spark, data_dir, as_of)
    final = daily_cycle_run(spark, data_dir, inputs.roster, state, as_of, send, min_interval=min_interval)
    return final.join(inputs.scheduled.select("hub"), "hub", "left_semi")


def backfill_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    send: crm.Sender | None = None,
    state_dir: str | None = None,
    start: dt.datetime = BACKFILL_START,
    end: dt.datetime = BACKFILL_END,
    min_interval: float = config.CRM_MIN_INTERVAL_SECONDS,
) -> DataFrame:
    """The daily cycle for each day from ``start`` to ``end``, each reading the day before.

    Days already finished in ``state_dir`` are not run again: the next day starts from the
    last finished day's roster, so a stopped backfill resumes where it stopped.
    """
    state = state_dir or run_dir(spark, "backfill_daily_cycle")
    shared = Inputs(spark, data_dir, start)
    roster, known = shared.roster, None
    day = start
    while day <= end:
        folder = f"{state}/day={day.strftime('%Y-%m-%d')}"
        if _done(spark, folder):
            roster, known = read_day(spark, state, day), None
        else:
            if "persons" not in shared.__dict__:
                shared.share()
            known = _run_day(spark, shared.at(day), roster, known, state, send, min_interval)
            roster = known.roster.select(*ROSTER_COLUMNS)
        day += dt.timedelta(days=1)
    return roster.join(Inputs(spark, data_dir, end).scheduled.select("hub"), "hub", "left_semi")


# Reference SQL (DuckDB) over the input tables registered as views by name.
PROMOTE_HUBS_SQL = f"""
WITH cfg AS ({inputs_sql.HUB_CONFIG_SQL}),
built AS (
  SELECT hub FROM cfg
  WHERE stage = 'set up' AND zipcode IN (SELECT zip FROM zip_centroids) AND search_radius > 0
)
SELECT hub, CASE WHEN hub IN (SELECT hub FROM built) THEN 'scheduled' ELSE stage END AS stage,
  hub IN (SELECT hub FROM built) AS moved
FROM hubs
"""

BOOTSTRAP_ROSTER_SQL = f"""
WITH cfg AS ({inputs_sql.HUB_CONFIG_SQL}),
built AS (
  SELECT hub FROM cfg
  WHERE stage = 'set up' AND zipcode IN (SELECT zip FROM zip_centroids) AND search_radius > 0
),
ru AS (SELECT * FROM ({inputs_sql.ATTENDANCE_ROLLUP_SQL}) WHERE hub IN (SELECT hub FROM built)),
rows AS (
  SELECT n.hub, n.first_name, n.last_name, n.email, n.phone, n.date_joined,
    CAST(NULL AS BIGINT) AS total_signups, CAST(NULL AS BIGINT) AS total_attendances,
    CAST(NULL AS DATE) AS first_signup, CAST(NULL AS DATE) AS first_attendance,
    CAST(NULL AS INTEGER) AS days_since_last_signup, CAST(NULL AS INTEGER) AS days_since_last_attendance,
    n.birthyear, 'National Email List' AS source, 0 AS part
  FROM ({inputs_sql.NATIONAL_CONTACTS_SQL}) n
  WHERE n.hub IN (SELECT hub FROM built)
    AND NOT EXISTS (SELECT 1 FROM ru WHERE ru.hub = n.hub AND ru.email = n.email)
  UNION ALL
  SELECT hub, first_name, last_name, email, phone, date_joined, total_signups, total_attendances,
    first_signup, first_attendance, days_since_last_signup, days_since_last_attendance,
    CAST(NULL AS INTEGER), 'Mobilize', 1
  FROM ru
)
SELECT hub, row_number() OVER (PARTITION BY hub ORDER BY part, date_joined, email) AS row_seq,
  first_name, last_name, email, phone, CAST(NULL AS VARCHAR) AS status, date_joined, total_signups,
  total_attendances, first_signup, first_attendance, days_since_last_signup, days_since_last_attendance,
  CAST(NULL AS VARCHAR) AS interest_form_responses, CAST(NULL AS VARCHAR) AS data_entry_data,
  CAST(NULL AS VARCHAR) AS zipcode, birthyear, source, CAST(NULL AS TIMESTAMP) AS date_claimed,
  CAST(NULL AS STRUCT(header VARCHAR, value VARCHAR)[]) AS extra
FROM rows
"""

ENGAGEMENT_FUNNEL_SQL = f"""
SELECT hub, count(*) AS rows, count(*) FILTER (WHERE total_signups > 0) AS signed_up,
  count(*) FILTER (WHERE total_attendances > 0) AS attended,
  count(*) FILTER (WHERE status = 'Active Member') AS active
FROM ({SYNC_ATTENDANCE_SQL}) GROUP BY hub
"""

RUN_SUMMARY_SQL = f"""
WITH q AS ({HUB_QUARANTINE_SQL}),
counts AS (
  SELECT 'bootstrap_roster' AS job,
    (SELECT count(*) FROM hubs WHERE stage = 'set up') AS hubs_considered,
    (SELECT count(DISTINCT hub) FROM q WHERE stage = 'set up' AND reason IN ('unknown zip', 'bad radius'))
      AS hubs_failed,
    (SELECT count(*) FROM ({BOOTSTRAP_ROSTER_SQL})) AS rows_added
  UNION ALL
  SELECT 'sync_attendance',
    (SELECT count(*) FROM hubs WHERE stage = 'scheduled'),
    (SELECT count(DISTINCT hub) FROM q WHERE stage = 'scheduled'
       AND reason IN ('bad threshold', 'no host email', 'no sign-ups', 'bad date')),
    (SELECT count(*) FROM ({SYNC_ATTENDANCE_SQL}) s
       WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.hub = s.hub AND r.row_seq = s.row_seq))
  UNION ALL
  SELECT 'sync_national',
    (SELECT count(*) FROM hubs WHERE stage = 'scheduled'),
    (SELECT count(DISTINCT hub) FROM q WHERE stage = 'scheduled' AND reason IN ('unknown zip', 'bad radius')),
    (SELECT count(*) FROM ({SYNC_NATIONAL_SQL}))
  UNION ALL
  SELECT 'sync_responses',
    (SELECT count(*) FROM hubs WHERE stage = 'scheduled'),
    0,
    (SELECT count(*) FROM ({SYNC_RESPONSES_SQL}) s
       WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.hub = s.hub AND r.row_seq = s.row_seq))
)
SELECT job, hubs_considered, hubs_failed, hubs_considered - hubs_failed AS hubs_succeeded, rows_added FROM counts
"""
