"""Attendance jobs: sign-up attribution, roll-up, engagement classes and the daily sync.

Every public function taking ``(spark, data_dir)`` reads the input tables below
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.operators import members, quality
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.inputs import Inputs, StepResult
from rosterkit.sources.roster import ROSTER_COLUMNS

JOB = "sync_attendance"


def hub_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub registry with parsed radius and thresholds."""
    return Inputs(spark, data_dir).cfg


def roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed roster sheets of all hubs."""
    return Inputs(spark, data_dir).roster


def hub_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups attributed to the hub whose host email created the event."""
    return Inputs(spark, data_dir).signups


def latest_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each sign-up per hub."""
    return Inputs(spark, data_dir).latest


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub and email: sign-up and attendance history."""
    return Inputs(spark, data_dir).rollup


def status_config(inputs: Inputs) -> DataFrame:
    """Scheduled hubs whose two thresholds could be read."""
    return inputs.scheduled.where(
        F.col("event_threshold").isNotNull() & F.col("inactivity_threshold").isNotNull()
    )


def member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement class of every roster row of scheduled hubs with readable thresholds."""
    inputs = Inputs(spark, data_dir)
    return members.member_status(inputs.roster, inputs.rollup, status_config(inputs), inputs.as_of)


def new_event_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up people of scheduled hubs not yet on their hub's roster."""
    inputs = Inputs(spark, data_dir)
    rollup = inputs.rollup.join(inputs.scheduled.select("hub"), "hub", "left_semi")
    return members.new_feed_rows(rollup, inputs.roster)


def hub_attendance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event engagement totals per hub from the roll-up."""
    return (
        Inputs(spark, data_dir)
        .rollup.groupBy("hub")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.sum("total_signups").alias("signups"),
            F.sum("total_attendances").alias("attendances"),
            F.count_if(F.col("total_attendances") > 0).alias("attendees"),
            F.count_if(F.col("days_since_last_signup") < 0).alias("upcoming"),
        )
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose creator matches no hub email, with their sign-up counts.

    Only sign-ups of these events are read on, and they are reduced to per-event counts before
    the join (map-side partial aggregation), so the hot event never crowds one task.
    """
    inputs = Inputs(spark, data_dir)
    hosts = inputs.hubs.where(F.col("hub_email").isNotNull()).select(
        F.lower("hub_email").alias("_host")
    ).distinct()
    orphans = inputs.host_events.withColumn("_host", F.lower("creator__email_address")).join(
        hosts, "_host", "left_anti"
    )
    people = F.when(F.col("user__email_address") != "", F.col("user__email_address"))
    signups = inputs.participations.join(orphans.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    counts = signups.groupBy(F.col("event_id").alias("id")).agg(
        F.count(F.lit(1)).alias("signups"), F.count_distinct(people).alias("distinct_people")
    )
    return orphans.join(counts, "id", "left").select(
        "id",
        "creator__email_address",
        F.coalesce("signups", F.lit(0)).alias("signups"),
        F.coalesce("distinct_people", F.lit(0)).alias("distinct_people"),
    )


def sync_attendance_step(inputs: Inputs, roster: DataFrame, as_of: dt.datetime) -> StepResult:
    """Attendance sync of every scheduled hub passing its checks, against ``roster``."""
    checks = inputs.attendance_checks(roster)
    cfg = quality.passing_hubs(inputs.cfg, checks, config.ATTENDANCE_CHECKS, config.STAGE_SCHEDULED)
    failed = quality.failed_hubs(inputs.cfg, checks, config.ATTENDANCE_CHECKS, config.STAGE_SCHEDULED)
    rollup = inputs.rollup if as_of == inputs.as_of else inputs.at(as_of).rollup
    updated, added = members.merge_attendance(roster, rollup, cfg, as_of)
    processed = cfg.select("hub")
    new_rows = updated.unionByName(added)
    return StepResult(members.replace_hubs(roster, processed, new_rows), processed, added, failed, updated)


def sync_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated rosters of the hubs the attendance sync processes, appended rows included."""
    inputs = Inputs(spark, data_dir)
    step = sync_attendance_step(inputs, inputs.roster, inputs.as_of)
    return step.updated.unionByName(step.added).select(*ROSTER_COLUMNS)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hub and (old status, new status) moved by the attendance sync."""
    inputs = Inputs(spark, data_dir)
    step = sync_attendance_step(inputs, inputs.roster, inputs.as_of)
    old = inputs.roster.select("hub", "row_seq", F.col("status").alias("old_status"))
    new = step.updated.select("hub", "row_seq", F.col("status").alias("new_status"))
    return (
        old.join(new, ["hub", "row_seq"])
        .groupBy("hub", "old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per hub and status after the attendance sync."""
    return sync_attendance(spark, data_dir).groupBy("hub", "status").agg(F.count(F.lit(1)).alias("members"))


def hub_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed hub check: geography for all hubs, attendance checks for scheduled hubs."""
    return Inputs(spark, data_dir).checks()


# Reference SQL (DuckDB) over the input tables registered as views by name.
HUB_CONFIG_SQL = inputs_sql.HUB_CONFIG_SQL
ROSTER_SCAN_SQL = inputs_sql.ROSTER_SCAN_SQL
HUB_SIGNUPS_SQL = inputs_sql.HUB_SIGNUPS_SQL
LATEST_PARTICIPATION_SQL = inputs_sql.LATEST_PARTICIPATION_SQL
ATTENDANCE_ROLLUP_SQL = inputs_sql.ATTENDANCE_ROLLUP_SQL

MEMBER_STATUS_SQL = f"""
WITH cfg AS ({HUB_CONFIG_SQL}),
r AS (
  SELECT r.*, c.event_threshold AS et, c.inactivity_threshold AS it
  FROM ({ROSTER_SCAN_SQL}) r JOIN cfg c ON c.hub = r.hub
  WHERE c.stage = 'scheduled' AND c.event_threshold IS NOT NULL AND c.inactivity_threshold IS NOT NULL
),
firsts AS (SELECT hub, email, min(row_seq) AS row_seq FROM r WHERE email IS NOT NULL GROUP BY hub, email),
ru AS ({ATTENDANCE_ROLLUP_SQL}),
m AS (
  SELECT r.*, ru.email IS NOT NULL AS matched,
    CASE WHEN ru.email IS NOT NULL THEN ru.total_signups ELSE 0 END AS s,
    ru.days_since_last_signup AS rr
  FROM r LEFT JOIN firsts f ON f.hub = r.hub AND f.row_seq = r.row_seq
  LEFT JOIN ru ON ru.hub = f.hub AND ru.email = f.email
)
SELECT hub, row_seq, email, matched,
  CASE WHEN date_joined IS NULL THEN 'error'
       WHEN date_joined >= TIMESTAMP '2021-07-01 00:00:00' - INTERVAL 7 DAY THEN 'HOT LEAD'
       WHEN date_joined >= TIMESTAMP '2021-07-01 00:00:00' - INTERVAL 60 DAY THEN 'Prospective/New Member'
       WHEN s > et AND rr < it THEN 'Active Member'
       WHEN s > et AND rr >= it THEN 'Inactive Member'
       WHEN s <= et THEN 'Never got involved'
       ELSE 'error' END AS status
FROM m
"""

NEW_EVENT_CONTACTS_SQL = f"""
SELECT ru.* FROM ({ATTENDANCE_ROLLUP_SQL}) ru
WHERE ru.hub IN (SELECT hub FROM hubs WHERE stage = 'scheduled')
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.hub = ru.hub AND r.email = ru.email)
"""

HUB_ATTENDANCE_TOTALS_SQL = f"""
SELECT hub, count(*) AS people, sum(total_signups) AS signups, sum(total_attendances) AS attendances,
  count(*) FILTER (WHERE total_attendances > 0) AS attendees,
  count(*) FILTER (WHERE days_since_last_signup < 0) AS upcoming
FROM ({ATTENDANCE_ROLLUP_SQL}) GROUP BY hub
"""

ORPHAN_EVENTS_SQL = """
SELECT e.id, e.creator__email_address,
  (SELECT count(*) FROM participations p WHERE p.event_id = e.id) AS signups,
  (SELECT count(DISTINCT NULLIF(p.user__email_address, '')) FROM participations p WHERE p.event_id = e.id)
    AS distinct_people
FROM host_events e
WHERE e.creator__email_address IS NULL
   OR lower(e.creator__email_address) NOT IN (SELECT lower(hub_email) FROM hubs WHERE hub_email IS NOT NULL)
"""

HUB_QUARANTINE_SQL = f"""
WITH cfg AS ({HUB_CONFIG_SQL})
SELECT hub, stage, 'unknown zip' AS reason FROM cfg
  WHERE zipcode IS NULL OR zipcode NOT IN (SELECT zip FROM zip_centroids)
UNION ALL SELECT hub, stage, 'bad radius' FROM cfg WHERE search_radius IS NULL OR search_radius <= 0
UNION ALL SELECT hub, stage, 'bad threshold' FROM cfg
  WHERE stage = 'scheduled' AND (inactivity_threshold IS NULL OR event_threshold IS NULL)
UNION ALL SELECT hub, stage, 'no host email' FROM cfg
  WHERE stage = 'scheduled' AND (hub_email IS NULL OR hub_email = '')
UNION ALL SELECT hub, stage, 'no sign-ups' FROM cfg
  WHERE stage = 'scheduled' AND hub NOT IN (SELECT hub FROM ({HUB_SIGNUPS_SQL}))
UNION ALL SELECT hub, stage, 'bad date' FROM cfg
  WHERE stage = 'scheduled' AND hub IN (SELECT hub FROM ({ROSTER_SCAN_SQL}) WHERE date_joined IS NULL)
"""

SYNC_ATTENDANCE_SQL = f"""
WITH cfg AS ({HUB_CONFIG_SQL}),
rs AS ({ROSTER_SCAN_SQL}),
bad AS (
  SELECT hub FROM ({HUB_QUARANTINE_SQL})
  WHERE reason IN ('bad threshold', 'no host email', 'no sign-ups', 'bad date')
),
ok AS (
  SELECT hub, event_threshold AS et, inactivity_threshold AS it FROM cfg
  WHERE stage = 'scheduled' AND hub NOT IN (SELECT hub FROM bad)
),
r AS (SELECT rs.*, ok.et, ok.it FROM rs JOIN ok USING (hub)),
ru AS (SELECT * FROM ({ATTENDANCE_ROLLUP_SQL}) WHERE hub IN (SELECT hub FROM ok)),
firsts AS (SELECT hub, email, min(row_seq) AS row_seq FROM r WHERE email IS NOT NULL GROUP BY hub, email),
m AS (
  SELECT r.*, ru.email IS NOT NULL AS matched,
    ru.total_signups AS n_total_signups, ru.total_attendances AS n_total_attendances,
    ru.first_signup AS n_first_signup, ru.first_attendance AS n_first_attendance,
    ru.days_since_last_signup AS n_days_since_last_signup,
    ru.days_since_last_attendance AS n_days_since_last_attendance
  FROM r LEFT JOIN firsts f ON f.hub = r.hub AND f.row_seq = r.row_seq
  LEFT JOIN ru ON ru.hub = f.hub AND ru.email = f.email
),
upd AS (
  SELECT hub, row_seq, first_name, last_name, email, phone,
    CASE WHEN date_joined IS NULL THEN 'error'
         WHEN date_joined >= TIMESTAMP '2021-07-01 00:00:00' - INTERVAL 7 DAY THEN 'HOT LEAD'
         WHEN date_joined >= TIMESTAMP '2021-07-01 00:00:00' - INTERVAL 60 DAY THEN 'Prospective/New Member'
         WHEN (CASE WHEN matched THEN n_total_signups ELSE 0 END) > et
              AND (CASE WHEN matched THEN n_days_since_last_signup END) < it THEN 'Active Member'
         WHEN (CASE WHEN matched THEN n_total_signups ELSE 0 END) > et
              AND (CASE WHEN matched THEN n_days_since_last_signup END) >= it THEN 'Inactive Member'
         WHEN (CASE WHEN matched THEN n_total_signups ELSE 0 END) <= et THEN 'Never got involved'
         ELSE 'error' END AS status,
    date_joined,
    CASE WHEN matched THEN n_total_signups ELSE total_signups END AS total_signups,
    CASE WHEN matched THEN n_total_attendances ELSE total_attendances END AS total_attendances,
    CASE WHEN matched THEN n_first_signup ELSE first_signup END AS first_signup,
    CASE WHEN matched THEN n_first_attendance ELSE first_attendance END AS first_attendance,
    CASE WHEN matched THEN n_days_since_last_signup ELSE days_since_last_signup END AS days_since_last_signup,
    CASE WHEN matched THEN n_days_since_last_attendance ELSE days_since_last_attendance END
      AS days_since_last_attendance,
    interest_form_responses, data_entry_data, zipcode, birthyear, source,
    CASE WHEN matched AND source = 'National Email List' AND date_claimed IS NULL
         THEN TIMESTAMP '2021-07-01 00:00:00' ELSE date_claimed END AS date_claimed,
    extra
  FROM m
),
base AS (SELECT hub, max(row_seq) AS top FROM rs GROUP BY hub),
fresh AS (SELECT * FROM ru WHERE NOT EXISTS (SELECT 1 FROM rs WHERE rs.hub = ru.hub AND rs.email = ru.email)),
app AS (
  SELECT f.hub, coalesce(b.top, 0) + row_number() OVER (PARTITION BY f.hub ORDER BY f.date_joined, f.email) AS row_seq,
    f.first_name, f.last_name, f.email, f.phone, 'HOT LEAD' AS status, f.date_joined, f.total_signups,
    f.total_attendances, f.first_signup, f.first_attendance, f.days_since_last_signup, f.days_since_last_attendance,
    CAST(NULL AS VARCHAR) AS interest_form_responses, CAST(NULL AS VARCHAR) AS data_entry_data,
    CAST(NULL AS VARCHAR) AS zipcode, CAST(NULL AS INTEGER) AS birthyear, 'Mobilize' AS source,
    CAST(NULL AS TIMESTAMP) AS date_claimed, CAST(NULL AS STRUCT(header VARCHAR, value VARCHAR)[]) AS extra
  FROM fresh f LEFT JOIN base b ON b.hub = f.hub
)
SELECT * FROM upd UNION ALL SELECT * FROM app
"""

STATUS_COUNTS_SQL = f"""
SELECT hub, status, count(*) AS members FROM ({SYNC_ATTENDANCE_SQL}) GROUP BY hub, status
"""

STATUS_TRANSITIONS_SQL = f"""
WITH new AS ({SYNC_ATTENDANCE_SQL})
SELECT o.hub, o.status AS old_status, n.status AS new_status, count(*) AS rows
FROM ({ROSTER_SCAN_SQL}) o JOIN new n ON n.hub = o.hub AND n.row_seq = o.row_seq
GROUP BY o.hub, o.status, n.status
"""
