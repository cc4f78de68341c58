"""How members' engagement changed over time, though rosters keep only the latest status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators import history
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.attendance import status_config
from rosterkit.plans.inputs import Inputs

HISTORY_START = dt.date(2021, 1, 1)
HISTORY_END = dt.date(2021, 7, 1)


def status_history(spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START,
                   end: dt.date = HISTORY_END) -> DataFrame:
    """Runs of days with one status for every roster row, from ``start`` to ``end``."""
    inputs = Inputs(spark, data_dir)
    return history.status_history(inputs.roster, inputs.signups, status_config(inputs), start, end)


# Reference SQL (DuckDB) over the input tables registered as views by name: the status of each single day.
STATUS_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2021-07-02', INTERVAL 1 DAY) t(d)),
r AS (
  SELECT r.hub, r.row_seq, r.email, r.date_joined, c.event_threshold AS et, c.inactivity_threshold AS it,
    row_number() OVER (PARTITION BY r.hub, r.email ORDER BY r.row_seq) = 1 AND r.email IS NOT NULL AS is_first
  FROM ({inputs_sql.ROSTER_SCAN_SQL}) r JOIN ({inputs_sql.HUB_CONFIG_SQL}) c ON c.hub = r.hub
  WHERE c.stage = 'scheduled' AND c.event_threshold IS NOT NULL AND c.inactivity_threshold IS NOT NULL
),
seen AS (
  SELECT day, p.* FROM days JOIN ({inputs_sql.HUB_SIGNUPS_SQL}) p ON p.created_date < day
  QUALIFY row_number() OVER (PARTITION BY day, hub, id ORDER BY created_date DESC, user_id DESC NULLS LAST,
    event_id DESC NULLS LAST, timeslot_id DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST) = 1
),
record AS (
  SELECT day, hub, user__email_address AS email, count(*) AS s, date_diff('day', CAST(max(start_date) AS DATE), day) AS rr
  FROM seen WHERE user__email_address <> '' GROUP BY day, hub, user__email_address
),
daily AS (
  SELECT r.hub, r.row_seq, r.email, d.day,
    CASE WHEN date_joined >= d.day - INTERVAL 7 DAY THEN 'HOT LEAD'
      WHEN date_joined >= d.day - INTERVAL 60 DAY THEN 'Prospective/New Member'
      WHEN coalesce(s, 0) > et AND rr < it THEN 'Active Member'
      WHEN coalesce(s, 0) > et AND rr >= it THEN 'Inactive Member'
      WHEN coalesce(s, 0) <= et THEN 'Never got involved' ELSE 'error' END AS status
  FROM r JOIN days d ON r.date_joined <= d.day
  LEFT JOIN record a ON is_first AND a.hub = r.hub AND a.email = r.email AND a.day = d.day
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY hub, row_seq, status ORDER BY day) AS INTEGER) AS run FROM daily
)
SELECT hub, row_seq, email, status, min(day) AS from_day, max(day) AS to_day
FROM runs GROUP BY hub, row_seq, email, status, run
"""
