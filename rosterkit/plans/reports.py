"""Roster reports and the typed warehouse snapshot.

Every public function taking ``(spark, data_dir)`` reads the input tables below
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators import snapshot
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.inputs import Inputs


def roster_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per scheduled hub, month joined and source."""
    return snapshot.roster_growth(Inputs(spark, data_dir).scheduled_roster)


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster composition per scheduled hub and source."""
    return snapshot.roster_summary(Inputs(spark, data_dir).scheduled_roster)


def multi_hub_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails on the rosters of more than one scheduled hub."""
    return snapshot.multi_hub_people(Inputs(spark, data_dir).scheduled_roster)


def duplicate_roster_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails listed more than once on one scheduled hub's roster."""
    return snapshot.duplicate_roster_emails(Inputs(spark, data_dir).scheduled_roster)


def email_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster emails of one hub differing only by case or surrounding spaces."""
    return snapshot.email_case_conflicts(Inputs(spark, data_dir).scheduled_roster)


def normalized_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row's phone and zip as the CRM export sends them."""
    return snapshot.normalized_contacts(Inputs(spark, data_dir).roster)


def snapshot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot rows of every scheduled hub's roster."""
    return snapshot.snapshot_members(Inputs(spark, data_dir).scheduled_roster)


def long_phone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose phone is longer than the warehouse column."""
    return snapshot.long_phones(snapshot_members(spark, data_dir))


# Reference SQL (DuckDB) over the input tables registered as views by name.
ROSTER_GROWTH_SQL = f"""
SELECT hub, CAST(date_trunc('month', date_joined) AS DATE) AS month, source, count(*) AS rows
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) GROUP BY ALL
"""

ROSTER_SUMMARY_SQL = f"""
SELECT hub, source, count(*) AS rows, count(DISTINCT email) AS distinct_emails, count(date_claimed) AS claimed
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) GROUP BY ALL
"""

MULTI_HUB_PEOPLE_SQL = f"""
SELECT email, count(DISTINCT hub) AS hubs, list(DISTINCT hub ORDER BY hub) AS hub_list
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) WHERE email IS NOT NULL
GROUP BY email HAVING count(DISTINCT hub) >= 2
"""

DUPLICATE_ROSTER_EMAILS_SQL = f"""
SELECT hub, email, count(*) AS rows, min(row_seq) AS first_row_seq, list(row_seq ORDER BY row_seq) AS row_seqs
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) WHERE email IS NOT NULL
GROUP BY hub, email HAVING count(*) >= 2
"""

EMAIL_CASE_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT hub, email,
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) WHERE email IS NOT NULL
)
SELECT hub, norm, list(DISTINCT email ORDER BY email) AS variants, count(*) AS rows
FROM r GROUP BY hub, norm HAVING count(DISTINCT email) >= 2
"""

NORMALIZED_CONTACTS_SQL = """
SELECT hub, row_seq,
  coalesce(right(regexp_replace(NULLIF(phone, ''), '[^0-9]', '', 'g'), 10), '') AS phone_digits,
  coalesce(left(regexp_replace(NULLIF(zipcode, ''), '[^0-9]', '', 'g'), 5), '') AS zip5
FROM roster
"""

SNAPSHOT_MEMBERS_SQL = f"""
SELECT hub, first_name, last_name, email, phone, date_joined,
  TRY_CAST(total_signups AS SMALLINT) AS total_signups, TRY_CAST(total_attendances AS SMALLINT) AS total_attendances,
  first_signup, first_attendance, days_since_last_signup, days_since_last_attendance, zipcode, birthyear, source
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL})
"""

LONG_PHONE_REPORT_SQL = f"""
SELECT hub, email, phone, CAST(length(phone) AS INTEGER) AS length FROM ({SNAPSHOT_MEMBERS_SQL})
WHERE length(phone) > 12
"""
