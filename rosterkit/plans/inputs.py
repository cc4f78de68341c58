"""Inputs of one run: the scans of a data folder and the derived tables several jobs share.

Most of these are lazy DataFrames that Spark plans as part of each job's query.  Those marked
as saved run a Spark job when first used and are read back afterwards.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.operators import attendance, geo, national, quality, responses
from rosterkit.session import prepare, stored
from rosterkit.sources.roster import hub_config, roster_scan
from rosterkit.sources.tables import Tables


class Inputs:
    """Input tables of ``data_dir`` and shared derivations at run time ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.datetime = config.AS_OF):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.as_of = as_of
        self.tables = Tables(spark, data_dir)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.tables, name)

    # Derived tables that do not depend on the run time.
    RUN_TIME_FREE = (
        "cfg", "scheduled", "setup", "geo_checks", "geo_cfg", "zip_radius", "territory",
        "current_addresses", "persons", "responses", "collapsed", "digests", "signups", "latest",
        "rollup_core", "respondents", "hubs_with_signups",
    )

    def at(self, as_of: dt.datetime) -> "Inputs":
        """The same inputs at another run time, reusing every derived table already built
        that does not depend on it (for consecutive days of a backfill)."""
        other = Inputs(self.spark, self.data_dir, as_of)
        other.tables = self.tables
        for name in self.RUN_TIME_FREE:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def share(self) -> "Inputs":
        """Save the run-time-free tables several runs will read, and return self."""
        self.share_persons()
        self.__dict__["territory"] = stored(self.territory)
        for name in ("respondents", "geo_checks", "zip_radius", "rollup_core"):
            getattr(self, name)
        self.__dict__["hubs_with_signups"] = stored(self.hubs_with_signups)
        return self

    def share_digests(self) -> None:
        """Save the collapsed responses and their digests for several uses."""
        self.__dict__["collapsed"] = stored(self.collapsed)
        self.__dict__["digests"] = stored(self.digests)

    def share_persons(self) -> None:
        """Save the consenting national contacts for several uses."""
        self.__dict__["persons"] = stored(self.persons)

    @cached_property
    def cfg(self) -> DataFrame:
        """Hub registry with parsed settings."""
        return hub_config(self.tables.hubs)

    @cached_property
    def scheduled(self) -> DataFrame:
        return self.cfg.where(F.col("stage") == config.STAGE_SCHEDULED)

    @cached_property
    def setup(self) -> DataFrame:
        return self.cfg.where(F.col("stage") == config.STAGE_SETUP)

    @cached_property
    def roster(self) -> DataFrame:
        """Typed roster sheets of all hubs."""
        return roster_scan(self.tables.roster)

    @cached_property
    def respondents(self) -> DataFrame:
        """One record per hub and email of both response channels, saved; unknown join times stay null."""
        records = responses.response_digest(self.collapsed, keep=("row_seq", *responses.FIXED_FIELDS))
        return stored(responses.respondents(responses.respondent_fields(records, None, keep=("digest",))))

    @cached_property
    def signups(self) -> DataFrame:
        return attendance.hub_signups(self.tables.participations, self.tables.host_events, self.tables.hubs)

    @cached_property
    def latest(self) -> DataFrame:
        return attendance.latest_participation(self.signups)

    @cached_property
    def rollup_core(self) -> DataFrame:
        """Run-time-independent roll-up, with one null-email row per hub for sign-ups without
        an email; saved once, as most jobs use it twice or more."""
        if "latest" not in self.__dict__:
            # Saved, the hubs' events are known to be few, so the sign-ups need not be shuffled to meet them.
            events = stored(attendance.hub_events(self.tables.host_events, self.tables.hubs))
            self.__dict__["latest"] = attendance.latest_participation(attendance.attribute(self.tables.participations, events))
        return stored(attendance.rollup_core(self.latest, keep_blank=True))

    @cached_property
    def rollup_with_blank(self) -> DataFrame:
        """Attendance roll-up at ``as_of`` including the null-email rows."""
        return attendance.with_days_since(self.rollup_core, self.as_of)

    @cached_property
    def rollup(self) -> DataFrame:
        """Attendance roll-up at ``as_of``: one row per hub and stored email."""
        return self.rollup_with_blank.where(F.col("email").isNotNull())

    @cached_property
    def hubs_with_signups(self) -> DataFrame:
        """(hub) of hubs with at least one attributed sign-up, from the saved roll-up."""
        return self.rollup_with_blank.select("hub").distinct()

    @cached_property
    def geo_checks(self) -> DataFrame:
        """Zip and radius check failures (a few rows per hub at most), saved once."""
        return stored(quality.geo_checks(self.cfg, self.tables.zip_centroids))

    @cached_property
    def geo_cfg(self) -> DataFrame:
        """Hubs of either stage passing the zip and radius checks."""
        return quality.passing_hubs(self.cfg, self.geo_checks, config.GEO_CHECKS, None)

    @cached_property
    def scheduled_roster(self) -> DataFrame:
        """Typed roster rows of scheduled hubs."""
        return self.roster.join(self.scheduled.select("hub"), "hub", "left_semi")

    @cached_property
    def zip_radius(self) -> DataFrame:
        """Territory zips of every hub, derived from the two reference tables only; saved."""
        return stored(geo.zip_radius(self.geo_cfg, self.tables.zip_centroids))

    @cached_property
    def territory(self) -> DataFrame:
        """Territory address rows of every hub passing the zip and radius checks."""
        return geo.territory_addresses(self.tables.addresses, self.zip_radius)

    @cached_property
    def current_addresses(self) -> DataFrame:
        """Latest in-territory address per hub and person, retired ids removed."""
        return national.exclude_merged(national.latest_address(self.territory), self.tables.merged_contacts)

    @cached_property
    def persons(self) -> DataFrame:
        """Consenting national contacts with identity, computed once for all hubs."""
        return national.people(self.tables.contacts, self.tables.emails, self.tables.phones, self.tables.optins)

    @cached_property
    def national(self) -> DataFrame:
        """Eligible national contacts of every hub passing the zip and radius checks."""
        return national.national_contacts(self.territory, self.tables.merged_contacts, self.persons, self.as_of)

    @cached_property
    def responses(self) -> DataFrame:
        """Response rows of scheduled hubs."""
        return self.tables.responses.join(self.scheduled.select("hub"), "hub", "left_semi")

    @cached_property
    def collapsed(self) -> DataFrame:
        return responses.collapse_responses(self.responses)

    @cached_property
    def digests(self) -> DataFrame:
        return responses.response_digest(self.collapsed)

    def attendance_checks(self, roster: DataFrame | None = None) -> DataFrame:
        """Attendance check failures against ``roster`` (the input roster by default), saved."""
        return stored(
            quality.attendance_checks(self.cfg, self.hubs_with_signups, self.roster if roster is None else roster)
        )

    def checks(self, roster: DataFrame | None = None) -> DataFrame:
        """Every failed check of every hub."""
        return self.geo_checks.unionByName(self.attendance_checks(roster))


@dataclass
class StepResult:
    """Outcome of one sync step over all hubs."""

    roster: DataFrame  # every hub's roster after the step (skipped hubs unchanged)
    processed: DataFrame  # (hub) the step updated
    added: DataFrame  # roster rows the step appended
    failed: DataFrame  # (hub, stage, reason) the step skipped
    updated: DataFrame | None = None  # existing rows of processed hubs after the step


# Reference SQL (DuckDB) for the shared derivations, over the input tables registered as
# views by name.  The query modules build their own reference SQL from these.
SHEET_TIME_SQL = (
    "CASE WHEN regexp_full_match(left({c}, 19), "
    "'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(left({c}, 19), '%m/%d/%Y %H:%M:%S') END"
)
STRIP_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
WHOLE_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(" + STRIP_SQL + ", '[+-]?[0-9]+') THEN TRY_CAST(" + STRIP_SQL + " AS {t}) END"
)

HUB_CONFIG_SQL = f"""
SELECT hub, hub_email, zipcode,
  CASE WHEN regexp_full_match({STRIP_SQL.format(c="search_radius")},
                              '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST({STRIP_SQL.format(c="search_radius")} AS DOUBLE) END AS search_radius,
  {WHOLE_NUMBER_SQL.format(c="inactivity_threshold", t="INTEGER")} AS inactivity_threshold,
  {WHOLE_NUMBER_SQL.format(c="event_threshold", t="INTEGER")} AS event_threshold,
  stage
FROM hubs
"""

ROSTER_SCAN_SQL = f"""
SELECT hub, row_seq,
  NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
  NULLIF(email, '') AS email, NULLIF(phone, '') AS phone, NULLIF(status, '') AS status,
  {SHEET_TIME_SQL.format(c="date_joined")} AS date_joined,
  {WHOLE_NUMBER_SQL.format(c="total_signups", t="BIGINT")} AS total_signups,
  {WHOLE_NUMBER_SQL.format(c="total_attendances", t="BIGINT")} AS total_attendances,
  CASE WHEN regexp_full_match(first_signup, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(first_signup AS DATE) END
    AS first_signup,
  CASE WHEN regexp_full_match(first_attendance, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(first_attendance AS DATE) END
    AS first_attendance,
  {WHOLE_NUMBER_SQL.format(c="days_since_last_signup", t="INTEGER")} AS days_since_last_signup,
  {WHOLE_NUMBER_SQL.format(c="days_since_last_attendance", t="INTEGER")} AS days_since_last_attendance,
  NULLIF(interest_form_responses, '') AS interest_form_responses, NULLIF(data_entry_data, '') AS data_entry_data,
  NULLIF(zipcode, '') AS zipcode,
  {WHOLE_NUMBER_SQL.format(c="birthyear", t="INTEGER")} AS birthyear,
  NULLIF(source, '') AS source,
  {SHEET_TIME_SQL.format(c="date_claimed")} AS date_claimed,
  extra
FROM roster
"""

HUB_SIGNUPS_SQL = """
SELECT h.hub, p.*
FROM participations p
JOIN host_events e ON p.event_id = e.id
JOIN hubs h ON lower(e.creator__email_address) = lower(h.hub_email)
"""

LATEST_PARTICIPATION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hub, id
    ORDER BY CAST(created_date AS DATE) DESC, created_date DESC, user_id DESC NULLS LAST, event_id DESC NULLS LAST,
      timeslot_id DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST, attended DESC NULLS LAST,
      user__email_address DESC NULLS LAST, user__given_name DESC NULLS LAST, user__family_name DESC NULLS LAST,
      user__phone_number DESC NULLS LAST
  ) AS rn
  FROM ({HUB_SIGNUPS_SQL})
) WHERE rn = 1
"""

ATTENDANCE_ROLLUP_SQL = f"""
SELECT hub, user__email_address AS email,
  max(user__given_name) AS first_name, max(user__family_name) AS last_name, max(user__phone_number) AS phone,
  min(created_date) AS date_joined,
  count(*) AS total_signups,
  count(*) FILTER (WHERE attended) AS total_attendances,
  CAST(min(start_date) AS DATE) AS first_signup,
  CAST(min(start_date) FILTER (WHERE attended) AS DATE) AS first_attendance,
  CAST(DATE '2021-07-01' - CAST(max(start_date) AS DATE) AS INTEGER) AS days_since_last_signup,
  CAST(DATE '2021-07-01' - CAST(max(start_date) FILTER (WHERE attended) AS DATE) AS INTEGER)
    AS days_since_last_attendance
FROM ({LATEST_PARTICIPATION_SQL})
WHERE user__email_address IS NOT NULL AND user__email_address <> ''
GROUP BY hub, user__email_address
"""

SCHEDULED_ROSTER_SQL = f"""
SELECT r.* FROM ({ROSTER_SCAN_SQL}) r WHERE r.hub IN (SELECT hub FROM hubs WHERE stage = 'scheduled')
"""

# Haversine distance in miles between hub centres and centroid zips.
ZIP_RADIUS_SQL = f"""
WITH cfg AS ({HUB_CONFIG_SQL}),
ok AS (
  SELECT c.hub, z.lat, z.lon, c.search_radius FROM cfg c JOIN zip_centroids z ON z.zip = c.zipcode
  WHERE c.search_radius > 0
),
d AS (
  SELECT ok.hub, z.zip,
    2 * 3958.8 * asin(least(1.0, sqrt(
      pow(sin((radians(z.lat) - radians(ok.lat)) / 2), 2)
      + cos(radians(ok.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(ok.lon)) / 2), 2)
    ))) AS distance_miles,
    ok.search_radius
  FROM ok, zip_centroids z
)
SELECT hub, zip, distance_miles FROM d WHERE distance_miles <= search_radius
"""

TERRITORY_ADDRESSES_SQL = f"""
SELECT t.hub, a.contactsaddressid, a.vanid, a.zip5, a.datemodified
FROM addresses a JOIN ({ZIP_RADIUS_SQL}) t ON a.zip5 = t.zip
"""



def current_addresses_sql(territory_sql: str) -> str:
    """Latest address per hub and person among ``territory_sql`` rows, retired ids removed."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hub, vanid ORDER BY datemodified DESC, contactsaddressid) AS rn
  FROM ({territory_sql})
) WHERE rn = 1 AND vanid NOT IN (SELECT dupvanid FROM merged_contacts WHERE dupvanid IS NOT NULL)
"""


CURRENT_ADDRESSES_SQL = current_addresses_sql(TERRITORY_ADDRESSES_SQL)

PERSONS_SQL = """
WITH fe AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY datecreated, contactsemailid) AS rn FROM emails
  ) WHERE rn = 1
),
fp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY datecreated, contactsphoneid) AS rn FROM phones
  ) WHERE rn = 1
),
se AS (
  SELECT vanid, email FROM fe WHERE email IN (
    SELECT value FROM optins WHERE channel = 'email' AND statusid = 2 AND committeeid = 80541)
),
op AS (
  SELECT vanid, phone FROM fp WHERE phone IN (
    SELECT value FROM optins WHERE channel = 'phone' AND statusid IN (1, 2) AND committeeid = 80541)
)
SELECT c.vanid, c.firstname AS first_name, c.lastname AS last_name, se.email, op.phone,
  CAST(year(c.dob) AS INTEGER) AS birthyear, c.dob
FROM contacts c JOIN se ON se.vanid = c.vanid LEFT JOIN op ON op.vanid = c.vanid
"""



def assembled_sql(territory_sql: str) -> str:
    """Identity and consent joined to the latest ``territory_sql`` address per hub and person."""
    return f"""
SELECT a.hub, a.vanid, p.first_name, p.last_name, p.email, p.phone, p.birthyear,
  a.datemodified + INTERVAL 5 HOUR AS date_joined, p.dob
FROM ({current_addresses_sql(territory_sql)}) a JOIN ({PERSONS_SQL}) p ON p.vanid = a.vanid
"""


def national_contacts_sql(territory_sql: str) -> str:
    """Eligible contacts, one per hub and email, from ``territory_sql`` address rows."""
    return f"""
SELECT hub, vanid, first_name, last_name, email, phone, date_joined, birthyear FROM (
  SELECT *, row_number() OVER (PARTITION BY hub, email ORDER BY date_joined DESC, vanid) AS rn
  FROM ({assembled_sql(territory_sql)}) WHERE dob IS NOT NULL AND 2021 - birthyear > 17
) WHERE rn = 1
"""


ASSEMBLED_SQL = assembled_sql(TERRITORY_ADDRESSES_SQL)
NATIONAL_CONTACTS_SQL = national_contacts_sql(TERRITORY_ADDRESSES_SQL)
