"""National-list jobs: territories, consent, eligible contacts, the daily national sync.

Every public function taking ``(spark, data_dir)`` reads the input tables below
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.operators import geo, members, national, quality
from rosterkit.operators.ordering import append_rows
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.inputs import Inputs, StepResult
from rosterkit.session import stored
from rosterkit.sources.roster import ROSTER_COLUMNS, conform_roster

JOB = "sync_national"


def zip_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zips within each hub's search radius, with their distance in miles."""
    return Inputs(spark, data_dir).zip_radius


def territory_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows inside each hub's territory."""
    return Inputs(spark, data_dir).territory


def latest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest in-territory address per hub and person."""
    return national.latest_address(Inputs(spark, data_dir).territory)


def exclude_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest territory addresses without retired duplicate ids."""
    return Inputs(spark, data_dir).current_addresses


def first_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's earliest-created email."""
    return national.first_email(Inputs(spark, data_dir).emails)


def subscribed_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose earliest email is subscribed in the national committee."""
    inputs = Inputs(spark, data_dir)
    return national.subscribed_email(national.first_email(inputs.emails), inputs.optins)


def first_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's earliest-created phone."""
    return national.first_phone(Inputs(spark, data_dir).phones)


def opted_in_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose earliest phone is opted in for the national committee."""
    inputs = Inputs(spark, data_dir)
    return national.opted_in_phone(national.first_phone(inputs.phones), inputs.optins)


def assemble_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per hub and contact, before the age filter and e-mail de-duplication."""
    inputs = Inputs(spark, data_dir)
    return national.assemble_contacts(inputs.current_addresses, inputs.persons).select(
        *national.CONTACT_COLUMNS
    )


def adult_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled contacts old enough for a roster."""
    inputs = Inputs(spark, data_dir)
    assembled = national.assemble_contacts(inputs.current_addresses, inputs.persons)
    return national.adult_filter(assembled, inputs.as_of).select(*national.CONTACT_COLUMNS)


def national_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible national contacts per hub, one per email."""
    return Inputs(spark, data_dir).national


def consent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory contacts lost to an unsubscribed earliest email."""
    inputs = Inputs(spark, data_dir)
    return national.consent_gaps(inputs.current_addresses, inputs.emails, inputs.optins)


def territory_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub: zips, territory addresses, people and eligible contacts."""
    inputs = Inputs(spark, data_dir)

    def per_hub(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("hub").agg(F.count(F.lit(1)).alias(name))

    counts = inputs.geo_cfg.select("hub")
    for df, name in (
        (inputs.zip_radius, "zips"),
        (inputs.territory, "addresses"),
        (inputs.current_addresses, "people"),
        (inputs.national, "eligible"),
    ):
        counts = counts.join(per_hub(df, name), "hub", "left")
    return counts.select(
        "hub", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("zips", "addresses", "people", "eligible")]
    )


def territory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hubs whose territories share zips, and how many.

    The pairing joins territories on zip; both sides come from the hub and zip reference
    tables, so the pair count is bounded by hubs squared whatever the data volume.
    """
    terr = Inputs(spark, data_dir).zip_radius.select("hub", "zip")
    a = terr.withColumnRenamed("hub", "hub_a")
    b = terr.withColumnRenamed("hub", "hub_b")
    return (
        a.join(b, "zip")
        .where(F.col("hub_a") < F.col("hub_b"))
        .groupBy("hub_a", "hub_b")
        .agg(F.count(F.lit(1)).alias("shared_zips"))
    )


def national_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest national-list join time per scheduled hub."""
    return national.national_watermark(Inputs(spark, data_dir).scheduled_roster)


def addresses_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory addresses of scheduled hubs changed after the hub's watermark."""
    inputs = Inputs(spark, data_dir)
    territory = inputs.zip_radius.join(inputs.scheduled.select("hub"), "hub", "left_semi")
    return national.addresses_since(inputs.addresses, territory, national.national_watermark(inputs.scheduled_roster))


def precedence_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new hub's starting contacts: national ones absent from its events, then event ones."""
    inputs = Inputs(spark, data_dir)
    setup = inputs.setup.select("hub")
    return national_and_event_rows(inputs, setup).select(
        "hub", "email", "first_name", "last_name", "phone", "date_joined", "birthyear", "source"
    )


def national_and_event_rows(inputs: Inputs, hubs: DataFrame) -> DataFrame:
    """Starting contacts of ``hubs``: national contacts whose email is not in the hub's
    event roll-up, then every roll-up row; the event row wins whole.  Adds ``source``,
    ``part`` (0 national, 1 events) and the roll-up metrics (null on national rows)."""
    rollup = inputs.rollup.join(hubs, "hub", "left_semi")
    nat = (
        inputs.national.join(hubs, "hub", "left_semi")
        .join(rollup.select("hub", "email"), ["hub", "email"], "left_anti")
        .withColumns({"source": F.lit(config.SOURCE_NATIONAL), "part": F.lit(0)})
    )
    events = rollup.withColumns(
        {"source": F.lit(config.SOURCE_EVENTS), "part": F.lit(1), "birthyear": F.lit(None).cast("int")}
    )
    return nat.unionByName(events, allowMissingColumns=True)


def new_national_rows(inputs: Inputs, roster: DataFrame, as_of: dt.datetime, addresses: DataFrame | None = None,
                      outline: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(hubs, their rows of ``outline``, new contacts not yet numbered, failed hubs) of the national sync.

    ``outline`` (the roster itself by default) has each hub's last row and last national join time.
    """
    cfg = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SCHEDULED)
    failed = quality.failed_hubs(inputs.cfg, inputs.geo_checks, config.GEO_CHECKS, config.STAGE_SCHEDULED)
    hubs = cfg.select("hub")
    scoped = roster.join(hubs, "hub", "left_semi")
    last = scoped if outline is None else outline.join(hubs, "hub", "left_semi")
    contacts = stored(changed_contacts(inputs, hubs, last, as_of, addresses))
    # On most days few contacts changed: only roster rows with their emails are compared.
    beside = scoped.join(contacts.select("hub", "email"), ["hub", "email"], "left_semi")
    return hubs, last, members.new_feed_rows(contacts, beside), failed


def changed_contacts(inputs: Inputs, hubs: DataFrame, roster: DataFrame, as_of: dt.datetime,
                     addresses: DataFrame | None = None) -> DataFrame:
    """Eligible contacts of ``hubs`` whose address changed since the hub's last national row on ``roster``."""
    marks = national.national_watermark(roster)
    if addresses is None:
        # Usually few, which are then taken to the persons.
        changed = stored(national.territory_since(inputs.territory.join(hubs, "hub", "left_semi"), marks))
    else:
        changed = national.addresses_since(addresses, inputs.zip_radius.join(hubs, "hub", "left_semi"), marks)
    return national.national_contacts(changed, inputs.merged_contacts, inputs.persons, as_of)


def numbered_rows(roster: DataFrame, fresh: DataFrame) -> DataFrame:
    """``fresh`` contacts as roster rows that follow each hub's last row on ``roster``."""
    return conform_roster(
        append_rows(roster, fresh, ["date_joined", "email"]),
        status=F.lit(config.STATUS_HOT),
        source=F.lit(config.SOURCE_NATIONAL),
    )


def sync_national_step(inputs: Inputs, roster: DataFrame, as_of: dt.datetime, addresses: DataFrame | None = None,
                       outline: DataFrame | None = None) -> StepResult:
    """National sync of every scheduled hub passing the zip and radius checks.

    Only territory addresses changed since the hub's last national row compete for the
    latest address; eligible contacts whose email is not yet on the roster are appended as
    hot leads, in order of join time then email.  ``addresses`` replaces the address table
    (a stream's micro-batch, for instance), ``outline`` as in ``new_national_rows``.
    """
    hubs, last, fresh, failed = new_national_rows(inputs, roster, as_of, addresses, outline)
    added = numbered_rows(last, fresh)
    return StepResult(roster.select(*ROSTER_COLUMNS).unionByName(added), hubs, added, failed)


def sync_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows the daily national sync appends."""
    inputs = Inputs(spark, data_dir)
    return sync_national_step(inputs, inputs.roster, inputs.as_of).added


# Reference SQL (DuckDB) over the input tables registered as views by name.
ZIP_RADIUS_SQL = inputs_sql.ZIP_RADIUS_SQL
TERRITORY_ADDRESSES_SQL = inputs_sql.TERRITORY_ADDRESSES_SQL
EXCLUDE_MERGED_SQL = inputs_sql.CURRENT_ADDRESSES_SQL
NATIONAL_CONTACTS_SQL = inputs_sql.NATIONAL_CONTACTS_SQL

LATEST_ADDRESS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hub, vanid ORDER BY datemodified DESC, contactsaddressid) AS rn
  FROM ({TERRITORY_ADDRESSES_SQL})
) WHERE rn = 1
"""

FIRST_EMAIL_SQL = """
SELECT vanid, contactsemailid, email, datecreated FROM (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY datecreated, contactsemailid) AS rn FROM emails
) WHERE rn = 1
"""

FIRST_PHONE_SQL = """
SELECT vanid, contactsphoneid, phone, datecreated FROM (
  SELECT *, row_number() OVER (PARTITION BY vanid ORDER BY datecreated, contactsphoneid) AS rn FROM phones
) WHERE rn = 1
"""

SUBSCRIBED_EMAIL_SQL = f"""
SELECT vanid, email FROM ({FIRST_EMAIL_SQL})
WHERE email IN (SELECT value FROM optins WHERE channel = 'email' AND statusid = 2 AND committeeid = 80541)
"""

OPTED_IN_PHONE_SQL = f"""
SELECT vanid, phone FROM ({FIRST_PHONE_SQL})
WHERE phone IN (SELECT value FROM optins WHERE channel = 'phone' AND statusid IN (1, 2) AND committeeid = 80541)
"""

ASSEMBLE_CONTACTS_SQL = f"""
SELECT hub, vanid, first_name, last_name, email, phone, birthyear, date_joined FROM ({inputs_sql.ASSEMBLED_SQL})
"""

ADULT_CONTACTS_SQL = f"""
SELECT hub, vanid, first_name, last_name, email, phone, birthyear, date_joined FROM ({inputs_sql.ASSEMBLED_SQL})
WHERE 2021 - birthyear > 17
"""

CONSENT_GAPS_SQL = f"""
WITH fe AS ({FIRST_EMAIL_SQL}),
sub AS (SELECT DISTINCT value FROM optins WHERE channel = 'email' AND statusid = 2 AND committeeid = 80541),
later AS (
  SELECT vanid, email FROM (
    SELECT e.*, row_number() OVER (PARTITION BY vanid ORDER BY datecreated, contactsemailid) AS rn
    FROM emails e WHERE email IN (SELECT value FROM sub)
  ) WHERE rn = 1
)
SELECT a.hub, a.vanid, fe.email AS first_email, later.email AS later_subscribed
FROM ({EXCLUDE_MERGED_SQL}) a JOIN fe ON fe.vanid = a.vanid JOIN later ON later.vanid = a.vanid
WHERE fe.email NOT IN (SELECT value FROM sub)
"""

TERRITORY_REACH_SQL = f"""
WITH cfg AS ({inputs_sql.HUB_CONFIG_SQL}),
ok AS (SELECT hub FROM cfg WHERE zipcode IN (SELECT zip FROM zip_centroids) AND search_radius > 0)
SELECT ok.hub,
  (SELECT count(*) FROM ({ZIP_RADIUS_SQL}) z WHERE z.hub = ok.hub) AS zips,
  (SELECT count(*) FROM ({TERRITORY_ADDRESSES_SQL}) t WHERE t.hub = ok.hub) AS addresses,
  (SELECT count(*) FROM ({EXCLUDE_MERGED_SQL}) p WHERE p.hub = ok.hub) AS people,
  (SELECT count(*) FROM ({NATIONAL_CONTACTS_SQL}) n WHERE n.hub = ok.hub) AS eligible
FROM ok
"""

TERRITORY_OVERLAP_SQL = f"""
WITH z AS ({ZIP_RADIUS_SQL})
SELECT a.hub AS hub_a, b.hub AS hub_b, count(*) AS shared_zips
FROM z a JOIN z b ON a.zip = b.zip AND a.hub < b.hub
GROUP BY a.hub, b.hub
"""

NATIONAL_WATERMARK_SQL = f"""
SELECT hub, max(date_joined) AS watermark FROM ({inputs_sql.SCHEDULED_ROSTER_SQL})
WHERE source = 'National Email List' AND date_joined IS NOT NULL GROUP BY hub
"""

ADDRESSES_SINCE_SQL = f"""
SELECT t.* FROM ({TERRITORY_ADDRESSES_SQL}) t
LEFT JOIN ({NATIONAL_WATERMARK_SQL}) w ON w.hub = t.hub
WHERE t.hub IN (SELECT hub FROM hubs WHERE stage = 'scheduled')
  AND (w.watermark IS NULL OR t.datemodified + INTERVAL 5 HOUR > w.watermark + INTERVAL 60 SECOND)
"""

PRECEDENCE_UNION_SQL = f"""
WITH ru AS (
  SELECT * FROM ({inputs_sql.ATTENDANCE_ROLLUP_SQL}) WHERE hub IN (SELECT hub FROM hubs WHERE stage = 'set up')
)
SELECT n.hub, n.email, n.first_name, n.last_name, n.phone, n.date_joined, n.birthyear,
  'National Email List' AS source
FROM ({NATIONAL_CONTACTS_SQL}) n
WHERE n.hub IN (SELECT hub FROM hubs WHERE stage = 'set up')
  AND NOT EXISTS (SELECT 1 FROM ru WHERE ru.hub = n.hub AND ru.email = n.email)
UNION ALL
SELECT hub, email, first_name, last_name, phone, date_joined, CAST(NULL AS INTEGER), 'Mobilize' FROM ru
"""

SYNC_NATIONAL_SQL = f"""
WITH rs AS ({inputs_sql.ROSTER_SCAN_SQL}),
c AS ({inputs_sql.national_contacts_sql(ADDRESSES_SINCE_SQL)}),
fresh AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM rs WHERE rs.hub = c.hub AND rs.email = c.email)),
base AS (SELECT hub, max(row_seq) AS top FROM rs GROUP BY hub)
SELECT f.hub, coalesce(b.top, 0) + row_number() OVER (PARTITION BY f.hub ORDER BY f.date_joined, f.email) AS row_seq,
  f.first_name, f.last_name, f.email, f.phone, 'HOT LEAD' AS status, f.date_joined,
  CAST(NULL AS BIGINT) AS total_signups, CAST(NULL AS BIGINT) AS total_attendances,
  CAST(NULL AS DATE) AS first_signup, CAST(NULL AS DATE) AS first_attendance,
  CAST(NULL AS INTEGER) AS days_since_last_signup, CAST(NULL AS INTEGER) AS days_since_last_attendance,
  CAST(NULL AS VARCHAR) AS interest_form_responses, CAST(NULL AS VARCHAR) AS data_entry_data,
  CAST(NULL AS VARCHAR) AS zipcode, f.birthyear, 'National Email List' AS source,
  CAST(NULL AS TIMESTAMP) AS date_claimed, CAST(NULL AS STRUCT(header VARCHAR, value VARCHAR)[]) AS extra
FROM fresh f LEFT JOIN base b ON b.hub = f.hub
"""
