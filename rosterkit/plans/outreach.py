"""Reports that tell hubs whom to contact, whom to leave alone, and where a hub is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators import geo, national, sites
from rosterkit.plans import inputs as inputs_sql
from rosterkit.plans.inputs import Inputs
from rosterkit.plans.national import SUBSCRIBED_EMAIL_SQL


def attendance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per hub: how many of the people who first attended in a month came again later.

    ``months_later`` counts calendar months from the cohort's month; months in which none of
    the cohort attended have no row.
    """
    latest = Inputs(spark, data_dir).latest.withColumn("email", fx.blank_to_null("user__email_address"))
    month = F.trunc("start_date", "month").alias("month")
    attended = latest.where("attended AND email IS NOT NULL").select("hub", "email", month).distinct()
    first = attended.groupBy("hub", "email").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = (
        first.select("hub", "cohort", F.explode("months").alias("month"))
        .groupBy("hub", "cohort", later).agg(F.count("*").alias("people"))
    )
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("people"))).over(Window.partitionBy("hub", "cohort"))
    return counts.withColumn("share", F.col("people") / everyone)


def lapsed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclaimed national-list people on a roster who no longer qualify, and why.

    ``unknown`` emails are in no national record, ``unsubscribed`` ones lack consent; the rest
    are ``not eligible``: moved away, retired record, under age, or not the person's first email.
    """
    inputs = Inputs(spark, data_dir)
    hubs = inputs.geo_cfg.where(F.col("stage") == config.STAGE_SCHEDULED).select("hub")
    listed = inputs.roster.join(hubs, "hub", "left_semi").where(
        (F.col("source") == config.SOURCE_NATIONAL) & F.col("date_claimed").isNull() & F.col("email").isNotNull()
    ).select("hub", "row_seq", "email")
    lapsed = listed.join(inputs.national.select("hub", "email"), ["hub", "email"], "left_anti")
    consent = national.consenting_values(inputs.optins, "email", config.EMAIL_SUBSCRIBED, config.NATIONAL_COMMITTEE)
    # One row per lapsed email decides the reason; its roster rows may be many.
    emails = lapsed.select("email").distinct()
    known = inputs.emails.select("email", F.lit(True).alias("known")).join(emails, "email", "left_semi").distinct()
    subscribed = consent.select(F.col("value").alias("email"), F.lit(True).alias("subscribed")).distinct()
    reason = (
        F.when(F.col("known").isNull(), "unknown").when(F.col("subscribed").isNull(), "unsubscribed")
        .otherwise("not eligible")
    )
    return lapsed.join(known, "email", "left").join(subscribed, "email", "left").select(
        "hub", "row_seq", "email", reason.alias("reason")
    )


def unserved_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zips outside every hub's territory with their eligible national contacts and nearest hub.

    A person lives at the newest address.  The centres of all hubs form one small array, so each
    zip finds its nearest hub without pairs of zips and hubs being listed.
    """
    inputs = Inputs(spark, data_dir)
    newest = F.struct("datemodified", -F.col("contactsaddressid"))
    homes = inputs.addresses.groupBy("vanid").agg(F.max_by("zip5", newest).alias("zip"))
    open_zips = inputs.zip_centroids.join(inputs.zip_radius, "zip", "left_anti").select("zip", "lat", "lon")
    adults = national.adult_filter(inputs.contacts.select("vanid", F.year("dob").alias("birthyear")), inputs.as_of)
    subscribed = national.subscribed_email(national.first_email(inputs.emails), inputs.optins)
    people = (
        homes.join(open_zips.select("zip"), "zip", "left_semi")
        .join(inputs.merged_contacts.select(F.col("dupvanid").alias("vanid")), "vanid", "left_anti")
        .join(adults, "vanid", "left_semi").join(subscribed, "vanid", "left_semi")
        .groupBy("zip").agg(F.count("*").alias("people"))
    )
    centres = geo.hub_centres(inputs.geo_cfg, inputs.zip_centroids).join(inputs.zip_radius, "hub", "left_semi")
    hubs = centres.agg(F.collect_list(F.struct("hub", "lat", "lon")).alias("hubs"))
    nearest = F.array_min(F.transform("hubs", lambda h: F.struct(
        geo.haversine_miles(F.col("lat"), F.col("lon"), h["lat"], h["lon"]).alias("miles"), h["hub"].alias("hub")
    )))
    # `hubs` is a single row.
    return open_zips.join(people, "zip").join(hubs).withColumn("_nearest", nearest).select(
        "zip", "people", F.col("_nearest.hub").alias("nearest_hub"), F.col("_nearest.miles").alias("distance_miles")
    )


def plan_hub_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next hubs to found, one after another, each where it reaches the most people without a hub."""
    centroids = Inputs(spark, data_dir).zip_centroids
    return sites.plan_sites(unserved_areas(spark, data_dir).select("zip", "people"), centroids)


# Reference SQL (DuckDB) over the input tables registered as views by name.
ATTENDANCE_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT hub, user__email_address AS email, CAST(date_trunc('month', start_date) AS DATE) AS month
  FROM ({inputs_sql.LATEST_PARTICIPATION_SQL}) WHERE attended AND user__email_address <> ''
),
c AS (SELECT *, min(month) OVER (PARTITION BY hub, email) AS cohort FROM a),
size AS (SELECT hub, cohort, count(DISTINCT email) AS everyone FROM c GROUP BY ALL)
SELECT c.hub, c.cohort, CAST(date_diff('month', c.cohort, c.month) AS INTEGER) AS months_later,
  count(*) AS people, count(*) / any_value(everyone) AS share
FROM c JOIN size USING (hub, cohort) GROUP BY ALL
"""

LAPSED_CONTACTS_SQL = f"""
SELECT r.hub, r.row_seq, r.email,
  CASE WHEN r.email NOT IN (SELECT email FROM emails) THEN 'unknown'
    WHEN r.email NOT IN (SELECT value FROM optins WHERE channel = 'email' AND statusid = 2 AND committeeid = 80541)
      THEN 'unsubscribed'
    ELSE 'not eligible' END AS reason
FROM ({inputs_sql.SCHEDULED_ROSTER_SQL}) r
JOIN ({inputs_sql.HUB_CONFIG_SQL}) c ON c.hub = r.hub
WHERE c.search_radius > 0 AND c.zipcode IN (SELECT zip FROM zip_centroids)
  AND r.source = 'National Email List' AND r.date_claimed IS NULL AND r.email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({inputs_sql.NATIONAL_CONTACTS_SQL}) n WHERE n.hub = r.hub AND n.email = r.email)
"""

UNSERVED_AREAS_SQL = f"""
WITH homes AS (
  SELECT vanid, zip5 AS zip FROM addresses
  QUALIFY row_number() OVER (PARTITION BY vanid ORDER BY datemodified DESC, contactsaddressid) = 1
),
t AS (SELECT hub, zip FROM ({inputs_sql.ZIP_RADIUS_SQL})),
p AS (
  SELECT zip, count(*) AS people FROM homes
  WHERE zip NOT IN (SELECT zip FROM t)
    AND vanid NOT IN (SELECT dupvanid FROM merged_contacts WHERE dupvanid IS NOT NULL)
    AND vanid IN (SELECT vanid FROM ({SUBSCRIBED_EMAIL_SQL}))
    AND vanid IN (SELECT vanid FROM contacts WHERE 2021 - year(dob) > 17)
  GROUP BY zip
),
centres AS (
  SELECT h.hub, z.lat, z.lon FROM hubs h JOIN zip_centroids z ON z.zip = h.zipcode WHERE h.hub IN (SELECT hub FROM t)
),
d AS (
  SELECT z.zip, p.people, c.hub, 2 * 3958.8 * asin(least(1.0, sqrt(
    pow(sin((radians(z.lat) - radians(c.lat)) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(c.lon)) / 2), 2)))) AS miles
  FROM zip_centroids z JOIN p USING (zip) LEFT JOIN centres c ON true
)
SELECT zip, people, hub AS nearest_hub, miles AS distance_miles FROM d
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY miles, hub) = 1
"""
