"""Event sign-ups: attribution to hubs, latest versions and the per-person roll-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.sources.tables import PARTICIPATION_COLUMNS

# Columns that decide between distinct versions of a sign-up created at the same instant,
# compared in this order (greatest wins; a null is lowest).
VERSION_TIE_BREAK = [
    "user_id", "event_id", "timeslot_id", "status", "start_date", "attended", "user__email_address",
    "user__given_name", "user__family_name", "user__phone_number",
]

ROLLUP_COLUMNS = [
    "hub", "email", "first_name", "last_name", "phone", "date_joined", "total_signups",
    "total_attendances", "first_signup", "first_attendance", "days_since_last_signup",
    "days_since_last_attendance",
]


def hub_events(host_events: DataFrame, hubs: DataFrame, wildcards: bool = False) -> DataFrame:
    """(event_id, hub) for every event created by a hub's host email, ignoring letter case.

    Written as an equi-join on the lower-cased address, so it plans as a hash join rather than
    a nested loop; an event whose creator matches two hubs belongs to both.  With
    ``wildcards`` the host email is a LIKE pattern ('_' and '%' match any character and any
    run); that join is a nested loop against the hub registry, whose size is fixed by the
    number of hubs, not by the data.
    """
    hosts = hubs.where(F.col("hub_email").isNotNull()).select("hub", "hub_email")
    events = host_events.where(F.col("creator__email_address").isNotNull()).select(
        F.col("id").alias("event_id"), "creator__email_address"
    )
    creator, host = F.col("creator__email_address"), F.col("hub_email")
    if wildcards:
        return events.join(hosts, F.expr("lower(creator__email_address) LIKE lower(hub_email)")).select("event_id", "hub")
    # lower(creator) = lower(host) on the two sides: planned as a hash join on those keys.
    return events.join(hosts, fx.host_matches(creator, host)).select("event_id", "hub")


def hub_signups(participations: DataFrame, host_events: DataFrame, hubs: DataFrame,
                wildcards: bool = False) -> DataFrame:
    """Sign-up rows attributed to the hub whose host email created the event.

    The event side is small after the host filter; adaptive execution broadcasts it when its
    measured size allows and otherwise splits the hot event's partition of the sort-merge join.
    """
    return attribute(participations, hub_events(host_events, hubs, wildcards))


def attribute(participations: DataFrame, events: DataFrame) -> DataFrame:
    """Sign-up rows with the hub of their event, from ``hub_events``."""
    return participations.join(events, "event_id").select("hub", *PARTICIPATION_COLUMNS)


def latest_participation(signups: DataFrame) -> DataFrame:
    """Newest version of each sign-up per hub.

    The latest calendar day of creation, then the latest time that day, is simply the latest
    creation time, so this is one aggregation by (hub, id) with ``max_by``.  Distinct versions created at the same instant are
    decided by their other columns (``VERSION_TIE_BREAK``), so a recomputed task always
    keeps the same one.
    """
    others = [c for c in PARTICIPATION_COLUMNS if c != "id"]
    row = F.struct(*others)
    order = F.struct(F.col("created_date"), *[F.col(c) for c in VERSION_TIE_BREAK])
    # Versions rarely collapse, so a map-side partial aggregation would sort nearly every
    # row before the shuffle for little reduction; shuffling on the key first makes the
    # sort-based aggregation run once, after the shuffle, in every reducer in parallel.
    return (
        signups.repartition("hub", "id")
        .groupBy("hub", "id")
        .agg(F.max_by(row, order).alias("_v"))
        .select("hub", "id", *[F.col("_v")[c].alias(c) for c in others])
        .select("hub", *PARTICIPATION_COLUMNS)
    )


def rollup_core(latest: DataFrame, keep_blank: bool = False) -> DataFrame:
    """The run-time-independent part of the roll-up: per hub and stored email, names, join
    time, counts, first dates and the dates of the last sign-up and last attendance.

    With ``keep_blank`` the sign-ups without an email form one extra row per hub with a null
    email, so the same table also tells which hubs have any sign-up at all.
    """
    attended = F.col("attended")
    rows = latest if keep_blank else latest.where(~fx.is_blank("user__email_address"))
    return rows.groupBy("hub", fx.blank_to_null("user__email_address").alias("email")).agg(
        F.max("user__given_name").alias("first_name"),
        F.max("user__family_name").alias("last_name"),
        F.max("user__phone_number").alias("phone"),
        F.min("created_date").alias("date_joined"),
        F.count(F.lit(1)).alias("total_signups"),
        F.count_if(attended).alias("total_attendances"),
        F.to_date(F.min("start_date")).alias("first_signup"),
        F.to_date(F.min(F.when(attended, F.col("start_date")))).alias("first_attendance"),
        F.to_date(F.max("start_date")).alias("last_signup"),
        F.to_date(F.max(F.when(attended, F.col("start_date")))).alias("last_attendance"),
    )


def with_days_since(core: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The roll-up at ``as_of``: calendar days from the last sign-up and last attendance."""
    return core.withColumns(days_since_last(F.col("last_signup"), F.col("last_attendance"), as_of)).select(*ROLLUP_COLUMNS)


def days_since_last(signup: Column, attendance: Column, as_of: dt.datetime) -> dict[str, Column]:
    """The roll-up's two day counts at ``as_of``, from the dates of the last sign-up and attendance."""
    return {
        "days_since_last_signup": fx.days_since(signup, as_of),
        "days_since_last_attendance": fx.days_since(attendance, as_of),
    }


def attendance_rollup(latest: DataFrame, as_of: dt.datetime = config.AS_OF, keep_blank: bool = False) -> DataFrame:
    """Per hub and stored email: names, join time, sign-up and attendance counts and dates.

    Cancelled sign-ups count; only ``attended = true`` counts as attendance.  Name parts and
    phone are each the greatest non-null value on their own.  Day counts are calendar days to
    ``as_of`` and negative for future events.  ``keep_blank`` as in ``rollup_core``.
    """
    return with_days_since(rollup_core(latest, keep_blank), as_of)
