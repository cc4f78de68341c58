"""Engagement status of every roster row over a period, without one run per day.

Sign-ups are turned into spans of days on which they counted.  A row's status can only change on a
few days: when a span begins or ends, and when an age limit is passed.  Only those days are looked at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators import members
from rosterkit.operators.attendance import VERSION_TIE_BREAK


def signup_spans(signups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``spans`` per hub and stored email: days ``from_day`` up to, not including, ``until_day``
    (null: still open) with the number of sign-ups that counted and the day of the last event.

    A version of a sign-up counts from the day after its creation until a newer one replaces it.
    Spans of equal days are put together, so their number per email is bounded by the period alone.
    """
    from_day = F.greatest(F.date_add(F.to_date("created_date"), 1), fx.date_literal(start))
    version = F.struct(fx.blank_to_null("user__email_address").alias("email"), F.to_date("start_date").alias("last_signup"))
    newest = F.max_by(version, F.struct("created_date", *VERSION_TIE_BREAK)).alias("version")
    versions = (
        signups.where("created_date IS NOT NULL").withColumn("from_day", from_day)
        .where(F.col("from_day") <= fx.date_literal(end))
        .repartition("hub", "id").groupBy("hub", "id", "from_day").agg(newest)
    )
    until_day = F.lead("from_day").over(Window.partitionBy("hub", "id").orderBy("from_day"))
    return (
        versions.select("hub", "version.*", "from_day", until_day.alias("until_day")).where("email IS NOT NULL")
        .groupBy("hub", "email", "from_day", "until_day")
        .agg(F.count("*").alias("signups"), F.max("last_signup").alias("last_signup"))
        .groupBy("hub", "email")
        .agg(F.collect_list(F.struct("from_day", "until_day", "signups", "last_signup")).alias("spans"))
    )


def _record_on(day: Column) -> Column:
    """The event record that ``feed_spans`` give for the start of ``day``."""
    counted = F.filter("feed_spans", lambda s: (s.from_day <= day) & (s.until_day.isNull() | (s.until_day > day)))
    total = F.struct(F.lit(0).cast("bigint").alias("signups"), F.lit(None).cast("date").alias("last_signup"))
    return F.coalesce(F.aggregate(counted, total, lambda sum_, s: F.struct(
        (sum_.signups + s.signups).alias("signups"), F.greatest(sum_.last_signup, s.last_signup).alias("last_signup")
    )), total)


def status_history(roster: DataFrame, signups: DataFrame, cfg: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(hub, row_seq, email, status, from_day, to_day): unbroken runs of days with one status.

    The status on a day is that of ``members.member_status`` at its first moment, when only earlier
    sign-ups are known.  A row has none before it joined, and none at all without a join time.
    """
    c, last_day = F.col, fx.date_literal(end)
    thresholds = cfg.select("hub", "event_threshold", "inactivity_threshold")
    joined = F.to_date("date_joined")
    # A row that joined at midnight counts on that day already.
    listed = F.date_add(joined, (c("date_joined") > joined.cast("timestamp_ntz")).cast("int"))
    rows = (
        members.attach_matches(roster.select("hub", "row_seq", "email", "date_joined"), signup_spans(signups, start, end))
        .join(thresholds, "hub").withColumn("first_day", F.greatest(listed, fx.date_literal(start)))
        .where(c("date_joined").isNotNull() & (c("first_day") <= last_day))
    )
    changes = F.concat(
        F.array("first_day", F.date_add(joined, config.HOT_DAYS + 1), F.date_add(joined, config.NEW_DAYS + 1)),
        F.coalesce(F.flatten(F.transform("feed_spans", lambda s: F.array(
            s.from_day, s.until_day, F.date_add(s.last_signup, c("inactivity_threshold"))
        ))), F.array().cast("array<date>")),
    )
    days = F.array_sort(F.array_distinct(F.filter(changes, lambda d: (d >= c("first_day")) & (d <= last_day))))

    def state(seen: Column) -> Column:
        status = members.status_expr(
            c("date_joined"), seen.record.signups, F.datediff(seen.day, seen.record.last_signup),
            c("event_threshold"), c("inactivity_threshold"), seen.day.cast("timestamp_ntz"),
        )
        return F.struct(status.alias("status"), seen.day.alias("from_day"))

    records = F.transform(days, lambda d: F.struct(d.alias("day"), _record_on(d).alias("record")))
    changed = F.filter("states", lambda s, i: (i == 0) | (s.status != F.get("states", i - 1).status))
    runs = F.transform("changed", lambda s, i: F.struct(
        s.status.alias("status"), s.from_day.alias("from_day"),
        F.coalesce(F.date_sub(F.get("changed", i + 1).from_day, 1), last_day).alias("to_day"),
    ))
    return (
        rows.withColumn("records", records).withColumn("states", F.transform("records", state))
        .withColumn("changed", changed).select("hub", "row_seq", "email", F.inline(runs))
    )
