"""Matching feeds to roster rows, engagement classes, claims and the attendance upsert.

A feed row matches the first roster row (lowest row_seq) of its hub with the same stored
email.  The first rows are found with a (hub, email) aggregation, which is reduced map-side,
and joined back on the unique key (hub, row_seq); no window ever holds all rows of one email
or one hub, so blank or repeated emails cannot create a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators.ordering import append_rows
from rosterkit.session import stored
from rosterkit.sources.roster import METRIC_COLUMNS, ROSTER_COLUMNS, conform_roster


def first_rows(roster: DataFrame) -> DataFrame:
    """(hub, email, row_seq) of the first roster row of each stored email."""
    return (
        roster.where(F.col("email").isNotNull())
        .groupBy("hub", "email")
        .agg(F.min("row_seq").alias("row_seq"))
    )


def roster_emails(roster: DataFrame) -> DataFrame:
    """(hub, email) pairs present anywhere on the roster."""
    return roster.where(F.col("email").isNotNull()).select("hub", "email").distinct()


def place(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """``feed``, keyed by (hub, email), with ``first``: the ``row_seq`` of the first roster row of
    that email in a struct, or null for people on no roster row of the hub (exact text)."""
    firsts = first_rows(roster).select("hub", "email", F.struct("row_seq").alias("first"))
    return feed.join(firsts, ["hub", "email"], "left")


def attach_matches(roster: DataFrame, feed: DataFrame, prefix: str = "feed_") -> DataFrame:
    """The roster with ``matched`` and the feed's columns (prefixed) on first rows.

    ``feed`` is keyed by (hub, email).
    """
    return attach_placed(roster, place(feed, roster), prefix)


def attach_placed(roster: DataFrame, placed: DataFrame, prefix: str = "feed_") -> DataFrame:
    """``attach_matches`` for a feed whose places on the roster are known (``place``)."""
    hits = placed.where(F.col("first").isNotNull()).select(
        "hub", F.col("first.row_seq").alias("row_seq"), F.lit(True).alias("matched"),
        *[F.col(c).alias(prefix + c) for c in placed.columns if c not in ("hub", "email", "first")],
    )
    return roster.join(hits, ["hub", "row_seq"], "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def new_feed_rows(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Feed rows whose email is on no roster row of the hub (exact text)."""
    return feed.join(roster_emails(roster), ["hub", "email"], "left_anti")


def status_expr(
    date_joined: Column,
    signups: Column,
    recency: Column,
    event_threshold: Column,
    inactivity_threshold: Column,
    as_of: dt.datetime | Column,
    hot_days: int = config.HOT_DAYS,
    new_days: int = config.NEW_DAYS,
) -> Column:
    """Five-way engagement class; the first rule that holds wins.

    The age on the roster is ``as_of - date_joined`` as an exact duration, so future join
    times count as hot.  Membership needs strictly more sign-ups than the threshold.  A
    member with unknown recency, or an unknown join time, is 'error'.
    """
    now = as_of if isinstance(as_of, Column) else fx.ts_literal(as_of)
    hot_since = now - F.make_dt_interval(F.lit(hot_days))
    new_since = now - F.make_dt_interval(F.lit(new_days))
    member = signups > event_threshold
    return (
        F.when(date_joined.isNull(), F.lit(config.STATUS_ERROR))
        .when(date_joined >= hot_since, F.lit(config.STATUS_HOT))
        .when(date_joined >= new_since, F.lit(config.STATUS_NEW))
        .when(member & (recency < inactivity_threshold), F.lit(config.STATUS_ACTIVE))
        .when(member & (recency >= inactivity_threshold), F.lit(config.STATUS_INACTIVE))
        .when(signups <= event_threshold, F.lit(config.STATUS_NEVER))
        .otherwise(F.lit(config.STATUS_ERROR))
    )


def classify(matched_roster: DataFrame, cfg: DataFrame, as_of: dt.datetime, others: bool = False) -> DataFrame:
    """Add ``new_status`` to a roster carrying ``matched`` and ``feed_`` roll-up columns.

    ``cfg`` is the hub configuration (small, one row per hub).  A person absent from the
    event feed has 0 sign-ups and unknown recency, whatever metrics the row stores.  Rows of hubs
    that are not in ``cfg`` are dropped or, with ``others``, kept with a null ``classified``.
    """
    thresholds = cfg.select("hub", "event_threshold", "inactivity_threshold", F.lit(True).alias("classified"))
    matched = F.col("matched")
    signups = F.when(matched, F.col("feed_total_signups")).otherwise(F.lit(0))
    recency = F.when(matched, F.col("feed_days_since_last_signup"))
    return matched_roster.join(thresholds, "hub", "left" if others else "inner").withColumn(
        "new_status",
        status_expr(
            F.col("date_joined"),
            signups,
            recency,
            F.col("event_threshold"),
            F.col("inactivity_threshold"),
            as_of,
        ),
    )


def claim_expr(matched: Column, as_of: dt.datetime) -> Column:
    """``date_claimed`` after a match: set once, on national-list rows only."""
    national = F.col("source") == config.SOURCE_NATIONAL
    return F.when(
        matched & national & F.col("date_claimed").isNull(), fx.ts_literal(as_of)
    ).otherwise(F.col("date_claimed"))


def member_status(
    roster: DataFrame, rollup: DataFrame, cfg: DataFrame, as_of: dt.datetime = config.AS_OF
) -> DataFrame:
    """(hub, row_seq, email, matched, status) for roster rows of hubs in ``cfg``."""
    return (
        classify(attach_matches(roster, rollup), cfg, as_of)
        .select("hub", "row_seq", "email", "matched", F.col("new_status").alias("status"))
    )


def merge_attendance(
    roster: DataFrame,
    rollup: DataFrame,
    cfg: DataFrame,
    as_of: dt.datetime = config.AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Upsert the attendance roll-up into the rosters of the hubs in ``cfg``.

    Matched rows take the six metrics (nulls included), every row takes its new status, and
    matched national rows are claimed.  Roll-up people on no roster row are appended as hot
    leads from the event feed, numbered after the hub's last row by join time, then email.

    Returns (updated existing rows, appended rows); both typed as the roster.
    """
    scoped_roster = roster.join(cfg.select("hub"), "hub", "left_semi")
    scoped_rollup = rollup.join(cfg.select("hub"), "hub", "left_semi")
    placed = stored(place(scoped_rollup, scoped_roster))
    updated = refresh_rows(attach_placed(scoped_roster, placed), cfg, as_of)
    return updated, append_event_people(scoped_roster, placed.where(F.col("first").isNull()).drop("first"))


def refresh_rows(matched_roster: DataFrame, cfg: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = (),
                 others: bool = False) -> DataFrame:
    """Rows of the hubs in ``cfg`` with the metrics, status and claim that their ``feed_`` columns give.

    With ``others``, the rows of other hubs come along as they are, in the same pass.
    """
    matched = F.col("matched")
    updates = {c: F.when(matched, F.col("feed_" + c)).otherwise(F.col(c)) for c in METRIC_COLUMNS}
    updates |= {"status": F.col("new_status"), "date_claimed": claim_expr(matched, as_of)}
    if others:
        updates = {c: F.when(F.col("classified"), value).otherwise(F.col(c)) for c, value in updates.items()}
    return conform_roster(classify(matched_roster, cfg, as_of, others), keep, **updates)


def append_event_people(roster: DataFrame, fresh: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roll-up people on no row of ``roster`` as its next rows, by join time, then email."""
    return conform_roster(
        append_rows(roster, fresh, ["date_joined", "email"]),
        keep,
        status=F.lit(config.STATUS_HOT),
        source=F.lit(config.SOURCE_EVENTS),
    )


def replace_hubs(roster: DataFrame, hubs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The roster with the rows of ``hubs`` replaced by ``new_rows`` (all typed)."""
    kept = roster.join(hubs.select("hub"), "hub", "left_anti")
    return kept.select(*ROSTER_COLUMNS).unionByName(new_rows.select(*ROSTER_COLUMNS))
