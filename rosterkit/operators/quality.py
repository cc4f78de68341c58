"""Hub checks: one hub's bad settings or data never stop or change the other hubs.

Instead of failing mid-run, every check yields (hub, stage, reason) rows up front; each job
then removes the hubs failing a check it names with an anti join and logs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit import config
from rosterkit.functions import scalars as fx

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("hub", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
RUN_ERROR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("job", T.StringType()),
        T.StructField("hub", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _failing(cfg: DataFrame, condition, reason: str) -> DataFrame:
    return cfg.where(condition).select("hub", "stage", F.lit(reason).alias("reason"))


def geo_checks(cfg: DataFrame, zip_centroids: DataFrame) -> DataFrame:
    """'unknown zip' and 'bad radius', for hubs of every stage.

    The centre zip must equal a centroid zip exactly (ZIP+4 and padded text fail).
    """
    known = zip_centroids.select(F.col("zip").alias("zipcode"))
    unknown = cfg.join(known, "zipcode", "left_anti").select(
        "hub", "stage", F.lit(config.CHECK_UNKNOWN_ZIP).alias("reason")
    )
    radius = F.col("search_radius")
    bad_radius = _failing(cfg, radius.isNull() | (radius <= 0), config.CHECK_BAD_RADIUS)
    return unknown.unionByName(bad_radius)


def attendance_checks(cfg: DataFrame, hubs_with_signups: DataFrame, roster: DataFrame) -> DataFrame:
    """'bad threshold', 'no host email', 'no sign-ups' and 'bad date', for scheduled hubs.

    ``roster`` is typed; a blank or invalid sheet time has become a null ``date_joined``.
    """
    scheduled = cfg.where(F.col("stage") == config.STAGE_SCHEDULED)
    bad_threshold = _failing(
        scheduled,
        F.col("inactivity_threshold").isNull() | F.col("event_threshold").isNull(),
        config.CHECK_BAD_THRESHOLD,
    )
    no_host = _failing(scheduled, fx.is_blank("hub_email"), config.CHECK_NO_HOST_EMAIL)
    no_signups = scheduled.join(hubs_with_signups, "hub", "left_anti").select(
        "hub", "stage", F.lit(config.CHECK_NO_SIGNUPS).alias("reason")
    )
    bad_dates = roster.where(F.col("date_joined").isNull()).select("hub").distinct()
    bad_date = scheduled.join(bad_dates, "hub", "left_semi").select(
        "hub", "stage", F.lit(config.CHECK_BAD_DATE).alias("reason")
    )
    return bad_threshold.unionByName(no_host).unionByName(no_signups).unionByName(bad_date)


def passing_hubs(cfg: DataFrame, checks: DataFrame, reasons: tuple[str, ...], stage: str | None) -> DataFrame:
    """Hub configs of ``stage`` (any when None) failing none of ``reasons``."""
    hubs = cfg if stage is None else cfg.where(F.col("stage") == stage)
    failed = checks.where(F.col("reason").isin(*reasons)).select("hub")
    return hubs.join(failed, "hub", "left_anti")


def failed_hubs(cfg: DataFrame, checks: DataFrame, reasons: tuple[str, ...], stage: str | None) -> DataFrame:
    """(hub, stage, reason) rows of ``stage`` hubs failing one of ``reasons``."""
    rows = checks.where(F.col("reason").isin(*reasons))
    if stage is not None:
        rows = rows.where(F.col("stage") == stage)
    return rows


ERROR_SCHEMA = "date date, job string, hub string, error string"


def run_errors(failed: DataFrame, job: str, as_of: dt.datetime) -> DataFrame:
    """One run-error row per failed hub and reason, as appended to the error log."""
    return failed.select(
        fx.date_literal(as_of).alias("date"),
        F.lit(job).alias("job"),
        "hub",
        F.col("reason").alias("error"),
    )
