"""Turnout of coming events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators import turnout
from rosterkit.plans.inputs import Inputs

LEARN_UNTIL = dt.datetime(2021, 6, 1)


def turnout_forecast(spark: SparkSession, data_dir: str, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Chance that each sign-up to an event from ``learn_until`` on really attends."""
    return turnout.forecast(Inputs(spark, data_dir).latest, learn_until)
