"""Chance that a sign-up attends: a logistic model fitted with sums over all past sign-ups.

What is known when somebody signs up makes up the features: how long ahead they do so, the
sign-up's status, and how often the person, the event and the hub saw sign-ups attended
before that day.  Outcomes count from the day after the event on, so neither a sign-up's own outcome
nor a later one reaches its features.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions import scalars as fx
from rosterkit.session import cut

# Whose earlier sign-ups tell something, by the columns that name them.
HISTORIES = {"person": ["hub", "user_id"], "event": ["hub", "event_id"], "hub": ["hub"]}
# Sign-ups without a known outcome that each history starts from: few outcomes tell little.
PRIOR = {"person": 4, "event": 50, "hub": 200}
# Weight of the penalty on every coefficient but the first, in sign-ups.
PENALTY = 10.0
STEPS = 12
TOLERANCE = 1e-6


def attended() -> Column:
    """The outcome: 1 where the person attended, 0 where not or where nothing is recorded."""
    return F.coalesce(F.col("attended"), F.lit(False)).cast("double")


def signup_day() -> Column:
    """The day up to which history counts; a sign-up entered after its event counts as made on the day."""
    return F.to_date(F.least("created_date", "start_date"))


def history(outcomes: DataFrame, signups: DataFrame, keys: list[str], prior: int) -> DataFrame:
    """``keys``, ``day`` and ``balance``: attended less missed sign-ups before the day, as a share.

    Sign-ups are first counted by day, so that a key with very many of them has a short history.
    """
    counted = outcomes.groupBy(*keys, F.to_date("start_date").alias("day")).agg(
        F.sum(2 * attended() - 1).alias("net"), F.count("*").alias("n")
    )
    asked = signups.select(*keys, signup_day().alias("day"), F.lit(0.0).alias("net"), F.lit(0).cast("long").alias("n")).distinct()
    days = counted.unionByName(asked).groupBy(*keys, "day").agg(F.sum("net").alias("net"), F.sum("n").alias("n"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return days.select(*keys, "day", (past("net") / (past("n") + prior)).alias("balance"))


def features(signups: DataFrame, learn_until: dt.datetime) -> DataFrame:
    """``signups`` with ``x``, the features of each row.

    Only outcomes of events before ``learn_until`` are looked at.
    """
    outcomes = signups.where(F.col("start_date") < fx.ts_literal(learn_until))
    rows = signups.withColumn("day", signup_day())
    for name, keys in HISTORIES.items():
        past = history(outcomes, signups, keys, PRIOR[name]).withColumnRenamed("balance", f"past_{name}")
        # A null key has no history.
        rows = rows.join(past, [*keys, "day"], "left")
    ahead = F.greatest(F.datediff("start_date", "created_date"), F.lit(0))
    x = [
        F.lit(1.0), F.log1p(ahead.cast("double")) / 5, F.to_date("created_date") > F.to_date("start_date"),
        F.dayofweek("start_date").isin(1, 7), F.col("status") == "CONFIRMED", F.col("status") == "CANCELLED",
        *(F.col(f"past_{name}") for name in HISTORIES),
    ]
    x = F.array(*(F.coalesce(c.cast("double"), F.lit(0.0)) for c in x))
    return rows.withColumn("x", x).drop("day", *(f"past_{name}" for name in HISTORIES))


def chance(weights: list[float]) -> Column:
    """Probability of attending for a row's features ``x``."""
    return 1 / (1 + F.exp(-sum(F.col("x")[i] * w for i, w in enumerate(weights))))


def fit(rows: DataFrame) -> list[float] | None:
    """Weights of the features ``x`` for the outcomes of ``rows``; None without rows.

    Newton steps on the penalised likelihood.  Each step needs one pass over the rows, which
    sums the slope and curvature where the rows lie.  With its constant feature free of the
    penalty, the model expects as many people as really came.
    """
    first = rows.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("k"), F.avg(attended()).alias("share")).first()
    if not first["n"]:
        return None
    k = first["k"]
    share = min(max(first["share"], 1e-6), 1 - 1e-6)
    weights = np.array([np.log(share / (1 - share)), *[0.0] * (k - 1)])
    penalty = np.array([0.0, *[PENALTY] * (k - 1)])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    for _ in range(STEPS):
        x, p = [F.col("x")[i] for i in range(k)], F.col("p")
        sums = rows.withColumn("p", chance(weights.tolist())).agg(
            *(F.sum((attended() - p) * x[i]) for i in range(k)), *(F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs)
        ).first()
        curvature = np.diag(penalty + 1e-9)
        for (i, j), value in zip(pairs, sums[k:]):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        step = np.linalg.solve(curvature, np.array(sums[:k]) - penalty * weights)
        weights = np.clip(weights + step, -30, 30)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights.tolist()


def forecast(signups: DataFrame, learn_until: dt.datetime) -> DataFrame:
    """``signups`` to events from ``learn_until`` on, with the ``probability`` that the person attends.

    ``signups`` holds one row per hub and sign-up.  The model learns from all events before
    ``learn_until``; later outcomes are never read.  With nothing to learn from, every chance is one half.
    """
    rows = cut(features(signups, learn_until))
    until = fx.ts_literal(learn_until)
    weights = fit(rows.where(F.col("start_date") < until))
    return rows.where(F.col("start_date") >= until).select(
        "hub", "id", "event_id", "start_date", (chance(weights) if weights else F.lit(0.5)).alias("probability")
    )
