"""Laws the jobs must keep over repeated runs."""

from __future__ import annotations

import datetime as dt
import tempfile

from compare import norm
from rosterkit.plans import attendance, pipelines
from rosterkit.plans.inputs import Inputs
from rosterkit.session import cut
from rosterkit.sources import sinks

STATE_COLUMNS = [
    "hub", "row_seq", "email", "status", "total_signups", "total_attendances", "first_signup",
    "first_attendance", "days_since_last_signup", "days_since_last_attendance", "date_claimed",
]


def snapshot(df):
    return sorted(tuple(norm(v) for v in r) for r in df.select(*STATE_COLUMNS).collect())


def test_attendance_sync_settles_after_second_run(spark, sf001):
    inputs = Inputs(spark, sf001)
    roster = inputs.roster
    runs = []
    for _ in range(3):
        roster = cut(attendance.sync_attendance_step(inputs, roster, inputs.as_of).roster)
        runs.append(roster)
    assert snapshot(runs[2]) == snapshot(runs[1])


def test_backfill_last_day_again_changes_nothing(spark, sf001):
    state = tempfile.mkdtemp(prefix="rosterkit-backfill-")
    start, end = dt.datetime(2021, 6, 30), dt.datetime(2021, 7, 1)
    final = pipelines.backfill_daily_cycle(spark, sf001, state_dir=state, start=start, end=end)
    first_day = sinks.read_roster(spark, f"{state}/day=2021-06-30/roster_after_sync_attendance")
    last_day = sinks.read_roster(spark, f"{state}/day=2021-07-01/roster_after_sync_attendance")
    # No (hub, email) inserted on the first day is inserted again on the last.
    original = Inputs(spark, sf001).roster.select("hub", "row_seq")
    added_first = first_day.join(original, ["hub", "row_seq"], "left_anti").select("hub", "email")
    added_last = last_day.join(first_day.select("hub", "row_seq"), ["hub", "row_seq"], "left_anti")
    assert added_last.join(added_first, ["hub", "email"], "left_semi").count() == 0
    again = pipelines.daily_cycle_run(
        spark, sf001, last_day, tempfile.mkdtemp(prefix="rosterkit-again-"), end
    )
    assert again.count() == last_day.count()
    assert snapshot(again) == snapshot(last_day)
    # Resuming a finished backfill runs nothing and returns the same rosters.
    resumed = pipelines.backfill_daily_cycle(spark, sf001, state_dir=state, start=start, end=end)
    assert snapshot(resumed) == snapshot(final)


def test_one_hub_never_changes_another(spark, sf001):
    """Removing every row of one hub leaves the other hubs' sync results unchanged."""
    from pyspark.sql import functions as F

    from rosterkit.sources.tables import SCHEMAS, read_table

    gone = Inputs(spark, sf001).scheduled.orderBy("hub").first()["hub"]
    folder = tempfile.mkdtemp(prefix="rosterkit-minus-hub-")
    for name in SCHEMAS:
        df = read_table(spark, sf001, name)
        if "hub" in df.columns:
            df = df.where(F.col("hub") != gone)
        df.write.parquet(f"{folder}/{name}.parquet")
    # Events of the removed hub keep existing; only its registry row, roster and responses go.
    for query in (attendance.sync_attendance, attendance.member_status):
        full = query(spark, sf001).where(F.col("hub") != gone)
        cols = [c for c in full.columns if c != "extra"]
        without = query(spark, folder)
        assert sorted(map(tuple, full.select(*cols).collect())) == sorted(map(tuple, without.select(*cols).collect()))
