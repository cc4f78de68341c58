"""Status history, hub sites and corrected letters, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from rosterkit.operators import sites
from rosterkit.plans import history
from tables import hub, roster_row, write_tables


def miles_between(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


def test_sites_equal_a_greedy_choice_over_all_zips(spark):
    draw = random.Random(3)
    places = {f"{k:05}": (draw.uniform(40, 43), draw.uniform(-76, -72)) for k in range(400)}
    people = {z: draw.randint(1, 9) for z in draw.sample(sorted(places), 250)}
    got = sites.plan_sites(
        spark.createDataFrame([*people.items()], "zip string, people long"),
        spark.createDataFrame([(z, *p) for z, p in places.items()], "zip string, lat double, lon double"),
    ).collect()
    left, want = dict(people), []
    for site in range(1, 21):
        near = {z: [h for h in left if miles_between(places[h], p) <= 25] for z, p in places.items()}
        best = min(near, key=lambda z: (-sum(left[h] for h in near[z]), z))
        reached = sum(left.pop(h) for h in near[best])
        want.append((site, best, reached, sum(left.values())))
    assert [tuple(r) for r in got] == want


def test_sites_stop_when_everybody_is_reached(spark):
    centroids = spark.createDataFrame([("2", 40.0, -75.0), ("10", 40.1, -75.0), ("3", 10.0, 0.0)], "zip string, lat double, lon double")
    people = spark.createDataFrame([("2", 4), ("10", 1)], "zip string, people long")
    assert [tuple(r) for r in sites.plan_sites(people, centroids).collect()] == [(1, "10", 5, 0)]
    assert sites.plan_sites(people.limit(0), centroids).collect() == []


def signup(key, email, created, event_day, hub_event=1):
    return {"id": key, "created_date": dt.datetime.fromisoformat(created), "user__email_address": email, "event_id": hub_event,
            "timeslot_id": 1, "user_id": 1, "status": "REGISTERED", "start_date": dt.datetime.fromisoformat(event_day)}


def test_status_runs_follow_versions_of_a_signup(spark):
    folder = write_tables(spark, {
        "hubs": [hub("north", "north@x", inactivity="30", events="0")],
        "host_events": [{"id": 1, "creator__email_address": "NORTH@x"}],
        "participations": [
            # The sign-up moves to another email on 10 May, and twice on one day.
            signup(1, "a@x", "2021-04-01 12:00:00", "2021-04-20"), signup(1, "x@x", "2021-05-10 08:00:00", "2021-04-20"),
            signup(1, "b@x", "2021-05-10 09:00:00", "2021-04-20"), signup(2, "a@x", "2021-07-01 00:00:00", "2021-07-01"),
        ],
        "roster": [
            roster_row("north", 1, "a@x", date_joined="01/10/2021 00:00:00"), roster_row("north", 2, "b@x", date_joined="01/10/2020 00:00:01"),
            roster_row("north", 3, "late@x", date_joined="06/30/2021 00:00:01"), roster_row("north", 4, "future@x", date_joined="07/01/2021 00:00:01"),
            roster_row("north", 5, "never@x", date_joined="soon"), roster_row("north", 6, "a@x", date_joined="01/10/2020 00:00:00"),
        ],
    })
    found = {}
    for r in sorted(history.status_history(spark, folder).collect(), key=lambda r: (r.row_seq, r.from_day)):
        found.setdefault(r.row_seq, []).append((r.status, f"{r.from_day:%m-%d}", f"{r.to_day:%m-%d}"))
    never = "Never got involved"
    assert found == {
        1: [("HOT LEAD", "01-10", "01-17"), ("Prospective/New Member", "01-18", "03-11"), (never, "03-12", "04-01"),
            ("Active Member", "04-02", "05-10"), (never, "05-11", "07-01")],
        2: [(never, "01-01", "05-10"), ("Active Member", "05-11", "05-19"), ("Inactive Member", "05-20", "07-01")],
        3: [("HOT LEAD", "07-01", "07-01")],
        6: [(never, "01-01", "07-01")],
    }
