"""People behind shared contact data, and the turnout model, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterkit.operators import people, turnout

CUTOFF = dt.datetime(2021, 6, 1)


def merged_by_hand(records):
    """Groups of (kind, value) nodes, by joining the groups of each record in turn."""
    group = {}
    for nodes in records:
        joined = set().union(*(group.get(n, {n}) for n in nodes))
        for n in joined:
            group[n] = joined
    return {frozenset(g) for g in group.values()}


def test_people_equal_groups_merged_by_hand(spark):
    draw = random.Random(7)
    email = lambda k: draw.choice([f"p{k}@x.org", f" P{k}@X.org ", f"p{k}@x.ORG"])
    phone = lambda k: draw.choice([f"555{k:07}", f"1 (555) {k:07}", f"+1555{k:07}"])
    rows = [(f"hub{k % 5}", email(draw.randint(0, 900)), phone(draw.randint(0, 900))) for k in range(500)]
    # A chain of two hundred records, and a phone that a thousand records share.
    rows += [("chain", f"c{k}@x", f"777{k:07}") for k in range(200)] + [("chain", f"c{k + 1}@x", f"777{k:07}") for k in range(200)]
    rows += [("office", f"o{k}@x", "8880000000") for k in range(1000)]
    rows += [("odd", None, None), ("odd", "  ", "123"), ("odd", "É@x", None), ("odd", "é@x", ""), ("odd", None, "9990000000")]
    emails = [(1, "p1@x.org"), (1, "p2@x.org"), (2, "only@x"), (3, "three@x"), (None, "lost@x")]
    phones = [(4, "(999) 000-0000"), (5, "12")]
    merged = [(6, 3), (7, None), (8, 9), (3, 3)]
    roster = spark.createDataFrame([*rows, *rows[:50]], "hub string, email string, phone string")
    links = people.contact_links(
        [roster], spark.createDataFrame(emails, "vanid long, email string"), spark.createDataFrame(phones, "vanid long, phone string"),
        spark.createDataFrame(merged, "vanid long, dupvanid long"),
    )
    listed = roster.select("hub", F.coalesce(people.email_node("email"), people.phone_node("phone")).alias("node"))
    found = people.people(people.connected(links), listed.where("node IS NOT NULL")).collect()

    def nodes(mail=None, number=None, *ids):
        mail, digits = (mail or "").strip(" "), re.sub("[^0-9]", "", number or "")[-10:]
        low = "".join(c.lower() if c.isascii() else c for c in mail)
        return [("e", low)] * bool(low) + [("p", digits)] * (len(digits) == 10) + [("v", i) for i in ids if i is not None]

    records = [nodes(m, p) for _, m, p in rows] + [nodes(m, None, v) for v, m in emails]
    records += [nodes(None, p, v) for v, p in phones] + [nodes(None, None, *m) for m in merged]
    want = {g for g in merged_by_hand([r for r in records if r]) if any(kind != "v" for kind, _ in g)}
    got = [frozenset([*(("e", v) for v in r["emails"]), *(("p", v) for v in r["phones"]), *(("v", v) for v in r["vanids"])]) for r in found]
    assert len(got) == len(want) and {*got} == want
    hubs = defaultdict(set)
    for hub, m, p in rows:
        for node in nodes(m, p):
            hubs[node].add(hub)
    for row, own in zip(found, got):
        assert row["person"] == (row["emails"] or row["phones"])[0]
        assert row["emails"] == sorted(row["emails"], key=str.encode)
        assert row["hubs"] == sorted(set().union(*(hubs[n] for n in own)))


@pytest.fixture(scope="module")
def signups(spark):
    """Invented sign-ups of people who attend nearly always or nearly never."""
    draw = random.Random(9)
    rows = []
    for k in range(12_000):
        person = draw.randint(1, 400)
        start = dt.datetime(2021, 1, 1) + dt.timedelta(days=draw.randint(0, 180), hours=draw.randint(0, 23))
        created = start - dt.timedelta(days=draw.randint(-3, 30))
        came = draw.random() < (0.9 if person % 2 else 0.2)
        rows.append((f"hub{k % 3}", k, person, k % 40, created, start, draw.choice(["REGISTERED", "CONFIRMED"]), came or draw.choice([False, None])))
    rows.append(("hub0", 99_999, None, None, CUTOFF, CUTOFF, None, None))
    schema = "hub string, id long, user_id long, event_id long, created_date timestamp_ntz, start_date timestamp_ntz, status string, attended boolean"
    return spark.createDataFrame(rows, schema).cache()


def test_forecast_learns_habits_and_is_calibrated(signups):
    found = turnout.forecast(signups, CUTOFF).join(signups.select("hub", "id", turnout.attended().alias("y")), ["hub", "id"]).collect()
    assert len(found) == signups.where(F.col("start_date") >= F.lit(CUTOFF).cast("timestamp_ntz")).count()
    share = signups.where(F.col("start_date") < F.lit(CUTOFF).cast("timestamp_ntz")).agg(F.avg(turnout.attended())).first()[0]
    error = sum((r["probability"] - r["y"]) ** 2 for r in found)
    assert error < 0.75 * sum((share - r["y"]) ** 2 for r in found)
    ranked = sorted(found, key=lambda r: r["probability"])
    for i in range(0, len(ranked), len(ranked) // 4 + 1):
        part = ranked[i : i + len(ranked) // 4 + 1]
        assert abs(sum(r["probability"] - r["y"] for r in part)) / len(part) < 0.1


def test_later_outcomes_change_no_chance(signups):
    later = F.col("start_date") >= F.lit(CUTOFF).cast("timestamp_ntz")
    turned = signups.withColumn("attended", F.when(later, ~F.coalesce("attended", F.lit(False))).otherwise(F.col("attended")))
    chances = [{(r["hub"], r["id"]): round(r["probability"], 9) for r in turnout.forecast(s, CUTOFF).collect()} for s in (signups, turned)]
    assert chances[0] == chances[1] and len(chances[0]) > 1000


def test_own_outcome_is_not_in_the_history(signups):
    # Each person's only sign-up: nothing is known before it.
    first = signups.dropDuplicates(["hub", "user_id"]).where("user_id IS NOT NULL")
    person = 6 + [*turnout.HISTORIES].index("person")
    assert turnout.features(first, CUTOFF).where(F.col("x")[person] != 0).count() == 0


def test_nothing_to_learn_from(signups):
    assert turnout.forecast(signups.where("false"), CUTOFF).count() == 0
    later = signups.where(F.col("start_date") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    assert {r["probability"] for r in turnout.forecast(later, CUTOFF).collect()} == {0.5}
