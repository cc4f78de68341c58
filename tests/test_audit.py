"""Jobs around the daily cycle, held against the rosters that it leaves."""

from __future__ import annotations

import datetime as dt

from rosterkit.operators.repair import merge_same_people
from rosterkit.plans.inputs import Inputs
from rosterkit.plans.retries import first_letters


def test_repairing_twice_changes_nothing_more(spark, sf001):
    once = merge_same_people(Inputs(spark, sf001).scheduled_roster)
    assert merge_same_people(once).exceptAll(once).count() == 0


def test_letters_of_one_failure_share_an_origin(spark):
    # Letters 1 to 9 follow each other, 20 and 21 follow 3, 30 and 31 follow each other in a
    # circle, and 40 repeats a letter that is not listed.
    earlier = {**{k: k - 1 for k in range(2, 10)}, 20: 3, 21: 3, 30: 31, 31: 30, 40: 99}
    letters = spark.createDataFrame([(k, k if k in earlier else None) for k in [1, *earlier]],
                                    "letter_id bigint, delivery_id bigint")
    deliveries = spark.createDataFrame(list(earlier.items()), "delivery_id bigint, letter_id bigint")
    groups: dict[int, set[int]] = {}
    for r in first_letters(letters, deliveries).collect():
        groups.setdefault(r["origin"], set()).add(r["letter_id"])
    assert sorted(map(sorted, groups.values())) == [[*range(1, 10), 20, 21], [30, 31], [40]]
