"""Hand-built cases for the boundaries and odd rows each job must handle."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators import geo, national, responses
from rosterkit.plans import attendance
from tables import T0, hub, response, roster_row, write_tables


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalizers(spark):
    phones = ["+1 (202) 555-0143", "555-0143", "202-555-0143 x12", "n/a", None]
    assert one_col(spark, phones, fx.normalize_phone) == ["2025550143", "5550143", "2555014312", "", ""]
    assert one_col(spark, ["02139-4307", "2139", None, "abc"], fx.normalize_zip) == ["02139", "2139", "", ""]


def test_sheet_times(spark):
    values = ["7/1/2021 3:04:05", "07/01/2021 13:04:05.000000", "7/1/2021 3:04:05xyz", "TBD", "", None,
              "02/30/2021 00:00:00", "01/21/2020"]
    got = one_col(spark, values, fx.parse_sheet_time)
    assert got == [dt.datetime(2021, 7, 1, 3, 4, 5), dt.datetime(2021, 7, 1, 13, 4, 5), None, None, None,
                   None, None, None]


def test_whole_numbers(spark):
    got = one_col(spark, [" 60", "2.5", "abc", "90 days", "", "-5", "+7", "\t12\n"],
                  lambda c: fx.parse_whole_number(c, "int"))
    assert got == [60, None, None, None, None, -5, 7, 12]
    radius = one_col(spark, ["ten", "", "-5", "0", " 2.5 ", "1e1", "\t7"], fx.parse_decimal)
    assert radius == [None, None, -5.0, 0.0, 2.5, 10.0, 7.0]


def test_collapse_and_digest(spark):
    form = config.CHANNEL_FORM
    rows = [
        response("H", form, 5, "a@x", [(7, "Why", "a"), (8, "Notes", "")], first_name="Ann"),
        response("H", form, 9, "a@x", [(7, "Why", ""), (8, "Notes", "b")], first_name="Later"),
        response("H", form, 12, "a@x", [(7, "Why", "a")]),
        response("H", form, 12, "a@x", [(7, "Why", "a")]),  # a copied sheet row counts once
        response("H", form, 3, "", [(7, "Why", "blank email")]),
        response("H", form, 4, " ", [(7, "A question longer than twenty", "x")]),
    ]
    df = spark.createDataFrame(
        [tuple(r.get(f) for f in ("hub", "channel", "row_seq", "date_joined", "first_name", "last_name", "email",
                                   "phone", "zipcode", "birthyear", "answers")) for r in rows],
        "hub string, channel string, row_seq bigint, date_joined string, first_name string, last_name string, "
        "email string, phone string, zipcode string, birthyear string, "
        "answers array<struct<pos:int,question:string,answer:string>>",
    )
    collapsed = {r["email"]: r for r in responses.collapse_responses(df).collect()}
    assert set(collapsed) == {"a@x", " "}
    a = collapsed["a@x"]
    assert a["row_seq"] == 5 and a["first_name"] == "Ann"
    assert [(x["pos"], x["answer"]) for x in a["answers"]] == [(7, "a, a"), (8, ", b")]
    digests = {r["email"]: r for r in responses.response_digest(responses.collapse_responses(df)).collect()}
    assert digests["a@x"]["digest"] == "Why: a, a\nNotes: , b\n"
    assert digests[" "]["digest"] == "A question longer th: x\n"


def test_member_status_boundaries(spark):
    def at(days, seconds=0):
        t = T0 - dt.timedelta(days=days, seconds=seconds)
        return t.strftime("%m/%d/%Y %H:%M:%S")

    roster = [
        roster_row("H", 1, "a@x", date_joined=at(7)),
        roster_row("H", 2, "b@x", date_joined=at(7, 1)),
        roster_row("H", 3, "c@x", date_joined=at(60)),
        roster_row("H", 4, "d@x", date_joined=at(60, 1)),
        roster_row("H", 5, "e@x", date_joined="08/01/2021 00:00:00"),
        roster_row("H", 6, "f@x", date_joined="TBD"),
        roster_row("H", 7, "g@x", date_joined=at(100)),
    ]
    event = {"id": 1, "title": "t", "creator__email_address": "H@X", "created_date": T0}
    signups = [
        {"id": i, "created_date": T0 - dt.timedelta(days=200), "user_id": i, "user__email_address": "g@x",
         "status": "REGISTERED", "timeslot_id": 1, "event_id": 1, "attended": True,
         "start_date": T0 - dt.timedelta(days=5)}
        for i in range(2)
    ]
    folder = write_tables(spark, {"hubs": [hub("H", "h@x", inactivity="10", events="1")], "roster": roster,
                                  "host_events": [event], "participations": signups})
    got = {r["row_seq"]: r["status"] for r in attendance.member_status(spark, folder).collect()}
    assert got == {1: "HOT LEAD", 2: "Prospective/New Member", 3: "Prospective/New Member",
                   4: "Never got involved", 5: "HOT LEAD", 6: "error", 7: "Active Member"}


def test_adult_and_watermark_boundaries(spark):
    people = spark.createDataFrame([(2003,), (2004,), (None,)], "birthyear int")
    assert [r[0] for r in national.adult_filter(people, T0).collect()] == [2003]
    mark = dt.datetime(2021, 6, 1, 12, 0, 0)
    addr = spark.createDataFrame(
        [(1, 1, "10001", mark - dt.timedelta(hours=5) + dt.timedelta(seconds=60)),
         (2, 2, "10001", mark - dt.timedelta(hours=5) + dt.timedelta(seconds=61)),
         (3, 3, "10002", dt.datetime(2000, 1, 1))],
        "contactsaddressid bigint, vanid bigint, zip5 string, datemodified timestamp_ntz",
    )
    territory = spark.createDataFrame([("H", "10001"), ("G", "10002")], "hub string, zip string")
    marks = spark.createDataFrame([("H", mark)], "hub string, watermark timestamp_ntz")
    assert sorted(r[1] for r in national.addresses_since(addr, territory, marks).collect()) == [2, 3]


def test_grid_radius_equals_brute_force(spark):
    rng = random.Random(7)
    zips = [(f"{i:05d}", rng.uniform(-89.0, 89.0), rng.uniform(-180.0, 180.0), None) for i in range(3000)]
    zips += [("90000", 0.0, 179.99, None), ("90001", 0.0, -179.99, None), ("90002", 89.99, 10.0, None)]
    zdf = spark.createDataFrame(zips, "zip string, lat double, lon double, city string")
    cfg = spark.createDataFrame(
        [("near", "90000", 50.0), ("wide", "00010", 2500.0), ("pole", "90002", 300.0), ("tiny", "00011", 0.5),
         ("globe", "00012", 30000.0)],
        "hub string, zipcode string, search_radius double",
    )
    got = {(r["hub"], r["zip"]) for r in geo.zip_radius(cfg, zdf).collect()}
    centres = cfg.join(zdf.withColumnRenamed("zip", "zipcode"), "zipcode")
    brute = centres.crossJoin(zdf.select("zip", F.col("lat").alias("zlat"), F.col("lon").alias("zlon"))).where(
        geo.haversine_miles(F.col("lat"), F.col("lon"), F.col("zlat"), F.col("zlon")) <= F.col("search_radius")
    )
    want = {(r["hub"], r["zip"]) for r in brute.collect()}
    assert got == want and ("near", "90001") in got


@pytest.mark.parametrize("stage", ["scheduled"])
def test_quarantined_hub_left_untouched(spark, stage):
    roster = [roster_row("Good", 1, "a@x"), roster_row("Bad", 1, "b@x", date_joined="TBD")]
    event = {"id": 1, "title": "t", "creator__email_address": "good@x", "created_date": T0}
    event2 = {"id": 2, "title": "t", "creator__email_address": "bad@x", "created_date": T0}
    signups = [
        {"id": i, "created_date": T0, "user_id": i, "user__email_address": f"p{i}@x", "status": "REGISTERED",
         "timeslot_id": 1, "event_id": 1 + i % 2, "attended": None, "start_date": T0}
        for i in range(4)
    ]
    folder = write_tables(spark, {"hubs": [hub("Good", "good@x", stage=stage), hub("Bad", "bad@x", stage=stage)],
                                  "roster": roster, "host_events": [event, event2], "participations": signups})
    out = attendance.sync_attendance(spark, folder).collect()
    assert {r["hub"] for r in out} == {"Good"}
    assert sorted(r["email"] for r in out) == ["a@x", "p0@x", "p2@x"]
    reasons = {(r["hub"], r["reason"]) for r in attendance.hub_quarantine(spark, folder).collect()}
    assert ("Bad", config.CHECK_BAD_DATE) in reasons


def test_run_sync_writes_new_roster_and_errors(spark, sf001):
    import tempfile

    from rosterkit.plans import pipelines

    state = tempfile.mkdtemp(prefix="rosterkit-run-")
    out = pipelines.run_sync(spark, sf001, "sync_attendance", state_dir=state)
    errors = pipelines.read_errors(spark, state)
    skipped = {r["hub"] for r in errors.collect()}
    assert errors.count() >= 1 and all(r["job"] == "sync_attendance" for r in errors.collect())
    before = attendance.roster_scan(spark, sf001)
    kept = out.join(before.select("hub").distinct(), "hub", "left_semi").where(F.col("hub").isin(*skipped))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, before.where(F.col("hub").isin(*skipped)).collect()))


def test_sheet_csv_round_trip(spark, sf001):
    import tempfile

    from rosterkit.sources import sheets
    from rosterkit.sources.tables import read_table

    roster = read_table(spark, sf001, "roster")
    numeric = roster.limit(3).withColumn("hub", F.lit("0042"))
    roster = roster.unionByName(numeric)
    folder = tempfile.mkdtemp(prefix="rosterkit-sheets-") + "/rosters"
    sheets.write_roster_sheets(roster, folder, banner=("Instructions: do not edit, line one", "line two, \"quoted\""))
    back = sheets.roster_sheets(spark, folder)
    cols = ["hub", *sheets.ROSTER_SHEET_COLUMNS]
    # Sheet rows are renumbered from 4 in row_seq order; blank cells come back as ''.
    want = roster.select(
        "hub", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in sheets.ROSTER_SHEET_COLUMNS],
        (F.row_number().over(Window.partitionBy("hub").orderBy("row_seq")) + 3).alias("row_seq"),
    )
    got = back.select(*cols, "row_seq").select(
        "hub", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in sheets.ROSTER_SHEET_COLUMNS], "row_seq"
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_host_match_is_exact_unless_wildcards(spark):
    from rosterkit.operators.attendance import hub_events

    events = spark.createDataFrame(
        [(1, "t", "Host_A@x.org", T0), (2, "t", "hostxa@x.org", T0), (3, "t", None, T0)],
        "id bigint, title string, creator__email_address string, created_date timestamp_ntz",
    )
    hubs = spark.createDataFrame([("A", "host_a@X.org")], "hub string, hub_email string")
    assert sorted(r["event_id"] for r in hub_events(events, hubs).collect()) == [1]
    assert sorted(r["event_id"] for r in hub_events(events, hubs, wildcards=True).collect()) == [1, 2]


def test_typed_roster_round_trips_through_sheet_text(spark, sf001):
    import tempfile

    from rosterkit.sources import sheets
    from rosterkit.sources.roster import roster_scan

    typed = attendance.roster_scan(spark, sf001)
    folder = tempfile.mkdtemp(prefix="rosterkit-sheets-") + "/typed"
    sheets.write_roster_sheets(sheets.to_sheet_text(typed), folder)
    back = roster_scan(sheets.roster_sheets(spark, folder))
    from compare import spark_rows

    cols = ["hub", "email", "date_joined", "total_signups", "first_signup", "days_since_last_signup", "date_claimed"]
    assert spark_rows(back.select(*cols)) == spark_rows(typed.select(*cols))


def test_bootstrap_job_writes_roster_registry_and_errors(spark, sf001):
    import tempfile

    from rosterkit.plans import pipelines

    state = tempfile.mkdtemp(prefix="rosterkit-boot-")
    roster = pipelines.run_bootstrap(spark, sf001, state_dir=state)
    assert roster.count() == pipelines.bootstrap_roster(spark, sf001).count()
    registry = {r["hub"]: (r["stage"], r["moved"]) for r in spark.read.parquet(f"{state}/hubs").collect()}
    built = {r["hub"] for r in roster.select("hub").distinct().collect()}
    assert all(registry[h] == ("scheduled", True) for h in built)
    failed = {r["hub"] for r in pipelines.read_errors(spark, state).collect()}
    assert all(registry[h][0] == "set up" for h in failed)


def test_address_and_contact_pick_options(spark):
    from rosterkit.operators import national

    addrs = spark.createDataFrame(
        [(1, 7, "10001", dt.datetime(2020, 1, 1)), (2, 7, "99999", dt.datetime(2021, 1, 1)),
         (3, 8, "10001", dt.datetime(2020, 5, 1))],
        "contactsaddressid bigint, vanid bigint, zip5 string, datemodified timestamp_ntz",
    )
    terr = addrs.where(F.col("zip5") == "10001").withColumn("hub", F.lit("H"))
    assert sorted(r["vanid"] for r in national.latest_address(terr).collect()) == [7, 8]
    assert [r["vanid"] for r in national.current_addresses_only(addrs, terr).collect()] == [8]
    emails = spark.createDataFrame(
        [(1, 7, "old@x", dt.datetime(2019, 1, 1)), (2, 7, "new@x", dt.datetime(2020, 1, 1)),
         (3, 7, "tie@x", dt.datetime(2020, 1, 1))],
        "contactsemailid bigint, vanid bigint, email string, datecreated timestamp_ntz",
    )
    assert national.first_email(emails).collect()[0]["email"] == "old@x"
    assert national.first_email(emails, pick="newest").collect()[0]["email"] == "new@x"


def test_columns_added_by_hubs_survive_a_sheet_round_trip(spark, tmp_path):
    from rosterkit.sources import sheets
    from rosterkit.sources.tables import SCHEMAS
    from tables import roster_row

    def cells(*pairs):
        return [{"header": h, "value": v} for h, v in pairs]

    extras = [
        cells(("Team", "A"), ("Notes", ' says "hi", \r\nleaves ')), cells(("Notes", ""), ("Team", "B")), [],
        cells(("Notes", "x"), ("Notes", "y"), ("", "#")), None,
    ]
    rows = [roster_row("H ", k, f"{k}@x.org", extra=e) for k, e in enumerate(extras, 1)] + [roster_row("G", 1, "g@x.org")]
    schema = SCHEMAS["roster"]
    roster = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    sheets.write_roster_sheets(roster, f"{tmp_path}/sheets")
    back = sheets.roster_sheets(spark, f"{tmp_path}/sheets").orderBy("hub", "row_seq").collect()
    assert [(r["hub"], r["row_seq"]) for r in back] == [("G", 4), *(("H ", k) for k in range(4, 9))]
    assert [[c.asDict() for c in r["extra"]] for r in back] == [[], *(e or [] for e in extras)]


def test_a_very_wide_sheet_survives_a_round_trip(spark, tmp_path):
    from rosterkit.sources import sheets
    from rosterkit.sources.tables import SCHEMAS
    from tables import roster_row

    extra = [{"header": f"Question {k}", "value": f"answer {k}"} for k in range(150)]
    rows = [roster_row("Wide", 1, "w@x.org", extra=extra), roster_row("Narrow", 1, "n@x.org", extra=extra[:1])]
    schema = SCHEMAS["roster"]
    sheets.write_roster_sheets(spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema), f"{tmp_path}/sheets")
    back = {r["hub"]: [c.asDict() for c in r["extra"]] for r in sheets.roster_sheets(spark, f"{tmp_path}/sheets").collect()}
    assert back == {"Wide": extra, "Narrow": extra[:1]}
