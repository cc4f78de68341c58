"""Streams match their batch jobs, whatever the split into files, across a stop and restart."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from compare import norm
from rosterkit import config
from rosterkit.plans import attendance, national
from rosterkit.plans.inputs import Inputs
from rosterkit.streaming import jobs, roster_keys


def split_table(spark, sf_dir, name, parts):
    """A new source folder whose ``name.parquet`` is a folder of ``parts`` files, shuffled."""
    staged = tempfile.mkdtemp(prefix="rosterkit-split-")
    (spark.read.parquet(f"{sf_dir}/{name}.parquet").withColumn("_k", F.rand(11)).orderBy("_k").drop("_k")
     .repartition(parts).write.parquet(f"{staged}/all"))
    files = sorted(p for p in __import__("os").listdir(f"{staged}/all") if p.endswith(".parquet"))
    return staged, files


def move(staged, files, source, name):
    import os

    os.makedirs(f"{source}/{name}.parquet", exist_ok=True)
    for f in files:
        shutil.copy(f"{staged}/all/{f}", f"{source}/{name}.parquet/{f}")


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_attendance_stream_restart_matches_batch(spark, sf001):
    staged, files = split_table(spark, sf001, "participations", 4)
    source = tempfile.mkdtemp(prefix="rosterkit-src-")
    state = tempfile.mkdtemp(prefix="rosterkit-state-")
    move(staged, files[:2], source, "participations")
    jobs.stream_attendance_rollup(spark, sf001, state_dir=state, source_dir=source, max_files=1)
    move(staged, files[2:], source, "participations")  # new files arrive after a stop
    got = jobs.stream_attendance_rollup(spark, sf001, state_dir=state, source_dir=source, max_files=1)
    assert rows(got) == rows(attendance.attendance_rollup(spark, sf001))
    batches = spark.read.parquet(f"{state}/latest").select("batch_id").distinct().count()
    assert batches == 4


def test_national_stream_one_batch_equals_sync_and_never_repeats(spark, sf001):
    whole = jobs.stream_national_contacts(spark, sf001, state_dir=tempfile.mkdtemp(prefix="rosterkit-state-"))
    batch = national.sync_national(spark, sf001)
    assert rows(whole.select("hub", "email", "date_joined")) == rows(batch.select("hub", "email", "date_joined"))
    staged, files = split_table(spark, sf001, "addresses", 3)
    source = tempfile.mkdtemp(prefix="rosterkit-src-")
    move(staged, files, source, "addresses")
    split = jobs.stream_national_contacts(spark, sf001, state_dir=tempfile.mkdtemp(prefix="rosterkit-state-"),
                                          source_dir=source, max_files=1)
    keys = [(r["hub"], r["email"]) for r in split.collect()]
    assert len(keys) == len(set(keys))
    roster = Inputs(spark, sf001).roster.select("hub", "email")
    assert split.join(roster, ["hub", "email"], "left_semi").count() == 0


def test_only_the_emails_beside_new_contacts_are_read(spark, sf001, tmp_path):
    roster, path = Inputs(spark, sf001).roster, str(tmp_path)
    roster_keys.start(roster, path)
    contacts = roster.where("email IS NOT NULL").select("hub", "email").orderBy("hub", "email").limit(3)
    beside = roster_keys.emails_beside(contacts, path, 0)
    assert contacts.join(beside, ["hub", "email"], "left_anti").count() == 0
    files = beside.select(F.input_file_name()).distinct().count()
    assert 1 <= files <= 3 < len(list(tmp_path.glob("emails/*/*/*.parquet")))
    assert roster_keys.emails_beside(contacts, path, roster_keys.GIVEN).count() == 0


def accept_all(hub, payload):
    return None


def test_crm_stream_delivers_each_row_once_across_restart(spark, sf001):
    staged, files = split_table(spark, sf001, "roster", 3)
    source = tempfile.mkdtemp(prefix="rosterkit-src-")
    state = tempfile.mkdtemp(prefix="rosterkit-state-")
    move(staged, files[:1], source, "roster")
    jobs.stream_crm_export(spark, sf001, state_dir=state, source_dir=source, send=accept_all, min_interval=0)
    move(staged, files[1:], source, "roster")
    outbox = jobs.stream_crm_export(spark, sf001, state_dir=state, source_dir=source, send=accept_all, min_interval=0, max_files=1)
    deliveries = spark.read.parquet(f"{state}/deliveries")
    assert deliveries.count() == outbox.count()
    assert deliveries.groupBy("hub", "row_seq", "reason").count().where("count > 1").count() == 0
