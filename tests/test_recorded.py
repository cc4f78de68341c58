"""Lasting steps of jobs: written tables, repeated exports, faithful dead letters, settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tables import hub, write_tables

from rosterkit import config, session
from rosterkit.plans import pipelines, recorded
from rosterkit.plans.inputs import Inputs
from rosterkit.sources import sinks


def refuse_all(hub_name, payload):
    """A made-up CRM for the test that rejects everybody at length."""
    return "x" * 5000


def test_promoted_registry_keeps_all_settings(spark):
    folder = write_tables(spark, {
        "hubs": [hub("New", "n@h", stage="set up"), hub("Lost", "l@h", zipcode="nowhere", stage="set up"), hub("Old", "o@h")],
        "zip_centroids": [{"zip": "10001", "lat": 40.0, "lon": -74.0}],
    })
    inputs = Inputs(spark, folder)
    registry = {r["hub"]: r for r in pipelines.promoted_registry(inputs).collect()}
    assert {h: (r["stage"], r["moved"]) for h, r in registry.items()} == {
        "New": ("scheduled", True), "Lost": ("set up", False), "Old": ("scheduled", False)}
    assert registry["New"]["hub_email"] == "n@h" and registry["New"]["search_radius"] == "10"


def test_snapshot_table_is_replaced_as_a_whole(spark, sf001, tmp_path):
    state = str(tmp_path)
    members = recorded.snapshot_members(spark, sf001, state)
    before = members.count()
    again = pipelines.replace_snapshot(members.limit(5), state)
    assert again.count() == sinks.read_log(spark, f"{state}/snapshot", members.schema).count() == 5
    assert members.count() == before  # a reader keeps the version that it began with


def test_stopped_write_leaves_the_old_table(spark, tmp_path):
    table = f"{tmp_path}/table"
    sinks.replace_table(spark.range(3), table)

    def fail(batches):
        yield next(batches)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.replace_table(spark.range(100).mapInPandas(fail, "id long"), table)
    assert sinks.read_log(spark, table, spark.range(0).schema).count() == 3
    assert sinks.replace_table(spark.range(7), table).count() == 7


def test_logs_outlast_other_jobs_and_repeats(spark, sf001, tmp_path):
    state = str(tmp_path)
    pipelines.run_sync(spark, sf001, "sync_attendance", state_dir=state, as_of=dt.datetime(2021, 6, 30))
    earlier = pipelines.read_errors(spark, state).count()
    for _ in range(2):
        pipelines.run_bootstrap(spark, sf001, state_dir=state)
    recorded.hub_quarantine(spark, sf001, state)
    errors = pipelines.read_errors(spark, state)
    by_job = {r["job"]: r["count"] for r in errors.groupBy("job").count().collect()}
    assert by_job["sync_attendance"] == earlier > 0
    checks = Inputs(spark, sf001).checks()
    assert by_job["hub_quarantine"] == checks.count() > 0
    assert by_job.get("bootstrap_roster", 0) == checks.where("stage = 'set up'").where(F.col("reason").isin(*config.GEO_CHECKS)).count()


def test_shared_folder_must_be_named():
    class Unset:
        """A session without the setting or a checkpoint folder."""

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Unset)
