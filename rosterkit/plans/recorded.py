"""Jobs that keep what they did: each writes its tables and returns them.

The functions of the same names in the other modules only compute.  These also carry out a
job's lasting steps.  New rosters and registries go to a folder of the run.  What outlasts a run
goes to the standing folder ``state_dir``: the error log, the checkpoints that bound the next CRM
export, the snapshot and the unrestricted list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.plans import attendance, crm, national, pipelines, reports, responses
from rosterkit.plans.inputs import Inputs
from rosterkit.session import run_dir, state_dir
from rosterkit.sources import sinks


def _write(df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return sinks.read_table(df.sparkSession, path, df.schema)


def _sync(spark: SparkSession, data_dir: str, job: str, state: str) -> tuple[DataFrame, pipelines.StepResult]:
    """Run one sync: the rosters or appended rows that it wrote, and the step they came from."""
    folder, inputs = run_dir(spark, job), Inputs(spark, data_dir)
    if job == responses.JOB:
        inputs.share_digests()  # for the rosters and for the unrestricted list
    step = pipelines.STEPS[job](inputs, inputs.roster, inputs.as_of)
    sinks.write_roster(step.added if job in pipelines.APPENDING else step.roster, f"{folder}/roster")
    pipelines.log_errors(step.failed, job, inputs.as_of, state)
    if job == responses.JOB:
        pipelines.write_unrestricted(inputs, inputs.as_of, state)
    return sinks.read_roster(spark, f"{folder}/roster"), step


def sync_attendance(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """New rosters of the hubs that the attendance sync processes; skipped hubs are logged."""
    roster, step = _sync(spark, data_dir, attendance.JOB, state or state_dir(spark))
    return roster.join(step.processed, "hub", "left_semi")


def sync_responses(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """New rosters of scheduled hubs after the response sync, which also writes the unrestricted list."""
    roster, step = _sync(spark, data_dir, responses.JOB, state or state_dir(spark))
    return roster.join(step.processed, "hub", "left_semi")


def sync_national(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Rows that the national sync appends to the rosters, as written; skipped hubs are logged."""
    return _sync(spark, data_dir, national.JOB, state or state_dir(spark))[0]


def promote_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub stages of the registry written after a bootstrap run, which keeps all settings."""
    registry = pipelines.promoted_registry(Inputs(spark, data_dir))
    return _write(registry, f"{run_dir(spark, 'promote_hubs')}/hubs").select("hub", "stage", "moved")


def hub_quarantine(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every failed hub check, logged as one error row each."""
    inputs = Inputs(spark, data_dir)
    failed = _write(inputs.checks(), f"{run_dir(spark, 'hub_quarantine')}/checks")
    pipelines.log_errors(failed, "hub_quarantine", inputs.as_of, state or state_dir(spark))
    return failed


def national_contacts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Eligible national contacts of every hub; hubs that fail a check are logged."""
    inputs = Inputs(spark, data_dir)
    failed = inputs.geo_checks.where(F.col("reason").isin(*config.GEO_CHECKS))
    pipelines.log_errors(failed, "national_contacts", inputs.as_of, state or state_dir(spark))
    return _write(national.national_contacts(spark, data_dir), f"{run_dir(spark, 'national_contacts')}/contacts")


def next_checkpoints(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Checkpoints of a CRM export run, appended to the log that bounds the next export."""
    rows = _write(crm.next_checkpoints(spark, data_dir), f"{run_dir(spark, 'next_checkpoints')}/checkpoints")
    crm.add_checkpoints(rows, state or state_dir(spark), config.AS_OF)
    return rows


def unrestricted_view(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The written list of every form and data-entry person of scheduled hubs."""
    people = responses.unrestricted_view(spark, data_dir)
    return sinks.replace_table(people, f"{state or state_dir(spark)}/unrestricted")


def snapshot_members(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The warehouse snapshot after replacing it, with a report of phones that are too long."""
    return pipelines.replace_snapshot(reports.snapshot_members(spark, data_dir), state or state_dir(spark))
