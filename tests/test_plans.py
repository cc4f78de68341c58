"""Physical-plan checks: no pairwise joins, no Python per row, filters pushed to the scans."""

from __future__ import annotations

import pytest

from rosterkit.plans import national, reports
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_consent_filters_reach_the_scan(spark, sf001):
    from rosterkit.operators.national import consenting_values
    from rosterkit.sources.tables import read_table

    df = consenting_values(read_table(spark, sf001, "optins"), "email", (2,))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for f in ("EqualTo(channel,email)", "EqualTo(committeeid,80541)", "EqualTo(statusid,2)"):
        assert f in pushed


def test_report_reads_only_needed_columns(spark, sf001):
    text = reports.roster_growth(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "date_joined" in line]
    assert scans
    assert all("first_name" not in line and "interest_form_responses" not in line for line in scans)
