"""Steps that must not shuffle whole rosters for a small table beside them."""

import datetime as dt

from rosterkit.operators import national
from rosterkit.plans.inputs import Inputs
from rosterkit.sources import sheets, sinks
from tables import hub, roster_row, write_tables


def shuffles(df) -> int:
    """Exchanges of the plan that move rows between tasks, for tables too large to broadcast unasked."""
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def scans(df, column: str) -> int:
    """How often the plan reads a table that has ``column``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in x and f"{column}#" in x.split("Relation [")[1] for x in plan.splitlines())


def test_sheets_are_parsed_once_and_their_rosters_read_once_for_added_columns(spark, tmp_path):
    rows = [roster_row("A", 1, "a1@example.org", extra=[{"header": "Team", "value": "x"}, {"header": None, "value": None}]),
            roster_row("A", 2, None, extra=None), roster_row("B", 1, "b1@example.org", extra=[])]
    roster = Inputs(spark, write_tables(spark, {"roster": rows})).tables.roster
    added = sheets._added_columns(roster)
    assert scans(added, "row_seq") == 1
    assert {r["hub"]: [tuple(c) for c in r["added"]] for r in added.collect()} == {"A": [(0, "Team"), (1, "")], "B": []}
    sheets.write_roster_sheets(roster, f"{tmp_path}/sheets")
    read = sheets.roster_sheets(spark, f"{tmp_path}/sheets")
    assert "csv" not in read._jdf.queryExecution().optimizedPlan().toString()
    assert "FileScan csv" not in read._jdf.queryExecution().executedPlan().toString()
    back = [(r["hub"], r["row_seq"], [tuple(c) for c in r["extra"]]) for r in read.orderBy("hub", "row_seq").collect()]
    assert back == [("A", 4, [("Team", "x"), ("", "")]), ("A", 5, []), ("B", 4, [])]


def test_a_written_roster_is_whole_and_sorted_in_each_file(spark, tmp_path):
    folder = write_tables(spark, {"roster": [roster_row(h, k, None) for k in range(50, 0, -1) for h in "BA"]})
    sinks.write_roster(Inputs(spark, folder).roster.repartition(3, "row_seq"), f"{tmp_path}/roster")
    rows = sinks.read_roster(spark, f"{tmp_path}/roster").selectExpr("_metadata.file_name f", "hub", "row_seq").collect()
    files = {r["f"]: [(x["hub"], x["row_seq"]) for x in rows if x["f"] == r["f"]] for r in rows}
    assert len(rows) == 100 and all(keys == sorted(keys) for keys in files.values())
