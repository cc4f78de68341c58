"""One row per person on each roster, where emails differ only in case or outer spaces."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.sources.roster import METRIC_COLUMNS, conform_roster


def merge_same_people(roster: DataFrame) -> DataFrame:
    """The typed roster with duplicates of one hub merged into the first of their rows.

    The six event metrics come together from the first row that has any; ``extra`` holds the
    cells of all rows in sheet order; every other column takes its first value that is not null.
    Rows without an email, or with spaces only, stay as they are.
    """
    person = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    nobody = F.coalesce(person, F.lit("")) == ""
    plain = [c for c in roster.columns if c not in ("hub", "row_seq", "extra", *METRIC_COLUMNS)]
    metrics = F.struct(*METRIC_COLUMNS)
    cells = F.when(F.size("extra") > 0, F.struct("row_seq", "extra"))
    merged = (
        roster.withColumns({"_person": person, "_alone": F.when(nobody, F.col("row_seq"))})
        .groupBy("hub", "_person", "_alone")
        .agg(
            *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_seq"))).alias(c) for c in plain],
            F.coalesce(
                F.min_by(metrics, F.when(F.col("total_signups").isNotNull(), F.col("row_seq"))),
                F.min_by(metrics, "row_seq"),
            ).alias("_metrics"),
            F.array_sort(F.collect_list(cells)).alias("_cells"),
            F.min("row_seq").alias("row_seq"),
        )
    )
    return conform_roster(
        merged.select("*", "_metrics.*"), extra=F.flatten(F.transform("_cells", lambda c: c["extra"]))
    )
