"""Typed views of the sheet-shaped tables: the roster and the hub registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.functions import scalars as fx
from rosterkit.sources.tables import EXTRA_CELL

# Typed roster, in sheet column order, with `hub` and `row_seq` in front.
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("hub", T.StringType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date_joined", T.TimestampNTZType()),
        T.StructField("total_signups", T.LongType()),
        T.StructField("total_attendances", T.LongType()),
        T.StructField("first_signup", T.DateType()),
        T.StructField("first_attendance", T.DateType()),
        T.StructField("days_since_last_signup", T.IntegerType()),
        T.StructField("days_since_last_attendance", T.IntegerType()),
        T.StructField("interest_form_responses", T.StringType()),
        T.StructField("data_entry_data", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("date_claimed", T.TimestampNTZType()),
        T.StructField("extra", T.ArrayType(EXTRA_CELL, True)),
    ]
)
ROSTER_COLUMNS = [f.name for f in ROSTER_SCHEMA.fields]
METRIC_COLUMNS = [
    "total_signups",
    "total_attendances",
    "first_signup",
    "first_attendance",
    "days_since_last_signup",
    "days_since_last_attendance",
]

_TEXT_COLUMNS = [
    "first_name", "last_name", "email", "phone", "status", "interest_form_responses",
    "data_entry_data", "zipcode", "source",
]


def roster_scan(raw: DataFrame) -> DataFrame:
    """Type the sheet-shaped roster: blanks become null, sheet times and numbers are parsed.

    Text cells are kept as stored (no trimming, no case change); invalid times and numbers
    become null rather than failing the job.
    """
    typed: dict[str, Column] = {c: fx.blank_to_null(c) for c in _TEXT_COLUMNS}
    typed.update(
        date_joined=fx.parse_sheet_time("date_joined"),
        date_claimed=fx.parse_sheet_time("date_claimed"),
        total_signups=fx.parse_whole_number("total_signups", "bigint"),
        total_attendances=fx.parse_whole_number("total_attendances", "bigint"),
        days_since_last_signup=fx.parse_whole_number("days_since_last_signup", "int"),
        days_since_last_attendance=fx.parse_whole_number("days_since_last_attendance", "int"),
        birthyear=fx.parse_whole_number("birthyear", "int"),
        first_signup=fx.parse_iso_date("first_signup"),
        first_attendance=fx.parse_iso_date("first_attendance"),
    )
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in ROSTER_COLUMNS])


def conform_roster(df: DataFrame, keep: tuple[str, ...] = (), **values: Column) -> DataFrame:
    """Align any feed to the typed roster's columns and order.

    Columns come from ``values`` first, then from ``df`` by name; missing ones are typed nulls.
    Helper columns of ``df`` are dropped, except those in ``keep``, which follow the roster's.
    """
    present = set(df.columns)
    out = []
    for field in ROSTER_SCHEMA.fields:
        if field.name in values:
            expr = values[field.name]
        elif field.name in present:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*out, *keep)


def hub_config(hubs: DataFrame) -> DataFrame:
    """Hub registry with parsed settings.

    ``search_radius`` is a decimal number of miles, the thresholds whole numbers; unreadable
    settings become null and are reported by the hub checks instead of failing the run.
    """
    return hubs.select(
        "hub",
        "hub_email",
        "zipcode",
        fx.parse_decimal("search_radius").alias("search_radius"),
        fx.parse_whole_number("inactivity_threshold", "int").alias("inactivity_threshold"),
        fx.parse_whole_number("event_threshold", "int").alias("event_threshold"),
        "stage",
    )
