"""Declared schemas of the input tables and a scan that applies them.

Every input is read with its schema declared, never inferred, so a changed upstream
column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ANSWER = T.StructType(
    [
        T.StructField("pos", I, True),
        T.StructField("question", S, True),
        T.StructField("answer", S, True),
    ]
)
EXTRA_CELL = T.StructType([T.StructField("header", S, True), T.StructField("value", S, True)])

SCHEMAS: dict[str, T.StructType] = {
    # Hub registry: every settings cell is text as typed into the sheet.
    "hubs": _schema(
        ("hub", S), ("hub_email", S), ("spreadsheet_id", S), ("zipcode", S),
        ("search_radius", S), ("inactivity_threshold", S), ("event_threshold", S), ("stage", S),
    ),
    "zip_centroids": _schema(("zip", S), ("lat", T.DoubleType()), ("lon", T.DoubleType()), ("city", S)),
    "host_events": _schema(("id", L), ("title", S), ("creator__email_address", S), ("created_date", TS)),
    "participations": _schema(
        ("id", L), ("created_date", TS), ("user_id", L), ("user__given_name", S),
        ("user__family_name", S), ("user__email_address", S), ("user__phone_number", S),
        ("status", S), ("timeslot_id", L), ("event_id", L), ("attended", T.BooleanType()),
        ("start_date", TS),
    ),
    "contacts": _schema(
        ("vanid", L), ("datecreated", TS), ("firstname", S), ("lastname", S), ("dob", T.DateType())
    ),
    "addresses": _schema(("contactsaddressid", L), ("vanid", L), ("zip5", S), ("datemodified", TS)),
    "emails": _schema(("contactsemailid", L), ("vanid", L), ("email", S), ("datecreated", TS)),
    "phones": _schema(("contactsphoneid", L), ("vanid", L), ("phone", S), ("datecreated", TS)),
    "optins": _schema(("channel", S), ("value", S), ("statusid", I), ("committeeid", I)),
    "merged_contacts": _schema(("dupvanid", L), ("vanid", L)),
    # Failed CRM deliveries, and every attempt to send them again.
    "dead_letters": _schema(
        ("letter_id", L), ("date", T.DateType()), ("hub", S), ("first", S), ("last", S), ("email", S),
        ("phone", S), ("zip", S), ("error", S), ("delivery_id", L),
    ),
    "retry_deliveries": _schema(
        ("delivery_id", L), ("run_at", TS), ("letter_id", L), ("first", S), ("last", S), ("email", S),
        ("phone", S), ("zip", S), ("ok", T.BooleanType()), ("error", S),
    ),
    # Interest-form and data-entry tabs: all cells text, per-hub questions as an ordered array.
    "responses": T.StructType(
        [T.StructField(n, t, True) for n, t in (
            ("hub", S), ("channel", S), ("row_seq", L), ("date_joined", S), ("first_name", S),
            ("last_name", S), ("email", S), ("phone", S), ("zipcode", S), ("birthyear", S),
        )]
        + [T.StructField("answers", T.ArrayType(ANSWER, True), True)]
    ),
    # Roster sheets: all cells text, hub-added columns as an ordered array.
    "roster": T.StructType(
        [T.StructField("hub", S, True), T.StructField("row_seq", L, True)]
        + [T.StructField(n, S, True) for n in (
            "first_name", "last_name", "email", "phone", "status", "date_joined", "total_signups",
            "total_attendances", "first_signup", "first_attendance", "days_since_last_signup",
            "days_since_last_attendance", "interest_form_responses", "data_entry_data", "zipcode",
            "birthyear", "source", "date_claimed",
        )]
        + [T.StructField("extra", T.ArrayType(EXTRA_CELL, True), True)]
    ),
}

PARTICIPATION_COLUMNS = [f.name for f in SCHEMAS["participations"].fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table below ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder.

    ``Tables(spark, path).participations`` is a DataFrame scan; nothing is read until an
    action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
