"""Scalar Column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation; none evaluates Python per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit import config

# Sheet times: the first 19 characters read as month/day/year hour:minute:second.
# Month, day and hour may lack a leading zero; minutes and seconds may not.
SHEET_TIME_PATTERN = "M/d/yyyy H:mm:ss"
SHEET_TIME_OUTPUT = "MM/dd/yyyy HH:mm:ss"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null or the empty string."""
    c = col(c)
    return c.isNull() | (c == "")


def blank_to_null(c: str | Column) -> Column:
    """The text itself, or null when it is blank."""
    c = col(c)
    return F.when(c != "", c)


def parse_sheet_time(c: str | Column) -> Column:
    """Sheet time text to TIMESTAMP_NTZ (UTC wall clock); null when invalid."""
    parsed = F.try_to_timestamp(F.left(col(c), F.lit(19)), F.lit(SHEET_TIME_PATTERN))
    return parsed.cast("timestamp_ntz")


def format_sheet_time(c: str | Column) -> Column:
    """TIMESTAMP_NTZ to sheet time text ``MM/dd/yyyy HH:mm:ss``."""
    return F.date_format(col(c), SHEET_TIME_OUTPUT)


def strip_space(c: str | Column) -> Column:
    """The text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_whole_number(c: str | Column, type_name: str = "bigint") -> Column:
    """White-space-trimmed text read as a whole number with optional sign; null otherwise
    (also when it does not fit ``type_name``)."""
    t = strip_space(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def parse_decimal(c: str | Column) -> Column:
    """White-space-trimmed text read as a decimal number (DOUBLE); null otherwise."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def parse_iso_date(c: str | Column) -> Column:
    """Text of the form yyyy-mm-dd as a DATE; null otherwise."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def normalize_phone(c: str | Column) -> Column:
    """Digits only, then the last 10 of them; '' for null or digit-free text."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.coalesce(F.right(digits, F.lit(10)), F.lit(""))


def normalize_zip(c: str | Column) -> Column:
    """Digits only, then the first 5 of them; '' for null or digit-free text."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.coalesce(F.left(digits, F.lit(5)), F.lit(""))


def source_time_to_utc(c: str | Column, hours: int = config.SOURCE_UTC_OFFSET_HOURS) -> Column:
    """National source times are EST all year; shift them to UTC."""
    return col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date | dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def days_since(c: str | Column, as_of: dt.datetime) -> Column:
    """Calendar days from the date of ``c`` to the date of ``as_of``; negative for future dates."""
    return F.datediff(date_literal(as_of), F.to_date(col(c)))


def host_matches(creator: str | Column, hub_email: str | Column) -> Column:
    """Case-insensitive host email match; no trimming, no wildcards."""
    return F.lower(col(creator)) == F.lower(col(hub_email))


def clip_text(c: str | Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.left(col(c), F.lit(n))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(col(c), upper, upper.lower())


def person_payload(first: Column, last: Column, email: Column, phone: Column, zip5: Column) -> Column:
    """JSON text of the CRM person record.

    ``phone`` and ``zip5`` must already be normalised.  ``phones`` is left out when the phone
    is empty; ``addresses`` is always present; ``isSubscribed`` is the string "true".
    Null names, email or zip are written as empty strings.
    """
    blank = F.lit("")
    record = F.struct(
        F.coalesce(first, blank).alias("firstName"),
        F.coalesce(last, blank).alias("lastName"),
        F.array(
            F.struct(F.coalesce(email, blank).alias("email"), F.lit("true").alias("isSubscribed"))
        ).alias("emails"),
        F.array(F.struct(F.coalesce(zip5, blank).alias("zipOrPostalCode"))).alias("addresses"),
        F.when(F.coalesce(phone, blank) != "", F.array(F.struct(phone.alias("phoneNumber")))).alias(
            "phones"
        ),
    )
    return F.to_json(record)
