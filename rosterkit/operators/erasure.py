"""Erasing people from every table that holds contact data.

Rows are linked by what names a person or a message to one: emails, contact ids, user ids, letters and
deliveries.  Whoever a request reaches over such links is erased everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators.people import connected
from rosterkit.session import stored

# Status of an opt-in row by which somebody asks to be forgotten.
ERASE_STATUS = 0

# The columns of each table that link its rows, by kind of value.
LINKS = {
    "roster": {"email": ["email"]},
    "responses": {"email": ["email"]},
    "participations": {"email": ["user__email_address"], "user": ["user_id"]},
    "contacts": {"person": ["vanid"]},
    "addresses": {"person": ["vanid"]},
    "emails": {"email": ["email"], "person": ["vanid"]},
    "phones": {"person": ["vanid"]},
    "optins": {"email": ["value"]},
    "merged_contacts": {"person": ["vanid", "dupvanid"]},
    "dead_letters": {"email": ["email"], "letter": ["letter_id"], "delivery": ["delivery_id"]},
    "retry_deliveries": {"email": ["email"], "letter": ["letter_id"], "delivery": ["delivery_id"]},
}


def comparable_email(email: str) -> Column:
    """An email as it is compared: A-Z in lower case, ' at ' read as '@', no outer spaces; null if blank."""
    return fx.blank_to_null(F.trim(F.replace(fx.ascii_lower(email), F.lit(" at "), F.lit("@"))))


def nodes(table: str) -> Column:
    """Array of the values that link a row of ``table``, each with its kind."""
    found = []
    for kind, columns in LINKS[table].items():
        for column in columns:
            value = comparable_email(column) if kind == "email" else F.col(column).cast("string")
            if table == "optins":
                value = F.when(F.col("channel") == "email", value)
            found.append(F.concat(F.lit(f"{kind} "), value))
    return F.array_compact(F.array(*found))


def reached(tables: dict[str, DataFrame]) -> DataFrame:
    """``node``: every linking value that belongs to somebody who asked to be erased."""
    rows = reduce(DataFrame.union, (df.select(nodes(name).alias("own")) for name, df in tables.items()))
    # A row's first value is linked to each of them.
    links = stored(rows.where(F.size("own") > 0).select(
        F.col("own")[0].alias("a"), F.explode("own").alias("b")
    ).distinct())
    asked = tables["optins"].where(
        (F.col("channel") == "email") & (F.col("statusid") == ERASE_STATUS) & (F.col("committeeid") == config.NATIONAL_COMMITTEE)
    ).select(F.get(nodes("optins"), F.lit(0)).alias("node")).distinct()
    roots = stored(connected(links))
    return roots.join(roots.join(asked, "node").select("root").distinct(), "root").select("node")


def erase(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """Every table without the rows that hold a value of ``gone``; rows without any value stay.

    Consent for a phone goes when no remaining contact has that phone.
    """

    def split(name: str, how: str) -> DataFrame:
        rows = tables[name].withColumn("_node", F.get(nodes(name), F.lit(0)))
        return rows.join(gone, F.col("_node") == F.col("node"), how).select(tables[name].columns)

    left = {name: split(name, "left_anti") for name in tables}
    lost = split("phones", "left_semi").select("phone").distinct().join(left["phones"], "phone", "left_anti")
    consent = (F.col("channel") == "phone") & (F.col("value") == F.col("phone"))
    left["optins"] = left["optins"].join(lost, consent, "left_anti")
    return left
