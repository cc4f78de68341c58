"""Correcting failed CRM contacts from what their hub's roster knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import scalars as fx

PHONE_DIGITS = 10
ZIP_DIGITS = 5


def _person(email: str) -> Column:
    """An email as it is looked up: no outer spaces, A-Z in lower case; null when empty."""
    return fx.blank_to_null(fx.ascii_lower(F.trim(email)))


def correct_letters(letters: DataFrame, roster: DataFrame) -> DataFrame:
    """``letters`` with mended email, phone and zip, and whether the CRM can take them (``sendable``).

    A phone that lost its first digits is completed from the first roster row of the same hub and email
    whose phone ends with what is left; a missing zip comes from there too.  What nobody knows becomes
    empty.  Roster phones are listed under each of their endings, so letters find theirs by equality
    and a shared email never pairs all its letters with all its roster rows.
    """
    text = {name: F.coalesce(F.col(name), F.lit("")) for name in ("first", "last")}
    email = F.trim(F.replace(F.coalesce("email", F.lit("")), F.lit(" at "), F.lit("@")))
    todo = letters.withColumns({
        **text, "email": email, "phone": fx.normalize_phone("phone"), "zip": fx.normalize_zip("zip"),
    }).withColumn("person", _person("email"))
    helpers = roster.select(
        "hub", _person("email").alias("person"), "row_seq", fx.normalize_phone("phone").alias("known_phone"),
        fx.normalize_zip("zipcode").alias("known_zip"),
    ).join(todo.select("hub", "person").distinct(), ["hub", "person"], "left_semi")
    endings = F.transform(F.sequence(F.lit(0), F.lit(PHONE_DIGITS - 1)), lambda n: F.right("known_phone", n))
    phones = (
        helpers.where(F.length("known_phone") == PHONE_DIGITS)
        .select("hub", "person", F.explode(endings).alias("phone"), "known_phone", "row_seq")
        .groupBy("hub", "person", "phone").agg(F.min_by("known_phone", "row_seq").alias("known_phone"))
    )
    zips = helpers.where(F.length("known_zip") == ZIP_DIGITS).groupBy("hub", "person").agg(
        F.min_by("known_zip", "row_seq").alias("known_zip")
    )
    phone = F.when(F.length("phone") == PHONE_DIGITS, F.col("phone")).otherwise(F.coalesce("known_phone", F.lit("")))
    # Zips typed into a sheet lose their leading zeros.
    zip5 = F.when(F.length("zip") >= 3, F.lpad("zip", ZIP_DIGITS, "0")).otherwise(F.coalesce("known_zip", F.lit("")))
    return (
        todo.join(phones, ["hub", "person", "phone"], "left").join(zips, ["hub", "person"], "left")
        .withColumns({"phone": phone, "zip": zip5, "sendable": F.col("email").rlike(r"\A[^@]+@[^@]+\z")})
        .select(*letters.columns, "sendable")
    )
