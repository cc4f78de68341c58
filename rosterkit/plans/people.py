"""People over all hubs and sources: one nationwide list, and erasing those who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators import erasure, people
from rosterkit.session import cut, run_dir, stored
from rosterkit.sources import sinks
from rosterkit.sources.tables import Tables


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone with an email or phone in any table: all their emails, phones and national ids,
    and the hubs whose roster lists them.

    Records that share an email or phone are one person, and so are national contacts that
    were merged upstream.  ``person`` is the first of the emails, or else of the phones.
    """
    tables = Tables(spark, data_dir)
    signups = tables.participations.select(
        F.col("user__email_address").alias("email"), F.col("user__phone_number").alias("phone")
    )
    links = cut(people.contact_links(
        [tables.roster, tables.responses, signups], tables.emails, tables.phones, tables.merged_contacts
    ))
    listed = tables.roster.select("hub", F.coalesce(people.email_node("email"), people.phone_node("phone")).alias("node"))
    return people.people(cut(people.connected(links)), listed.where("node IS NOT NULL"))


def erase_people(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Erase everyone who asked to be forgotten, and count per table what went.

    Writes every table that holds contact data, without their rows, to ``target_dir``, a new folder
    by default.  The given tables are left as they are.
    """
    target = target_dir or run_dir(spark, "erase_people")
    source = Tables(spark, data_dir)
    tables = {name: getattr(source, name) for name in erasure.LINKS}
    left = erasure.erase(tables, stored(erasure.reached(tables)))
    counts = []
    for name, rows in left.items():
        sinks.write_table(rows, f"{target}/{name}.parquet")
        before, after = tables[name].count(), getattr(Tables(spark, target), name).count()
        counts.append((name, before, before - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_left long")
