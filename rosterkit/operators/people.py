"""People behind contact records: records that share an email or phone, directly or through others.

Records are never compared with each other.  An email, a phone and a national contact id are
nodes of a graph, and a record only links the nodes that it names.  A number that a million
records share is one node with at most as many links as there are emails beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import scalars as fx
from rosterkit.session import stored

# A node is text: its kind, then its value.  Emails sort before phones and phones before ids,
# so the smallest node of a person is its first email, or else its first phone.
EMAIL, PHONE, CONTACT = "e", "p", "v"
PHONE_DIGITS = 10


def email_node(email: str | Column) -> Column:
    """Node of an email without outer spaces and with A-Z in lower case; null for blank ones."""
    plain = fx.ascii_lower(F.trim(fx.col(email)))
    return F.when(plain != "", F.concat(F.lit(EMAIL), plain))


def phone_node(phone: str | Column) -> Column:
    """Node of a phone's last ten digits; null when it has fewer."""
    digits = fx.normalize_phone(phone)
    return F.when(F.length(digits) == PHONE_DIGITS, F.concat(F.lit(PHONE), digits))


def contact_node(vanid: str | Column) -> Column:
    """Node of a national contact id; null stays null."""
    return F.concat(F.lit(CONTACT), fx.col(vanid).cast("string"))


def link(a: Column, b: Column | None = None) -> list[Column]:
    return [a.alias("a"), (F.lit(None).cast("string") if b is None else b).alias("b")]


def contact_links(records: list[DataFrame], emails: DataFrame, phones: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct links ``a``, ``b`` between nodes; ``b`` is null for a node that stands alone.

    ``records`` have ``email`` and ``phone``, the other tables a ``vanid`` with one of both, or with
    the ``dupvanid`` that it replaces.
    """
    parts = [r.select(*link(email_node("email"), phone_node("phone"))) for r in records]
    parts += [
        emails.select(*link(email_node("email"), contact_node("vanid"))),
        phones.select(*link(phone_node("phone"), contact_node("vanid"))),
        merged.select(*link(contact_node("vanid"), contact_node("dupvanid"))),
    ]
    either = F.coalesce("a", "b")
    return (
        reduce(DataFrame.unionByName, parts).where(either.isNotNull())
        .select(either.alias("a"), F.when(F.col("a").isNotNull(), F.col("b")).alias("b")).distinct()
    )


def split_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` whose larger end ``a`` has no other link, and all others."""
    single = edges.groupBy("a").agg(F.count("*").alias("links")).where("links = 1").select("a")
    leaves = single.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_anti").withColumn("leaf", F.lit(True))
    marked = stored(edges.join(leaves, "a", "left"))
    return marked.where("leaf").drop("leaf"), marked.where("leaf IS NULL").drop("leaf")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for all nodes of ``links``.

    Nodes with a single link to a smaller node are set aside first: they share that node's root.
    Each step then moves every remaining node's larger neighbours to its smallest neighbour, then all
    its smaller neighbours, and sets aside what hangs by one link now.  So only what is not settled is
    worked on again.  No step adds links, and the number of steps grows with the logarithm of
    the longest chain.  Smallest neighbours are found by grouped minima, which are reduced
    before they are shuffled, so a node with very many links does not end up in one task.
    """
    apart = F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    edges = stored(links.where(apart).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    leaves, edges = split_leaves(edges)
    aside = [leaves]
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        moved = stored(edges.join(lowest, "b").select("a", F.least("b", "low").alias("b")).distinct())
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        smaller = moved.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        leaves, edges = split_leaves(stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct()))
        aside.append(leaves)
    # Back from the last nodes set aside to the first: each takes the root of the node it hung by.
    roots = aside.pop().select(F.col("a").alias("node"), F.col("b").alias("root"))
    while aside:
        known = roots.select(F.col("node").alias("b"), "root")
        hung = aside.pop().join(known, "b", "left").select(F.col("a").alias("node"), F.coalesce("root", "b").alias("root"))
        roots = stored(roots.unionByName(hung))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def people(roots: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per person from nodes with their ``root``; ``listed`` has ``hub`` and ``node`` of roster rows."""

    def own(kind: str, kind_type: str = "string") -> Column:
        values = F.collect_list(F.when(F.left("node", F.lit(1)) == kind, F.substr("node", F.lit(2))))
        return F.sort_array(values.cast(f"array<{kind_type}>"))

    found = roots.where(F.left("root", F.lit(1)) != CONTACT)
    hubs = found.join(listed.distinct(), "node").select("root", "hub").distinct()
    hubs = hubs.groupBy("root").agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
    values = found.groupBy("root").agg(
        own(EMAIL).alias("emails"), own(PHONE).alias("phones"), own(CONTACT, "bigint").alias("vanids")
    )
    return values.join(hubs, "root", "left").select(
        F.substr("root", F.lit(2)).alias("person"), "emails", "phones", "vanids",
        F.coalesce("hubs", F.array().cast("array<string>")).alias("hubs"),
    )
