"""Where to found new hubs so that each reaches the most people who have none yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators import geo
from rosterkit.session import cut

PLAN_SCHEMA = "site int, zip string, people long, people_left long"


def plan_sites(people: DataFrame, zip_centroids: DataFrame, sites: int = 20, miles: float = 25.0) -> DataFrame:
    """(site, zip, people, people_left): the best places, one after another.

    ``people`` counts unreached people per zip.  Every site is the zip with the most of them within
    ``miles``, ties going to the first zip; from then on they are reached.  The plan ends early when no
    zip reaches anybody.  People move only as sums per zip, and one chosen zip per site comes to the driver.
    """
    people = cut(people.select("zip", "people"))
    # Distance is mutual: whoever lives within the radius of a site has that site within it.
    homes = people.select(F.col("zip").alias("hub"), F.col("zip").alias("zipcode"), F.lit(miles).alias("search_radius"))
    near = geo.zip_radius(homes, zip_centroids).select(F.col("hub").alias("home"), F.col("zip").alias("site"))
    reach = cut(near.join(people.withColumnRenamed("zip", "home"), "home"))
    left = people.agg(F.sum("people")).first()[0] or 0
    plan = []
    while left and len(plan) < sites:
        reached = reach.where(F.col("site").isin([zip_code for _, zip_code, _, _ in plan])).select("home").distinct()
        best = (
            reach.join(reached, "home", "left_anti").groupBy("site").agg(F.sum("people").alias("people"))
            .orderBy(F.desc("people"), "site").first()
        )
        if best is None:
            break
        left -= best.people
        plan.append((len(plan) + 1, best.site, best.people, left))
    return people.sparkSession.createDataFrame(plan, PLAN_SCHEMA)
