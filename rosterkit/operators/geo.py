"""Hub territories: every zip within a hub's search radius, and the addresses inside it.

A bare distance predicate between hubs and zips plans as a nested-loop join.  Instead both
sides are mapped onto a latitude/longitude grid and joined on the grid cell (an equi-join),
and the exact great-circle distance is only evaluated for zips in the cells a hub's
bounding box touches.

The grid has several levels of cell size.  Each hub uses the level whose cells are just
large enough that its bounding box spans a few cells, so a hub with a 5-mile radius and a
hub with a 5000-mile radius both generate a handful of cells, and each zip is present once
per level.  The cell table is therefore bounded by (hubs x a few cells) and
(zips x levels), whatever the radii.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config

# Grid cell sizes in degrees: 1/8, 1/4, ... 256 (the last covers the globe in one row).
GRID_LEVELS = [0.125 * 2**k for k in range(12)]
# A hub uses the smallest cell size whose cells its bounding box spans at most this many
# times per axis.
CELLS_PER_AXIS = 4
# Widens bounding boxes so floating-point rounding never loses a zip on the boundary.
BOX_MARGIN_DEG = 1e-6


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = config.EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _level_cells(size: float) -> tuple[int, int]:
    """(rows, columns) of the grid with cells of ``size`` degrees."""
    return math.ceil(180 / size), math.ceil(360 / size)


def _cell_row(lat: Column, size: float) -> Column:
    rows, _ = _level_cells(size)
    return F.least(F.greatest(F.floor((lat + 90) / size), F.lit(0)), F.lit(rows - 1)).cast("int")


def _cell_col(lon: Column, size: float) -> Column:
    _, cols = _level_cells(size)
    return F.pmod(F.floor((lon + 180) / size).cast("int"), F.lit(cols))


def zip_cells(zip_centroids: DataFrame) -> DataFrame:
    """(level, cy, cx, zip, lat, lon): each zip's cell at every grid level."""
    per_level = F.array(
        *[
            F.struct(
                F.lit(i).alias("level"),
                _cell_row(F.col("lat"), size).alias("cy"),
                _cell_col(F.col("lon"), size).alias("cx"),
            )
            for i, size in enumerate(GRID_LEVELS)
        ]
    )
    return zip_centroids.select("zip", "lat", "lon", F.inline(per_level))


def hub_cells(centres: DataFrame) -> DataFrame:
    """(hub, level, cy, cx, lat, lon, search_radius): the cells a hub's bounding box touches.

    ``centres`` has hub, lat, lon (the centre zip's centroid) and search_radius in miles.
    The bounding box is exact for a spherical cap: latitude +- r/R, and longitude
    +- asin(sin(r/R) / cos(lat)) unless the cap reaches a pole, when every longitude counts.
    Each quantity is its own column, so later expressions refer to it instead of repeating it.
    """
    c = F.col
    half_width = F.coalesce(F.try_divide(F.sin(c("ang")), F.cos(F.radians("lat"))), F.lit(1.0))
    box = (
        centres.select("hub", "lat", "lon", "search_radius",
                       (c("search_radius") / F.lit(config.EARTH_RADIUS_MILES)).alias("ang"))
        .select("*",
                (F.degrees(F.radians("lat") - c("ang")) - BOX_MARGIN_DEG).alias("lat_lo"),
                (F.degrees(F.radians("lat") + c("ang")) + BOX_MARGIN_DEG).alias("lat_hi"),
                (F.degrees(F.asin(F.least(F.lit(1.0), half_width))) + BOX_MARGIN_DEG).alias("dlon"))
        .select("*",
                ((c("lat_lo") <= -90) | (c("lat_hi") >= 90) | (c("ang") >= F.lit(math.pi / 2))
                 | (c("dlon") >= 180)).alias("full_lon"))
        .select("*",
                F.greatest(
                    F.least(c("lat_hi"), F.lit(90.0)) - F.greatest(c("lat_lo"), F.lit(-90.0)),
                    F.when(c("full_lon"), F.lit(360.0)).otherwise(2 * c("dlon")),
                ).alias("span"))
    )
    # Smallest level whose cells the box spans at most CELLS_PER_AXIS times.
    level = F.coalesce(
        *[F.when(c("span") <= CELLS_PER_AXIS * size, F.lit(i)) for i, size in enumerate(GRID_LEVELS)],
        F.lit(len(GRID_LEVELS) - 1),
    )
    sizes = F.array(*[F.lit(s) for s in GRID_LEVELS])
    sized = box.select(
        "hub", "lat", "lon", "search_radius", "lat_lo", "lat_hi", "full_lon", "dlon", level.alias("level"),
    ).select(
        "*",
        F.element_at(sizes, c("level") + 1).alias("size"),
        F.when(c("full_lon"), F.lit(-180.0)).otherwise(c("lon") - c("dlon")).alias("lon_lo"),
        F.when(c("full_lon"), F.lit(180.0 - 1e-9)).otherwise(c("lon") + c("dlon")).alias("lon_hi"),
    ).select(
        "*",
        F.ceil(F.lit(180.0) / c("size")).cast("int").alias("rows"),
        F.ceil(F.lit(360.0) / c("size")).cast("int").alias("cols"),
    )

    def row_of(lat: Column) -> Column:
        return F.least(F.greatest(F.floor((lat + 90) / c("size")), F.lit(0)), c("rows") - 1).cast("int")

    col_lo = F.floor((c("lon_lo") + 180) / c("size")).cast("int")
    # At most `cols` distinct columns; wrap-around across the date line via pmod.
    col_hi = F.least(F.floor((c("lon_hi") + 180) / c("size")).cast("int"), col_lo + c("cols") - 1)
    return (
        sized.select("*", F.explode(F.sequence(row_of(c("lat_lo")), row_of(c("lat_hi")))).alias("cy"))
        .select("*", F.explode(F.sequence(col_lo, col_hi)).alias("_c"))
        .select("hub", "level", "cy", F.pmod(c("_c"), c("cols")).alias("cx"), "lat", "lon", "search_radius")
        .dropDuplicates(["hub", "level", "cy", "cx"])
    )


def hub_centres(cfg: DataFrame, zip_centroids: DataFrame) -> DataFrame:
    """(hub, lat, lon, search_radius) for hubs whose centre zip is a known centroid zip."""
    centroids = zip_centroids.select(F.col("zip").alias("zipcode"), "lat", "lon")
    return cfg.join(centroids, "zipcode").select("hub", "lat", "lon", "search_radius")


def zip_radius(cfg: DataFrame, zip_centroids: DataFrame) -> DataFrame:
    """(hub, zip, distance_miles) for every centroid zip within each hub's radius.

    ``cfg`` must hold only hubs that passed the zip and radius checks.  Distances are
    haversine on the centroids; a zip exactly on the radius is inside.
    """
    cells = hub_cells(hub_centres(cfg, zip_centroids))
    zips = zip_cells(zip_centroids).withColumnsRenamed({"lat": "zlat", "lon": "zlon"})
    distance = haversine_miles(F.col("lat"), F.col("lon"), F.col("zlat"), F.col("zlon"))
    return (
        cells.join(zips, ["level", "cy", "cx"])
        .select("hub", "zip", distance.alias("distance_miles"), "search_radius")
        .where(F.col("distance_miles") <= F.col("search_radius"))
        .select("hub", "zip", "distance_miles")
    )


def territory_addresses(addresses: DataFrame, territory: DataFrame) -> DataFrame:
    """Address rows whose zip5 is one of a hub's territory zips; overlapping hubs each get it.

    Further columns of ``territory`` are carried along.  It is (hub, zip, ...), derived from the reference tables only, so its size is bounded
    by hubs x zips whatever the address volume; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and uses a sort-merge join otherwise.
    """
    more = [c for c in territory.columns if c not in ("hub", "zip", "distance_miles")]
    return addresses.join(
        territory.select(F.col("zip").alias("zip5"), "hub", *more), "zip5"
    ).select("hub", "contactsaddressid", "vanid", "zip5", "datemodified", *more)
