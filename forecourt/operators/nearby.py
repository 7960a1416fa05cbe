"""Comparing stations with those around them.

Stations are put into grid cells at least as wide as the search distance, so
whatever is near a station lies in its cell or one of the eight around it.  The
join is on cells; exact distances are checked within them.  Stations that share
a position, as with a default for missing coordinates, are combined first, so
a crowded position costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.stations import STATION, by_station, current_prices
from forecourt.schema import GRADES

EARTH_KM = 6371.0
#: Where stations can be: the British Isles without the outliers that faulty coordinates give.
LATITUDES = (49.8, 60.9)
LONGITUDES = (-8.7, 1.8)


def positions(snapshots: DataFrame) -> DataFrame:
    """Each station's latest plausible position; of several on a day, the smallest."""
    known = by_station(snapshots).filter(F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES))
    latest = F.max(F.struct("Dateofoccurance", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west")))
    return known.groupBy(*STATION).agg(latest.alias("_p")).select(
        *STATION, (-F.col("_p.south")).alias("latitude"), (-F.col("_p.west")).alias("longitude"))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    north, east = (F.radians(F.col(b) - F.col(a)) / 2 for a, b in ((lat1, lat2), (lon1, lon2)))
    a = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cells(km: float) -> tuple[Column, Column]:
    """Grid row and column; both sides of a cell are longer than ``km`` at every latitude in use."""
    angle = km / EARTH_KM * 1.01
    height = math.degrees(angle)
    width = math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(LATITUDES[1] + height)))))
    return F.floor(F.col("latitude") / height), F.floor(F.col("longitude") / width)


def cheapest_nearby(snapshots: DataFrame, km: float = 5.0, max_age_days: int = 6) -> DataFrame:
    """Each station's current prices beside the cheapest of other feeds' stations within ``km``.

    Stations whose last day lies more than ``max_age_days`` before the latest
    of all, or that have no plausible position, neither appear nor count.
    """
    newest = snapshots.agg(F.max("Dateofoccurance")).first()[0]
    current = current_prices(snapshots).filter(F.col("last_date") >= F.date_sub(F.lit(newest), max_age_days))
    active = current.select(*STATION, *GRADES).join(positions(snapshots), STATION)

    row, column = _cells(km)
    here = ["latitude", "longitude", "feed"]
    offers = active.groupBy(*here).agg(
        *[F.count(g).alias(f"n_{g}") for g in GRADES],
        *[F.min(F.when(F.col(g).isNotNull(), F.struct(F.col(g).alias("price"), "feed", "site_id"))).alias(f"min_{g}") for g in GRADES],
    ).withColumns({"_row": row, "_column": column})
    around = F.array(*[F.struct((F.col("_row") + i).alias("_row"), (F.col("_column") + j).alias("_column"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1)])
    rivals = offers.withColumn("_cell", F.explode(around)).select(
        "_cell.*", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("feed").alias("_feed"),
        *[f"{c}_{g}" for c in ("n", "min") for g in GRADES])
    near = offers.select(*here, "_row", "_column").join(rivals, ["_row", "_column"]).filter(
        (F.col("feed") != F.col("_feed")) & (distance_km("latitude", "longitude", "_lat", "_lon") <= km))
    best = near.groupBy(*here).agg(*[F.sum(f"n_{g}").alias(f"n_{g}") for g in GRADES],
                                   *[F.min(f"min_{g}").alias(f"min_{g}") for g in GRADES])

    graded = active.join(best, here, "left").select(*STATION, F.explode(F.array(*[
        F.struct(F.lit(g).alias("grade"), F.col(g).alias("price"),
                 F.coalesce(f"n_{g}", F.lit(0)).cast("long").alias("n_rivals"), F.col(f"min_{g}").alias("_min"))
        for g in GRADES])).alias("_g")).select(*STATION, "_g.*").filter(F.col("price").isNotNull())
    return graded.select(
        *STATION, "grade", "price", "n_rivals", F.col("_min.price").alias("min_price"),
        F.col("_min.feed").alias("rival_feed"), F.col("_min.site_id").alias("rival_site_id"),
        (F.col("price") - F.col("_min.price")).alias("gap"))
