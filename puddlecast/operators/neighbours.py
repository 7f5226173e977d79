"""Stations compared with their nearest neighbours.

Places are points on the unit sphere, where straight-line distance orders points
as great-circle distance does, with no special case at the poles or the date
line.  Space is cut into cubes, halved once per level.  A place starts from its
finest cube that holds enough stations: its neighbours lie no farther away than
that cube's diagonal, so only the few cubes within that reach are searched.
Crowded areas are searched in small cubes and empty ones in large cubes, and no
station is compared with all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
# The finest cubes have sides of about 6 m on the ground.
LEVELS = 22
AXES = ("x", "y", "z")
# The sphere's width is 2, so a single cube of level 0 holds it.
WIDTH = 4.0


def _has_value(mm: str = "rainfall_mm") -> Column:
    return F.col(mm).isNotNull() & ~F.isnan(mm)


def _side(level: Column) -> Column:
    return F.lit(WIDTH) / F.pow(F.lit(2.0), level)


def _cell(value: Column, level: Column) -> Column:
    return F.floor((value + 1) / _side(level))


def places(stations: DataFrame, keep: int) -> DataFrame:
    """Each distinct place with its ``keep`` smallest station ids; more of them are nobody's nearest."""
    lat, lon = F.radians("lat"), F.radians("lon")
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("station_id"))
    return (stations.withColumn("rank", rank).where(F.col("rank") <= keep)
            .groupBy("lat", "lon").agg(F.collect_list("station_id").alias("ids"))
            .select("lat", "lon", "ids", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                    F.sin(lat).alias("z")))


def nearest(stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per station the ids of its ``k`` nearest others, nearest first, ties by id: ``station_id``, ``neighbours``.

    ``stations`` has unique ``station_id`` with valid ``lat`` and ``lon``, and is
    read several times, so it should be checkpointed.  With fewer than ``k``
    others, all are listed.
    """
    # Minus zero and zero are one place.
    stations = stations.select("station_id", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
    spots = places(stations, k + 1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cells = [_cell(F.col(a), F.col("level")).alias(f"c{a}") for a in AXES]
    key = ["level", *(f"c{a}" for a in AXES)]
    held = spots.select("*", levels).select("*", *cells)
    full = held.groupBy(*key).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k).select(*key)
    start = (held.join(full, key, "left_semi").groupBy("lat", "lon", *AXES).agg(F.max("level").alias("start")))
    # Places of a network with too few stations for any cube look through all of it.
    start = spots.select("lat", "lon", *AXES).join(start.select("lat", "lon", "start"), ["lat", "lon"], "left")
    start = start.withColumn("start", F.coalesce("start", F.lit(0)))

    asked = start.select("lat", "lon", *AXES, F.greatest(F.col("start") - 1, F.lit(0)).alias("level"),
                         (_side(F.col("start")) * math.sqrt(3) * (1 + 1e-9)).alias("reach"))
    for a in AXES:
        asked = asked.withColumn(f"c{a}", F.explode(F.sequence(
            _cell(F.greatest(F.col(a) - F.col("reach"), F.lit(-1.0)), F.col("level")),
            _cell(F.least(F.col(a) + F.col("reach"), F.lit(1.0)), F.col("level")))))
    there = held.select(*key, *(F.col(a).alias(f"{a}2") for a in AXES), F.explode("ids").alias("other"))
    distance = sum((F.pow(F.col(a) - F.col(f"{a}2"), 2) for a in AXES), F.lit(0.0))
    order = Window.partitionBy("lat", "lon").orderBy("distance", "other")
    found = (asked.join(there, key).select("lat", "lon", "other", distance.alias("distance"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
             .groupBy("lat", "lon").agg(F.sort_array(F.collect_list(F.struct("rank", "other"))).alias("near")))
    others = F.filter(F.col("near.other"), lambda other: other != F.col("station_id"))
    return stations.join(found, ["lat", "lon"]).select("station_id", F.slice(others, 1, k).alias("neighbours"))


def compare_neighbours(history: DataFrame, near: DataFrame) -> DataFrame:
    """Each station's daily rain against the median of its neighbours', over the days when both have a value.

    ``near`` is the result of :func:`nearest`.  ``dry_alone``
    counts days when the station alone had no rain, ``wet_alone`` days when it
    alone had some.  A station without compared days has zeros.
    """
    values = history.where(_has_value()).select("station_id", "date", "rainfall_mm")
    readers = near.select(F.col("station_id").alias("reader"), F.explode("neighbours").alias("station_id"),
                          F.lit(False).alias("own")).unionByName(
        near.select(F.col("station_id").alias("reader"), "station_id", F.lit(True).alias("own")))
    mm = F.col("rainfall_mm")
    days = (values.join(readers, "station_id").groupBy("reader", "date")
            .agg(F.max(F.when(F.col("own"), mm)).alias("mine"),
                 F.sort_array(F.collect_list(F.when(~F.col("own"), mm))).alias("theirs"))
            .where(F.col("mine").isNotNull() & (F.size("theirs") > 0)))
    n = F.size("theirs")
    median = (F.get("theirs", F.floor((n - 1) / 2).cast("int")) + F.get("theirs", F.floor(n / 2).cast("int"))) / 2
    driest, wettest = F.get("theirs", F.lit(0)), F.get("theirs", n - 1)
    sums = days.groupBy(F.col("reader").alias("station_id")).agg(
        F.count("*").alias("days"), F.sum("mine").alias("own_mm"), F.sum(median).alias("neighbours_mm"),
        F.count_if((F.col("mine") <= 0) & (driest > 0)).alias("dry_alone"),
        F.count_if((F.col("mine") > 0) & (wettest <= 0)).alias("wet_alone"))
    zero = {name: F.coalesce(name, F.lit(0).cast(kind)) for name, kind in
            [("days", "bigint"), ("own_mm", "double"), ("neighbours_mm", "double"),
             ("dry_alone", "bigint"), ("wet_alone", "bigint")]}
    return near.join(sums, "station_id", "left").select(
        "station_id", "neighbours", *(value.alias(name) for name, value in zero.items()))


def located(stations: DataFrame, history: DataFrame) -> DataFrame:
    """The stations with a valid position and at least one history value."""
    return (stations.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
            .join(history.where(_has_value()).select("station_id"), "station_id", "left_semi")
            .select("station_id", "lat", "lon"))
