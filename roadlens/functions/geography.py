"""Positions on the globe: distances, and cubes in space by which near positions find each other.

A position is also a point on the unit sphere. Cutting space into cubes knows neither poles nor a
date line, unlike degrees, and near positions lie in the same cube or in cubes that their surroundings
touch, so they meet in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088

#: A report with a usable position: present, a number, and not 0/0.
LOCATED = ("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) "
           "AND NOT (LATITUDE = 0 AND LONGITUDE = 0)")


def unit_point(lat: Column, lon: Column) -> Column:
    """The point (array of x, y, z) of a position in radians."""
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance between two positions in radians."""
    half_chord = (F.pow(F.sin((lat_a - lat_b) / 2), 2)
                  + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half_chord)))


def cube_of(point: Column, side: float) -> Column:
    """The cube (struct of three numbers) that a point lies in."""
    return F.struct(*[F.floor(point[i] / side).alias(c) for i, c in enumerate("xyz")])


def touched_cubes(rows: DataFrame, point: str, reach: float, side: float, name: str) -> DataFrame:
    """``rows`` once for each cube that the surroundings of ``point`` touch, with the cube as column ``name``.

    With cubes at least twice as wide as ``reach`` these are eight at most. Spark plans as if the rows were not
    repeated and would send them whole to every task, so joins of them are told to sort both sides instead.
    """
    for i, c in enumerate("xyz"):
        place = F.col(point)[i]
        rows = rows.withColumn(f"_{c}", F.explode(F.sequence(F.floor((place - reach) / side), F.floor((place + reach) / side))))
    return rows.withColumn(name, F.struct(*[F.col(f"_{c}").alias(c) for c in "xyz"])).drop("_x", "_y", "_z").hint("merge")
