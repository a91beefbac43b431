"""Stores near each other that price the same section by different price areas.

Points on the globe are put in cubes of space a little wider than the greatest distance, so
two points that near lie in the same cube or in touching ones; this holds at the poles and
the date line too. Stores at one place with the same price areas have the same neighbours, so
each such place is compared once, however many stores share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedocs.functions.typing import parse_int
from pricedocs.operators.locations import FID, live, live_stores

EARTH_RADIUS_KM = 6371.0
GREATEST_DISTANCE_KM = 5.0


def distance_km(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((a_lat, b_lat), (a_lon, b_lon))]
    chord = half[0] * half[0] + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(lat: Column, lon: Column, width_km: float) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * EARTH_RADIUS_KM / width_km).cast("int").alias(name) for axis, name in zip(place, "xyz")]


def _section_areas(retail_store: DataFrame, section_price_area: DataFrame) -> DataFrame:
    """(facility, section, areas): the price areas of a section in a store, with their regional group."""
    groups = live_stores(retail_store).select(FID, "rog_id").distinct()
    areas = (live(section_price_area)
             .select(FID, "section_cd", parse_int(F.col("price_area_cd")).alias("area"))
             .where(F.col("area").isNotNull()).distinct())
    # The number comes first, so that no two pairs give one text.
    return (groups.join(areas, FID).groupBy(FID, "section_cd")
            .agg(F.sort_array(F.collect_set(F.concat(F.col("area").cast("string"), F.lit(":"), "rog_id"))).alias("areas")))


def _points(facility_address: DataFrame) -> DataFrame:
    points = (live(facility_address)
              .select(FID, F.col("latitude_dgr").cast("double").alias("lat"), F.col("longitude_dgr").cast("double").alias("lon")))
    return points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
                        & ((F.col("lat") != 0) | (F.col("lon") != 0))).distinct()


def nearest_other_price_area(retail_store: DataFrame, section_price_area: DataFrame, facility_address: DataFrame,
                             within_km: float = GREATEST_DISTANCE_KM) -> DataFrame:
    """For each store and section, the nearest store with other price areas for it only.

    Equally near stores go by the smallest id. A store's own areas keep it from being its own rival.
    """
    place = ["section_cd", "areas", "lat", "lon"]
    stores = _section_areas(retail_store, section_price_area).join(_points(facility_address), FID)
    places = (stores.groupBy(*place).agg(F.min(FID).alias("neighbour_id"))
              .select("*", *_cube(F.col("lat"), F.col("lon"), within_km * 1.001)))
    around = places.drop("neighbour_id")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    a, b = around.alias("a"), places.alias("b")
    same_cube = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("section_cd", "x", "y", "z")]
    distance = distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    nearest = (a.join(b, same_cube).where(~F.arrays_overlap("a.areas", "b.areas"))
               .select(*[f"a.{name}" for name in place], distance.alias("distance_km"), "b.neighbour_id")
               .where(F.col("distance_km") <= within_km)
               .groupBy(*place).agg(F.min(F.struct("distance_km", "neighbour_id")).alias("nearest")))
    return (stores.join(nearest, place).groupBy(FID, "section_cd").agg(F.min("nearest").alias("nearest"))
            .select(FID, "section_cd", "nearest.neighbour_id", "nearest.distance_km"))
