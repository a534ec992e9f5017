"""Where lines run, and which stops lie within walking distance of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import EARTH_RADIUS_M, distance_m, geojson_line
from transitlake.schemas import LOAD_DATE as D

COURSE = [D, "route_type", "route_short_name", "direction_label"]


def trip_courses(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """(ingest_date, trip_id, geojson): the positions that each trip calls at, in order.

    Repeated calls count once.  Calls without a place in the trip or without a position are left out, and so are trips with
    fewer than two positions.  Of several positions of a stop, the one with the least longitude, then latitude, counts.
    """
    located = stops.where("stop_lat IS NOT NULL AND stop_lon IS NOT NULL")
    positions = located.groupBy(D, "stop_id").agg(F.min(F.struct("stop_lon", "stop_lat")).alias("position"))
    calls = stop_times.where("trip_id != '' AND stop_sequence IS NOT NULL").select(D, "trip_id", "stop_sequence", "stop_id")
    in_order = F.sort_array(F.collect_set(F.struct("stop_sequence", "stop_id", "position")))
    courses = calls.join(positions, [D, "stop_id"]).groupBy(D, "trip_id").agg(in_order.alias("calls")).where(F.size("calls") > 1)
    return courses.select(D, "trip_id", geojson_line(F.col("calls.position"), "stop_lon", "stop_lat").alias("geojson"))


def line_map(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Each distinct course of each line and direction as a GeoJSON line, with the number of trips on it.

    Lines sharing a mode and short name merge.
    """
    lines = routes.select(D, "route_id", "route_type", "route_short_name").distinct()
    running = trips.join(lines, [D, "route_id"]).select(*COURSE, "trip_id").distinct()
    drawn = running.join(trip_courses(stop_times, stops), [D, "trip_id"])
    return drawn.groupBy(*COURSE, "geojson").agg(F.count("*").alias("trip_count"))


def _cell(size: float) -> list[Column]:
    """The cube of the given edge, in metres, that holds a position on the globe."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(v * (EARTH_RADIUS_M / size)).alias(axis) for axis, v in axes.items()]


def missing_transfers(stops: DataFrame, transfers: DataFrame, limit_m: float = 500.0) -> DataFrame:
    """Pairs of stops at most ``limit_m`` apart that no transfer links in either direction, with their distance.

    Positions are dealt into cubes in space, which have no seam at the poles or at the 180th meridian.  Stops
    within the limit lie in the same or in neighbouring cubes, so each stop meets only those around it.
    """
    valid = stops.where("abs(stop_lat) <= 90 AND abs(stop_lon) <= 180")
    places = valid.select(D, "stop_id", F.col("stop_lat").cast("double").alias("lat"), F.col("stop_lon").cast("double").alias("lon"))
    places = places.distinct().select("*", *_cell(limit_m))
    around = places.withColumnsRenamed({"stop_id": "stop_id_a", "lat": "lat_a", "lon": "lon_a"})
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    met = around.join(places.withColumnRenamed("stop_id", "stop_id_b"), [D, "x", "y", "z"]).where("stop_id_a < stop_id_b")
    near = met.select(D, "stop_id_a", "stop_id_b", distance_m("lat_a", "lon_a", "lat", "lon").alias("distance_m"))
    near = near.where(F.col("distance_m") <= limit_m).groupBy(D, "stop_id_a", "stop_id_b").agg(F.min("distance_m").alias("distance_m"))
    ends = F.least("from_stop_id", "to_stop_id").alias("stop_id_a"), F.greatest("from_stop_id", "to_stop_id").alias("stop_id_b")
    return near.join(transfers.select(D, *ends).distinct(), [D, "stop_id_a", "stop_id_b"], "left_anti")
