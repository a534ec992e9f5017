"""Text encodings of stop locations for maps, and distances between them.

Coordinates are written from their decimal(9,6) values, so every number has
exactly six fractional digits and never switches to exponent notation.
Longitude always comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _plain(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(9,6)").cast("string")


def wkt_point(lon: Column | str, lat: Column | str) -> Column:
    """Well-known-text point: POINT(lon lat)."""
    return F.concat(F.lit("POINT("), _plain(lon), F.lit(" "), _plain(lat), F.lit(")"))


def geojson_point(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON point object without spaces: {"type":"Point","coordinates":[lon,lat]}."""
    return F.concat(
        F.lit('{"type":"Point","coordinates":['), _plain(lon), F.lit(","), _plain(lat), F.lit("]}")
    )


def geojson_line(positions: Column, lon: str, lat: str) -> Column:
    """GeoJSON line string without spaces, through an array of structs with fields ``lon`` and ``lat``."""
    points = F.transform(positions, lambda p: F.concat(F.lit("["), _plain(p[lon]), F.lit(","), _plain(p[lat]), F.lit("]")))
    return F.concat(F.lit('{"type":"LineString","coordinates":['), F.array_join(points, ","), F.lit("]}"))


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in metres between two positions in degrees, exact for near ones (haversine formula)."""
    north, east = (F.sin(F.radians(F.col(b) - F.col(a)) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    share = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
