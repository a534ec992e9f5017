"""Cleaning of feed files into the six curated tables.

Each function takes the all-text rows of one feed file and returns the
curated table with a fixed schema (see :data:`transitlake.schemas.CURATED_SCHEMAS`).

Two input layouts are accepted:

* a scanned feed file plus ``load_date``: every row is stamped with that date;
* landed rows of many feeds carrying a ``feed_date`` column (``load_date=None``):
  each row keeps its own feed's date, so one call cleans every feed at once and
  joins (routes to agency) only match rows of the same feed.

Every step is a narrow projection or filter built from Spark expressions, so a
whole table is cleaned in one pipelined stage without a shuffle; only the
routes cleaning joins the small agency table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import (
    blank_if_null,
    compact_date,
    coordinate,
    direction_label,
    lenient_int,
    route_type_label,
)
from transitlake.schemas import CURATED_SCHEMAS, FEED_DATE, LOAD_DATE, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """A feed file lacks a column that the cleaning step needs."""


def check_columns(df: DataFrame, table: str) -> None:
    """Raise :class:`MissingColumnsError` when ``df`` lacks a required column of ``table``."""
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing column(s) {', '.join(missing)}")


def load_date_column(df: DataFrame, load_date: dt.date | None) -> Column:
    """The snapshot date of each row: ``load_date`` when given, else the row's feed date."""
    if load_date is not None:
        return F.lit(load_date).cast("date")
    if FEED_DATE in df.columns:
        return F.col(FEED_DATE).cast("date")
    if LOAD_DATE in df.columns:
        return F.col(LOAD_DATE).cast("date")
    raise ValueError("no load date given and the rows carry no feed_date column")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the curated schema so every variant of a table stores the same types."""
    schema = CURATED_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_routes(routes: DataFrame, agency: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Routes with the operator's name and a mode label.

    Rows whose route_id is NULL or '' are dropped (no trimming).  route_type is
    replaced by its label.  The agency name comes from agency rows of the same
    feed with an equal agency_id; no match gives '' and k matches give k rows.
    """
    check_columns(routes, "routes")
    check_columns(agency, "agency")
    day = load_date_column(routes, load_date)
    left = routes.where(F.col("route_id").isNotNull() & (F.col("route_id") != "")).select(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_type", day.alias(LOAD_DATE)
    )
    names = agency.where(F.col("agency_id").isNotNull()).select(
        "agency_id", "agency_name", load_date_column(agency, load_date).alias(LOAD_DATE)
    )
    # The operator list of a feed is tiny; at runtime AQE broadcasts it when its
    # measured size is under the broadcast threshold and shuffles otherwise.
    joined = left.join(names, ["agency_id", LOAD_DATE], "left")
    out = joined.select(
        "route_id",
        blank_if_null("agency_name").alias("agency_name"),
        blank_if_null("route_short_name").alias("route_short_name"),
        blank_if_null("route_long_name").alias("route_long_name"),
        route_type_label("route_type").alias("route_type"),
        LOAD_DATE,
    )
    return _conform(out, "routes")


def clean_trips(trips: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Trips with a direction label; only a NULL trip_id is dropped ('' stays)."""
    check_columns(trips, "trips")
    out = trips.where(F.col("trip_id").isNotNull()).select(
        "trip_id",
        blank_if_null("route_id").alias("route_id"),
        blank_if_null("service_id").alias("service_id"),
        blank_if_null("trip_short_name").alias("trip_short_name"),
        blank_if_null("trip_headsign").alias("trip_headsign"),
        direction_label("direction_id").alias("direction_label"),
        load_date_column(trips, load_date).alias(LOAD_DATE),
    )
    return _conform(out, "trips")


def clean_stops(stops: DataFrame, load_date: dt.date | None = None, coordinates: str = "decimal") -> DataFrame:
    """Stops with coordinates read to six decimals.

    NULL text becomes '' first; rows whose stop_id is then '' are dropped.
    Coordinates that are not numbers, or reach 1000 in magnitude after rounding,
    become NULL; such stops are kept.  ``coordinates='double'`` stores the
    six-decimal values as doubles (the warehouse variant).
    """
    check_columns(stops, "stops")
    if coordinates not in ("decimal", "double"):
        raise ValueError("coordinates must be 'decimal' or 'double'")
    stop_id = blank_if_null("stop_id")
    lat = coordinate("stop_lat")
    lon = coordinate("stop_lon")
    out = stops.where(stop_id != "").select(
        stop_id.alias("stop_id"),
        blank_if_null("stop_name").alias("stop_name"),
        lat.alias("stop_lat"),
        lon.alias("stop_lon"),
        blank_if_null("zone_id").alias("zone_id"),
        load_date_column(stops, load_date).alias(LOAD_DATE),
    )
    out = _conform(out, "stops")
    if coordinates == "double":
        out = out.withColumn("stop_lat", F.col("stop_lat").cast("double")).withColumn(
            "stop_lon", F.col("stop_lon").cast("double")
        )
    return out


def clean_stops_double(stops: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """:func:`clean_stops` with coordinates stored as double."""
    return clean_stops(stops, load_date, coordinates="double")


def clean_stop_times(stop_times: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Calls with a parsed stop_sequence; times stay text and no row is dropped."""
    check_columns(stop_times, "stop_times")
    out = stop_times.select(
        blank_if_null("trip_id").alias("trip_id"),
        blank_if_null("stop_id").alias("stop_id"),
        blank_if_null("arrival_time").alias("arrival_time"),
        blank_if_null("departure_time").alias("departure_time"),
        lenient_int("stop_sequence").alias("stop_sequence"),
        load_date_column(stop_times, load_date).alias(LOAD_DATE),
    )
    return _conform(out, "stop_times")


_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def clean_calendar(calendar: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Service patterns with integer day flags and parsed validity dates; no row is dropped."""
    check_columns(calendar, "calendar")
    out = calendar.select(
        blank_if_null("service_id").alias("service_id"),
        *[lenient_int(d).alias(d) for d in _WEEKDAYS],
        compact_date("start_date").alias("start_date"),
        compact_date("end_date").alias("end_date"),
        load_date_column(calendar, load_date).alias(LOAD_DATE),
    )
    return _conform(out, "calendar")


def clean_transfers(transfers: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Connections with integer type and minimum time; no row is dropped."""
    check_columns(transfers, "transfers")
    out = transfers.select(
        blank_if_null("from_stop_id").alias("from_stop_id"),
        blank_if_null("to_stop_id").alias("to_stop_id"),
        lenient_int("transfer_type").alias("transfer_type"),
        lenient_int("min_transfer_time").alias("min_transfer_time"),
        load_date_column(transfers, load_date).alias(LOAD_DATE),
    )
    return _conform(out, "transfers")


def clean_table(table: str, feed: dict[str, DataFrame], load_date: dt.date | None = None) -> DataFrame:
    """Clean one curated table from a feed given as ``{file name: DataFrame}``."""
    if table == "routes":
        return clean_routes(feed["routes"], feed["agency"], load_date)
    cleaners = {
        "trips": clean_trips,
        "stops": clean_stops,
        "stop_times": clean_stop_times,
        "calendar": clean_calendar,
        "transfers": clean_transfers,
    }
    if table not in cleaners:
        raise ValueError(f"unknown curated table {table!r}")
    return cleaners[table](feed[table], load_date)
