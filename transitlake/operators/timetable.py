"""Timetable analytics over the curated tables.

All functions take curated DataFrames (see :mod:`transitlake.operators.curate`)
holding any number of snapshots; every join also matches on ``ingest_date`` so
snapshots never mix.  Matching is exact text equality: '' equals '', case and
spaces matter.

The plans are shaped for feeds where one stop or one line carries a large
share of all calls:

* where only counts are needed, the fact table (stop_times) is aggregated
  *before* it meets ``stops``, so the hot stop is collapsed by map-side
  partial aggregation instead of landing in one join task;
* Spark splits skewed partitions only on the preserved side of a left join, so
  a left join whose other side may hold a hot key (routes to trips, trips to
  calls) is written as an inner join plus an anti-join against the distinct
  join keys of that side, both of which Spark can split or broadcast;
* the one join where only the fact table could be a broadcast build side is
  pinned to sort-merge, since its size has no bound;
* repeated calendar rows, which add no column, are joined on the small trip
  side, so their fan-out needs no extra pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import geojson_point, hour_bucket, wkt_point
from transitlake.operators.ranking import number_within_groups
from transitlake.schemas import LOAD_DATE

D = LOAD_DATE

TIMETABLE_COLUMNS = [
    "route_id", "agency_name", "route_short_name", "route_type", "trip_id", "trip_headsign", "stop_id",
    "arrival_time", "departure_time", "stop_sequence", "stop_name", LOAD_DATE,
]

# Precision of the distinct-count sketches: 2**14 registers give about 0.8%
# relative standard error once a group outgrows the sketch's exact list mode.
SKETCH_LG_K = 14


def _on_date(df: DataFrame, day: dt.date | None) -> DataFrame:
    return df if day is None else df.where(F.col(D) == F.lit(day).cast("date"))


def consolidated_timetable(
    routes: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    day: dt.date | None = None,
) -> DataFrame:
    """One row per line, trip and call, with the stop name.

    routes are left-matched to trips, trips to calendar on service_id, trips to
    stop_times and calls to stops.  A line without trips keeps one row with
    trip and call columns NULL; a trip without calls one row with call columns
    NULL.  Every match multiplies rows, including calendar rows that add no
    column.  Trips whose route is unknown are absent.  ``day`` restricts every
    input to one snapshot before joining.
    """
    r = _on_date(routes, day).select("route_id", "agency_name", "route_short_name", "route_type", D)
    t = _on_date(trips, day).select("trip_id", "route_id", "service_id", "trip_headsign", D)

    # Lines with trips: an inner join, which AQE may broadcast (routes are few)
    # or split on a hot line.  Lines without trips: an anti-join against the
    # distinct (route_id, date) keys of trips, pre-aggregated map-side.
    with_trips = t.join(r, ["route_id", D], "inner")
    trip_routes = t.select("route_id", D).distinct()
    without_trips = r.join(trip_routes, ["route_id", D], "left_anti")

    # Calendar rows add no column but repeat their trips; joining them on the
    # trip side (a small table) gives every later row its multiplicity.
    cal = _on_date(calendar, day).select("service_id", D)
    with_trips = with_trips.join(cal, ["service_id", D], "left")

    calls = _on_date(stop_times, day).select(
        "trip_id", "stop_id", "arrival_time", "departure_time", "stop_sequence", D
    )
    names = _on_date(stops, day).select("stop_id", "stop_name", D)
    # Stop names go onto the narrow call rows first, so a shuffle on the stop
    # (when the stop list is too large to broadcast) moves calls, not joined
    # timetable rows.  The calls are the preserved side and hold the hot stop:
    # AQE splits skewed partitions of a left join's preserved side.
    named_calls = calls.join(names, ["stop_id", D], "left")
    with_names = with_trips.join(named_calls, ["trip_id", D], "left")

    def nulls(cols: list[tuple[str, str]]) -> list[Column]:
        return [F.lit(None).cast(typ).alias(c) for c, typ in cols]

    call_cols = [("stop_id", "string"), ("arrival_time", "string"), ("departure_time", "string"),
                 ("stop_sequence", "int"), ("stop_name", "string")]
    rows = with_names.select(*TIMETABLE_COLUMNS)
    lines_alone = without_trips.select(
        "route_id", "agency_name", "route_short_name", "route_type",
        *nulls([("trip_id", "string"), ("trip_headsign", "string")] + call_cols), D,
    ).select(*TIMETABLE_COLUMNS)
    return rows.unionByName(lines_alone)


def dated_timetable(
    routes: DataFrame, trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, stops: DataFrame,
    day: dt.date,
) -> DataFrame:
    """The consolidated timetable of one snapshot, ordered by mode, trip and stop sequence (NULLs first)."""
    tt = consolidated_timetable(routes, trips, calendar, stop_times, stops, day)
    return tt.orderBy(
        F.col("route_type").asc_nulls_first(), F.col("trip_id").asc_nulls_first(),
        F.col("stop_sequence").asc_nulls_first(),
    )


def single_line_timetable(
    routes: DataFrame, trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, stops: DataFrame,
    day: dt.date, route_type: str, route_short_name: str,
) -> DataFrame:
    """The timetable of one line (mode label and short name) on one snapshot, by trip then stop order."""
    line = routes.where((F.col("route_type") == route_type) & (F.col("route_short_name") == route_short_name))
    tt = consolidated_timetable(line, trips, calendar, stop_times, stops, day)
    return tt.orderBy(F.col("trip_id").asc_nulls_first(), F.col("stop_sequence").asc_nulls_first())


def _line_trips(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """(line keys, trip_id) rows for the trip counts: each matching trip, plus one NULL trip per route row.

    The distinct trip ids of a line in the consolidated timetable are exactly
    those of the trips rows matching its routes: the later left joins never
    remove a trip, so the counts need neither calendar nor stop_times.  The
    NULL rows make every line appear, and distinct counts ignore them, so a
    line without trips counts 0 without a second join.
    """
    keys = [D, "route_type", "route_short_name"]
    r = routes.select("route_id", *keys)
    matched = trips.select("route_id", "trip_id", D).join(r, ["route_id", D], "inner").select(*keys, "trip_id")
    lines = r.select(*keys, F.lit(None).cast("string").alias("trip_id"))
    return matched.unionByName(lines)


def trips_per_line(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct trips per snapshot, mode label and short name, largest first.

    Lines sharing a mode and short name merge, even across operators; a line
    without trips counts 0.
    """
    counts = _line_trips(routes, trips).groupBy(D, "route_type", "route_short_name").agg(
        F.count_distinct("trip_id").cast("long").alias("trip_count")
    )
    return counts.orderBy(F.desc("trip_count"))


def trips_per_line_from_timetable(timetable: DataFrame) -> DataFrame:
    """:func:`trips_per_line` computed from a stored consolidated timetable."""
    return (
        timetable.groupBy(D, "route_type", "route_short_name")
        .agg(F.count_distinct("trip_id").cast("long").alias("trip_count"))
        .orderBy(F.desc("trip_count"))
    )


def approx_distinct(c: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct count from a mergeable HLL sketch.

    The sketch counts small groups exactly (it keeps individual hashes until it
    fills) and larger ones within about 1% relative error; partial sketches
    merge map-side, so no shuffle on the counted column is needed.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_trips_per_line(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """:func:`trips_per_line` with a sketch-based distinct count (not ordered)."""
    return _line_trips(routes, trips).groupBy(D, "route_type", "route_short_name").agg(
        F.coalesce(approx_distinct("trip_id"), F.lit(0)).cast("long").alias("trip_count")
    )


def latest_snapshot(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """:func:`trips_per_line` for the newest snapshot only.

    The newest date is a scalar subquery, known before the scans start, so stored
    tables are read for that date only.
    """
    newest = routes.agg(F.max(D)).scalar()
    r, t = (x.where(F.col(D) == newest) for x in (routes, trips))
    return trips_per_line(r, t)


def single_line(routes: DataFrame, trips: DataFrame, route_type: str, route_short_name: str) -> DataFrame:
    """:func:`trips_per_line` for one mode label and short name, one row per snapshot."""
    line = routes.where((F.col("route_type") == route_type) & (F.col("route_short_name") == route_short_name))
    return trips_per_line(line, trips)


def _hourly_calls(stop_times: DataFrame) -> DataFrame:
    return stop_times.select("stop_id", D, hour_bucket("arrival_time").alias("hour_of_day"), "trip_id")


def _with_stop_names(counts: DataFrame, stops: DataFrame) -> DataFrame:
    # One row per (stop, hour, date) meets one row per distinct stop name:
    # both sides are aggregates, so the hot stop no longer dominates a task.
    names = stops.select("stop_id", "stop_name", D).distinct()
    return counts.join(names, ["stop_id", D], "inner").select(
        "stop_id", "stop_name", "hour_of_day", F.col("trip_count").cast("long").alias("trip_count"), D
    )


def hourly_stop_frequency(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct trips calling at each stop per hour bucket of arrival and snapshot.

    The hour bucket is the first two characters of the arrival time.  Trips
    need not exist in trips and '' is a trip id.  A stop_id with two names gives
    one group per name; identical duplicate rows do not change counts.
    """
    counts = _hourly_calls(stop_times).groupBy("stop_id", D, "hour_of_day").agg(
        F.count_distinct("trip_id").alias("trip_count")
    )
    return _with_stop_names(counts, stops)


def approx_hourly_stop_frequency(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """:func:`hourly_stop_frequency` with a sketch-based distinct count."""
    counts = _hourly_calls(stop_times).groupBy("stop_id", D, "hour_of_day").agg(
        approx_distinct("trip_id").alias("trip_count")
    )
    return _with_stop_names(counts, stops)


BUSIEST_COLUMNS = ["route_type", "stop_id", "stop_name", "zone_id", D, "stop_count", "rank"]


def _stop_counts_by_mode(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Matched calls per (mode, stop row) and snapshot, duplicates multiplying."""
    trip_modes = (
        trips.select("trip_id", "route_id", D)
        .join(routes.select("route_id", "route_type", D), ["route_id", D], "inner")
        .groupBy("trip_id", D, "route_type")
        .agg(F.count(F.lit(1)).alias("_trip_rows"))
    )
    per_stop = (
        stop_times.select("trip_id", "stop_id", D)
        .join(trip_modes, ["trip_id", D], "inner")
        .groupBy("route_type", "stop_id", D)
        .agg(F.sum("_trip_rows").alias("_calls"))
    )
    stop_rows = stops.groupBy("stop_id", "stop_name", "zone_id", D).agg(F.count(F.lit(1)).alias("_stop_rows"))
    return per_stop.join(stop_rows, ["stop_id", D], "inner").select(
        "route_type", "stop_id", "stop_name", "zone_id", D,
        (F.col("_calls") * F.col("_stop_rows")).cast("long").alias("stop_count"),
    )


def _rank_order() -> list[Column]:
    return [F.desc("stop_count"), F.asc("stop_id"), F.asc("stop_name"), F.asc("zone_id")]


def busiest_stops_by_mode(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls per mode and stop for each snapshot, numbered within (mode, snapshot), busiest first.

    A trip calling twice counts twice.  Ties are broken by stop_id, stop_name
    and zone_id.  Every rank is returned, ordered by mode, snapshot and rank.
    """
    counted = _stop_counts_by_mode(stop_times, trips, routes, stops)
    ranked = number_within_groups(counted, ["route_type", D], "stop_count", _rank_order()[1:], "rank", filled=(D,))
    return ranked.select(*BUSIEST_COLUMNS).orderBy("route_type", D, "rank")


def busiest_stops_top(
    stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` busiest stops of each mode and snapshot.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group in each
    task before the shuffle (a window group limit), so the exchange carries at
    most ``k`` rows per group and task.
    """
    counted = _stop_counts_by_mode(stop_times, trips, routes, stops)
    w = Window.partitionBy("route_type", D).orderBy(*_rank_order())
    top = counted.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return top.select(*BUSIEST_COLUMNS).orderBy("route_type", D, "rank")


def stop_geo_coverage(stops: DataFrame) -> DataFrame:
    """Stops with both coordinates, as a WKT point and a GeoJSON point, longitude first."""
    return stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        "stop_id",
        "stop_name",
        wkt_point("stop_lon", "stop_lat").alias("emplacement"),
        geojson_point("stop_lon", "stop_lat").alias("geojson"),
        F.col("stop_lat").cast("double").alias("stop_lat"),
        F.col("stop_lon").cast("double").alias("stop_lon"),
        "zone_id",
        D,
    )


def table_preview(table: DataFrame, n: int = 500) -> DataFrame:
    """Any ``n`` rows of a table; Spark stops scanning once it has them."""
    return table.limit(n)
