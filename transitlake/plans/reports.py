"""Analytical reports over a landing area of feed tables.

Each function takes a SparkSession and the folder of landed feed tables (see
:mod:`transitlake.sources.landed`), cleans every feed in it and returns the
report as a lazy DataFrame covering all feed dates.  The cleaning is a set of
narrow projections, so it fuses into the scans of the reports' joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitlake.functions.labels import DIRECTION_LABELS, ROUTE_TYPE_LABELS
from transitlake.operators import curate, raw, timetable
from transitlake.schemas import RAW_COLUMN_KINDS, VARCHAR_LIMIT
from transitlake.sources.landed import landed_feeds, read_landed

# Example parameters of the one-date and one-line reports.
SAMPLE_DAY = dt.date(2026, 3, 16)
SAMPLE_MODE = "Bus"
SAMPLE_LINE = "1"


def curated(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The six curated tables of every landed feed, each feed_date becoming ingest_date."""
    feeds = landed_feeds(spark, feed_dir)
    return {t: curate.clean_table(t, feeds) for t in ("routes", "trips", "stops", "stop_times", "calendar", "transfers")}


def _timetable_inputs(c: dict[str, DataFrame]) -> tuple[DataFrame, ...]:
    return c["routes"], c["trips"], c["calendar"], c["stop_times"], c["stops"]


# Cleaning -----------------------------------------------------------------

def clean_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines of every feed with operator name and mode label; rows without an id dropped."""
    return curate.clean_routes(read_landed(spark, feed_dir, "routes"), read_landed(spark, feed_dir, "agency"))


def clean_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips of every feed with a direction label; only a NULL trip id is dropped."""
    return curate.clean_trips(read_landed(spark, feed_dir, "trips"))


def clean_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops of every feed with coordinates read to six decimals; rows without an id dropped."""
    return curate.clean_stops(read_landed(spark, feed_dir, "stops"))


def clean_stops_double(spark: SparkSession, feed_dir: str) -> DataFrame:
    """As :func:`clean_stops`, with coordinates stored as double."""
    return curate.clean_stops_double(read_landed(spark, feed_dir, "stops"))


def clean_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calls of every feed with a parsed stop sequence; times stay text, no row dropped."""
    return curate.clean_stop_times(read_landed(spark, feed_dir, "stop_times"))


def clean_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Service patterns of every feed with integer day flags and parsed dates; no row dropped."""
    return curate.clean_calendar(read_landed(spark, feed_dir, "calendar"))


def clean_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transfers of every feed with integer type and minimum time; no row dropped."""
    return curate.clean_transfers(read_landed(spark, feed_dir, "transfers"))


# Raw typing ---------------------------------------------------------------

def raw_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """stop_times typed by the raw schema, for the feed dates a VARCHAR(200) table accepts."""
    return raw.raw_table(read_landed(spark, feed_dir, "stop_times"), "stop_times")


def raw_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """trips typed by the raw schema, for the feed dates a VARCHAR(200) table accepts."""
    return raw.raw_table(read_landed(spark, feed_dir, "trips"), "trips")


def raw_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """routes typed by the raw schema, for the feed dates a VARCHAR(200) table accepts."""
    return raw.raw_table(read_landed(spark, feed_dir, "routes"), "routes")


def raw_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """stops typed by the raw schema, for the feed dates a VARCHAR(200) table accepts."""
    return raw.raw_table(read_landed(spark, feed_dir, "stops"), "stops")


# Timetable reports --------------------------------------------------------

def consolidated_timetable(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per line, trip and call with the stop name, over every feed."""
    return timetable.consolidated_timetable(*_timetable_inputs(curated(spark, feed_dir)))


def dated_timetable(spark: SparkSession, feed_dir: str, day: dt.date = SAMPLE_DAY) -> DataFrame:
    """The consolidated timetable of one load date, by mode, trip and stop sequence."""
    return timetable.dated_timetable(*_timetable_inputs(curated(spark, feed_dir)), day=day)


def single_line_timetable(
    spark: SparkSession, feed_dir: str, day: dt.date = SAMPLE_DAY,
    route_type: str = SAMPLE_MODE, route_short_name: str = SAMPLE_LINE,
) -> DataFrame:
    """The timetable of one line on one load date, trip by trip in stop order."""
    return timetable.single_line_timetable(
        *_timetable_inputs(curated(spark, feed_dir)), day=day, route_type=route_type,
        route_short_name=route_short_name,
    )


def trips_per_line(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct trips per load date, mode and short name, largest first."""
    c = curated(spark, feed_dir)
    return timetable.trips_per_line(c["routes"], c["trips"])


def approx_trips_per_line(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips per line with a sketch-based distinct count."""
    c = curated(spark, feed_dir)
    return timetable.approx_trips_per_line(c["routes"], c["trips"])


def latest_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips per line for the newest load date only."""
    c = curated(spark, feed_dir)
    return timetable.latest_snapshot(c["routes"], c["trips"])


def single_line(
    spark: SparkSession, feed_dir: str, route_type: str = SAMPLE_MODE, route_short_name: str = SAMPLE_LINE
) -> DataFrame:
    """Trips per load date for one line, chosen by mode label and short name."""
    c = curated(spark, feed_dir)
    return timetable.single_line(c["routes"], c["trips"], route_type, route_short_name)


def hourly_stop_frequency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct trips calling at each stop per arrival-hour bucket and load date."""
    c = curated(spark, feed_dir)
    return timetable.hourly_stop_frequency(c["stops"], c["stop_times"])


def approx_hourly_stop_frequency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Hourly stop frequency with a sketch-based distinct count."""
    c = curated(spark, feed_dir)
    return timetable.approx_hourly_stop_frequency(c["stops"], c["stop_times"])


def busiest_stops_by_mode(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calls per mode and stop for each load date, numbered busiest first."""
    c = curated(spark, feed_dir)
    return timetable.busiest_stops_by_mode(c["stop_times"], c["trips"], c["routes"], c["stops"])


def busiest_stops_top10(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten busiest stops of each mode for each load date."""
    c = curated(spark, feed_dir)
    return timetable.busiest_stops_top(c["stop_times"], c["trips"], c["routes"], c["stops"], k=10)


def stop_geo_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops with both coordinates, as WKT and GeoJSON points."""
    return timetable.stop_geo_coverage(curate.clean_stops(read_landed(spark, feed_dir, "stops")))


def table_preview(spark: SparkSession, feed_dir: str, table: str = "stop_times", n: int = 500) -> DataFrame:
    """Any ``n`` rows of one curated table, for a quick look."""
    return timetable.table_preview(curated(spark, feed_dir)[table], n)


# Reference SQL ------------------------------------------------------------
#
# The same reports written independently in plain SQL for DuckDB over the
# landed tables (one view per feed file), used to check the Spark plans.

def _sql_int(x: str, typ: str = "INTEGER") -> str:
    """Lenient integer: an optionally signed decimal numeral truncated toward zero, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || "
        f"COALESCE(NULLIF(regexp_extract({x}, '^\\s*[+-]?([0-9]*)', 1), ''), '0') AS {typ}) END)"
    )


def _sql_coordinate(x: str) -> str:
    """Six-decimal coordinate, half away from zero; NULL when not a number or 1000 or more."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(ROUND(TRY_CAST(trim({x}) AS DECIMAL(38,12)), 6) AS DECIMAL(9,6)) END)"
    )


def _sql_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({x}, '%Y%m%d') AS DATE) END)"


def _sql_label(x: str, labels: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"(CASE {_sql_int(x)} {cases} ELSE '' END)"


_MODES = ROUTE_TYPE_LABELS
_DIRECTIONS = DIRECTION_LABELS

CLEAN_ROUTES_SQL = f"""
SELECT r.route_id, COALESCE(a.agency_name, '') AS agency_name,
       COALESCE(r.route_short_name, '') AS route_short_name,
       COALESCE(r.route_long_name, '') AS route_long_name,
       {_sql_label('r.route_type', _MODES)} AS route_type,
       r.feed_date AS ingest_date
FROM routes r LEFT JOIN agency a ON a.agency_id = r.agency_id AND a.feed_date = r.feed_date
WHERE r.route_id IS NOT NULL AND r.route_id <> ''
"""

CLEAN_TRIPS_SQL = f"""
SELECT trip_id, COALESCE(route_id, '') AS route_id, COALESCE(service_id, '') AS service_id,
       COALESCE(trip_short_name, '') AS trip_short_name, COALESCE(trip_headsign, '') AS trip_headsign,
       {_sql_label('direction_id', _DIRECTIONS)} AS direction_label, feed_date AS ingest_date
FROM trips WHERE trip_id IS NOT NULL
"""

_STOPS_SELECT = f"""
SELECT COALESCE(stop_id, '') AS stop_id, COALESCE(stop_name, '') AS stop_name,
       {_sql_coordinate('stop_lat')} AS stop_lat, {_sql_coordinate('stop_lon')} AS stop_lon,
       COALESCE(zone_id, '') AS zone_id, feed_date AS ingest_date
FROM stops WHERE COALESCE(stop_id, '') <> ''
"""

CLEAN_STOPS_SQL = _STOPS_SELECT

CLEAN_STOPS_DOUBLE_SQL = f"""
SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon,
       zone_id, ingest_date
FROM ({_STOPS_SELECT}) s
"""

CLEAN_STOP_TIMES_SQL = f"""
SELECT COALESCE(trip_id, '') AS trip_id, COALESCE(stop_id, '') AS stop_id,
       COALESCE(arrival_time, '') AS arrival_time, COALESCE(departure_time, '') AS departure_time,
       {_sql_int("COALESCE(stop_sequence, '')")} AS stop_sequence, feed_date AS ingest_date
FROM stop_times
"""

CLEAN_CALENDAR_SQL = (
    "SELECT COALESCE(service_id, '') AS service_id, "
    + ", ".join(f"{_sql_int(d)} AS {d}" for d in
                ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    + f", {_sql_date('start_date')} AS start_date, {_sql_date('end_date')} AS end_date, "
    "feed_date AS ingest_date FROM calendar"
)

CLEAN_TRANSFERS_SQL = f"""
SELECT COALESCE(from_stop_id, '') AS from_stop_id, COALESCE(to_stop_id, '') AS to_stop_id,
       {_sql_int('transfer_type')} AS transfer_type, {_sql_int('min_transfer_time')} AS min_transfer_time,
       feed_date AS ingest_date
FROM transfers
"""

_CURATED_CTES = f"""
WITH c_routes AS ({CLEAN_ROUTES_SQL}),
     c_trips AS ({CLEAN_TRIPS_SQL}),
     c_stops AS ({CLEAN_STOPS_SQL}),
     c_stop_times AS ({CLEAN_STOP_TIMES_SQL}),
     c_calendar AS ({CLEAN_CALENDAR_SQL})
"""

_TIMETABLE_SELECT = """
SELECT r.route_id, r.agency_name, r.route_short_name, r.route_type, t.trip_id, t.trip_headsign,
       st.stop_id, st.arrival_time, st.departure_time, st.stop_sequence, s.stop_name, r.ingest_date
FROM c_routes r
LEFT JOIN c_trips t ON t.route_id = r.route_id AND t.ingest_date = r.ingest_date
LEFT JOIN c_calendar c ON c.service_id = t.service_id AND c.ingest_date = t.ingest_date
LEFT JOIN c_stop_times st ON st.trip_id = t.trip_id AND st.ingest_date = t.ingest_date
LEFT JOIN c_stops s ON s.stop_id = st.stop_id AND s.ingest_date = st.ingest_date
"""

CONSOLIDATED_TIMETABLE_SQL = _CURATED_CTES + _TIMETABLE_SELECT

DATED_TIMETABLE_SQL = (
    _CURATED_CTES + "SELECT * FROM (" + _TIMETABLE_SELECT + f") q WHERE ingest_date = DATE '{SAMPLE_DAY}' "
    "ORDER BY route_type NULLS FIRST, trip_id NULLS FIRST, stop_sequence NULLS FIRST"
)

SINGLE_LINE_TIMETABLE_SQL = (
    _CURATED_CTES + "SELECT * FROM (" + _TIMETABLE_SELECT + f") q WHERE ingest_date = DATE '{SAMPLE_DAY}' "
    f"AND route_type = '{SAMPLE_MODE}' AND route_short_name = '{SAMPLE_LINE}' "
    "ORDER BY trip_id NULLS FIRST, stop_sequence NULLS FIRST"
)

_TRIPS_PER_LINE_SELECT = (
    "SELECT ingest_date, route_type, route_short_name, COUNT(DISTINCT trip_id) AS trip_count "
    "FROM (" + _TIMETABLE_SELECT + ") q GROUP BY ingest_date, route_type, route_short_name"
)

TRIPS_PER_LINE_SQL = _CURATED_CTES + _TRIPS_PER_LINE_SELECT + " ORDER BY trip_count DESC"

LATEST_SNAPSHOT_SQL = (
    _CURATED_CTES + ", per_line AS (" + _TRIPS_PER_LINE_SELECT + ") "
    "SELECT * FROM per_line WHERE ingest_date = (SELECT MAX(ingest_date) FROM per_line) ORDER BY trip_count DESC"
)

SINGLE_LINE_SQL = (
    _CURATED_CTES + ", per_line AS (" + _TRIPS_PER_LINE_SELECT + ") "
    f"SELECT * FROM per_line WHERE route_type = '{SAMPLE_MODE}' AND route_short_name = '{SAMPLE_LINE}'"
)

HOURLY_STOP_FREQUENCY_SQL = _CURATED_CTES + """
SELECT s.stop_id, s.stop_name, substr(st.arrival_time, 1, 2) AS hour_of_day,
       COUNT(DISTINCT st.trip_id) AS trip_count, s.ingest_date
FROM c_stops s JOIN c_stop_times st ON st.stop_id = s.stop_id AND st.ingest_date = s.ingest_date
GROUP BY s.stop_id, s.stop_name, substr(st.arrival_time, 1, 2), s.ingest_date
"""

_BUSIEST_RANKED = """
, counted AS (
  SELECT r.route_type, s.stop_id, s.stop_name, s.zone_id, st.ingest_date, COUNT(*) AS stop_count
  FROM c_stop_times st
  JOIN c_trips t ON t.trip_id = st.trip_id AND t.ingest_date = st.ingest_date
  JOIN c_routes r ON r.route_id = t.route_id AND r.ingest_date = t.ingest_date
  JOIN c_stops s ON s.stop_id = st.stop_id AND s.ingest_date = st.ingest_date
  GROUP BY r.route_type, s.stop_id, s.stop_name, s.zone_id, st.ingest_date
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY route_type, ingest_date
                                    ORDER BY stop_count DESC, stop_id, stop_name, zone_id) AS BIGINT) AS rank
  FROM counted
)
"""

BUSIEST_STOPS_BY_MODE_SQL = _CURATED_CTES + _BUSIEST_RANKED + (
    "SELECT route_type, stop_id, stop_name, zone_id, ingest_date, stop_count, rank FROM ranked "
    "ORDER BY route_type, ingest_date, rank"
)

BUSIEST_STOPS_TOP10_SQL = _CURATED_CTES + _BUSIEST_RANKED + (
    "SELECT route_type, stop_id, stop_name, zone_id, ingest_date, stop_count, rank FROM ranked "
    "WHERE rank <= 10 ORDER BY route_type, ingest_date, rank"
)

STOP_GEO_COVERAGE_SQL = _CURATED_CTES + """
SELECT stop_id, stop_name,
       'POINT(' || CAST(stop_lon AS VARCHAR) || ' ' || CAST(stop_lat AS VARCHAR) || ')' AS emplacement,
       '{"type":"Point","coordinates":[' || CAST(stop_lon AS VARCHAR) || ',' || CAST(stop_lat AS VARCHAR) || ']}'
         AS geojson,
       CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon, zone_id, ingest_date
FROM c_stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
"""


def _sql_raw(table: str) -> str:
    kinds = RAW_COLUMN_KINDS[table]
    cols = []
    for c, k in kinds.items():
        if k in ("varchar", "text"):
            cols.append(c)
        elif k == "smallint":
            cols.append(f"{_sql_int(c, 'SMALLINT')} AS {c}")
        elif k == "int":
            cols.append(f"{_sql_int(c)} AS {c}")
        else:
            cols.append(
                f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
                f"THEN TRY_CAST(trim({c}) AS DECIMAL(38,18)) END) AS {c}"
            )
    too_long = " OR ".join(f"length({c}) > {VARCHAR_LIMIT}" for c, k in kinds.items() if k == "varchar")
    return (
        f"SELECT {', '.join(cols)}, feed_date AS ingest_date FROM {table} "
        f"WHERE feed_date NOT IN (SELECT feed_date FROM {table} WHERE {too_long})"
    )


RAW_STOP_TIMES_SQL = _sql_raw("stop_times")
RAW_TRIPS_SQL = _sql_raw("trips")
RAW_ROUTES_SQL = _sql_raw("routes")
RAW_STOPS_SQL = _sql_raw("stops")
