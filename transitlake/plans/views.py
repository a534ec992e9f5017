"""SQL access: the curated tables and the analytical reports as named views.

After :func:`register_views`, ``spark.sql`` can query ``routes``, ``trips``,
``stops``, ``stop_times``, ``calendar``, ``transfers`` and the reports
``consolidated_timetable``, ``trips_per_line``, ``hourly_stop_frequency``,
``busiest_stops_by_mode`` and ``stop_geo_coverage``, also inside ``WITH``
clauses and parameterised queries.  Views are lazy: each query plans the
reports afresh, so filters written in SQL reach the scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import timetable
from transitlake.plans import reports
from transitlake.plans.reports import curated

REPORT_VIEWS = (
    "consolidated_timetable", "trips_per_line", "hourly_stop_frequency", "busiest_stops_by_mode",
    "stop_geo_coverage",
)


def report_frames(c: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five reports over the given curated tables."""
    return {
        "consolidated_timetable": timetable.consolidated_timetable(
            c["routes"], c["trips"], c["calendar"], c["stop_times"], c["stops"]
        ),
        "trips_per_line": timetable.trips_per_line(c["routes"], c["trips"]),
        "hourly_stop_frequency": timetable.hourly_stop_frequency(c["stops"], c["stop_times"]),
        "busiest_stops_by_mode": timetable.busiest_stops_by_mode(c["stop_times"], c["trips"], c["routes"], c["stops"]),
        "stop_geo_coverage": timetable.stop_geo_coverage(c["stops"]),
    }


def register_views(c: dict[str, DataFrame]) -> list[str]:
    """Register the curated tables and the reports as temporary views; returns their names."""
    names = []
    for name, df in list(c.items()) + list(report_frames(c).items()):
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows returned by ``SELECT *`` of each view, counted through a ``WITH`` clause."""
    parts = [
        spark.sql(
            f"WITH v AS (SELECT * FROM {name}) SELECT :name AS view_name, COUNT(*) AS row_count FROM v",
            args={"name": name},
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def sql_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register the views over every landed feed and report their row counts."""
    names = register_views(curated(spark, landing_dir))
    return view_row_counts(spark, names)


def _view_counts_sql() -> str:
    r = reports
    bodies = {
        "routes": r.CLEAN_ROUTES_SQL, "trips": r.CLEAN_TRIPS_SQL, "stops": r.CLEAN_STOPS_SQL,
        "stop_times": r.CLEAN_STOP_TIMES_SQL, "calendar": r.CLEAN_CALENDAR_SQL, "transfers": r.CLEAN_TRANSFERS_SQL,
        "consolidated_timetable": r.CONSOLIDATED_TIMETABLE_SQL, "trips_per_line": r.TRIPS_PER_LINE_SQL,
        "hourly_stop_frequency": r.HOURLY_STOP_FREQUENCY_SQL, "busiest_stops_by_mode": r.BUSIEST_STOPS_BY_MODE_SQL,
        "stop_geo_coverage": r.STOP_GEO_COVERAGE_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, (SELECT COUNT(*) FROM ({sql}) q) AS row_count" for name, sql in bodies.items()
    )


# Row counts of every view, written in plain SQL over the landed tables.
SQL_VIEWS_SQL = _view_counts_sql()
