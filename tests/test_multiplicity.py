"""Duplicate rows and repeated keys multiply or collapse exactly as the reports define.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from transitlake.operators import curate, timetable

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)


@pytest.fixture()
def feeds(spark):
    def df(schema, rows):
        """Rows without a feed date belong to the first feed."""
        width = len(schema.split(","))
        rows = [r if len(r) > width else (*r, D1) for r in rows]
        return spark.createDataFrame(rows, schema + ", feed_date date")

    agency = df("agency_id string, agency_name string", [
        ("A1", "One", D1), ("A1", "Uno", D1), (None, "Nobody", D1), ("A2", "Two", D2),
    ])
    routes = df("route_id string, agency_id string, route_short_name string, route_long_name string, "
                "route_type string", [
                    ("R1", "A1", "1", None, "3"), ("R2", None, "1", "x", " 3"), ("R3", "A2", "2", "y", "1"),
                    ("R1", "A1", "1", None, "3"),
                ])
    trips = df("route_id string, service_id string, trip_id string, trip_headsign string, "
               "trip_short_name string, direction_id string", [
                   ("R2", "S", "T1", "h", None, "1"), ("R2", "S", "T1", "h", None, "1"), ("R2", "S", "", "h", None, "0"),
               ])
    stops = df("stop_id string, stop_name string, stop_lon string, stop_lat string, zone_id string", [
        ("P1", "North", "2.1", "48.1", "1"), ("P1", "North ", "2.1", "48.1", "1"), ("P2", "South", None, None, None),
    ])
    stop_times = df("trip_id string, arrival_time string, departure_time string, stop_id string, "
                    "stop_sequence string", [
                        ("T1", "08:00:00", "08:00:00", "P1", "1"), ("T1", "08:00:00", "08:00:00", "P1", "1"),
                        ("T1", "09:00:00", "09:00:00", "P2", "2"), (None, "08:30:00", "08:30:00", "P1", "1"),
                        ("T9", "08:40:00", "08:40:00", "P1", "1"),
                    ])
    calendar = df("service_id string, monday string, tuesday string, wednesday string, thursday string, "
                  "friday string, saturday string, sunday string, start_date string, end_date string", [
                      ("S", "1", "1", "1", "1", "1", "0", "0", "20260301", "20260331"),
                      ("S", "1", "1", "1", "1", "1", "0", "0", "20260301", "20260331"),
                  ])
    raw = {"agency": agency, "routes": routes, "trips": trips, "stops": stops, "stop_times": stop_times,
           "calendar": calendar}
    return {t: curate.clean_table(t, raw) for t in ("routes", "trips", "stops", "stop_times", "calendar")}


def test_agency_matches_multiply_and_stay_within_a_feed(feeds):
    got = sorted((r.route_id, r.agency_name, r.ingest_date.isoformat()) for r in feeds["routes"].collect())
    assert got == [
        ("R1", "One", "2026-03-02"), ("R1", "One", "2026-03-02"), ("R1", "Uno", "2026-03-02"),
        ("R1", "Uno", "2026-03-02"), ("R2", "", "2026-03-02"), ("R3", "", "2026-03-02"),
    ]


def test_hourly_counts_ignore_duplicates_and_split_names(feeds):
    got = sorted((r.stop_id, r.stop_name, r.hour_of_day, r.trip_count)
                 for r in timetable.hourly_stop_frequency(feeds["stops"], feeds["stop_times"]).collect())
    # '' (a NULL trip id) and T9 (no such trip) are trips too; duplicate calls count once.
    assert got == [("P1", "North", "08", 3), ("P1", "North ", "08", 3), ("P2", "South", "09", 1)]


def test_busiest_counts_every_matched_combination(feeds):
    c = feeds
    got = sorted((r.route_type, r.stop_id, r.stop_name, r.stop_count, r.rank) for r in
                 timetable.busiest_stops_by_mode(c["stop_times"], c["trips"], c["routes"], c["stops"]).collect())
    # T1 appears twice in trips and calls twice at P1 (2 x 2 = 4); the call whose trip id was NULL
    # reads '' and matches the '' trip (1 more), for each of P1's two names.
    assert got == [("Bus", "P1", "North", 5, 1), ("Bus", "P1", "North ", 5, 2), ("Bus", "P2", "South", 2, 3)]


def test_timetable_multiplies_by_calendar_and_stop_rows(feeds):
    c = feeds
    tt = timetable.consolidated_timetable(c["routes"], c["trips"], c["calendar"], c["stop_times"], c["stops"])
    per = {}
    for r in tt.collect():
        key = (r.route_id, r.trip_id, r.stop_id, r.stop_name)
        per[key] = per.get(key, 0) + 1
    # T1 rows: 2 trip rows x 2 calendar rows x calls (2 at P1 x 2 names, 1 at P2).
    assert per[("R2", "T1", "P1", "North")] == 2 * 2 * 2
    assert per[("R2", "T1", "P2", "South")] == 2 * 2
    # The '' trip matches the call whose trip id was NULL, so it is not a trip without calls.
    assert per[("R2", "", "P1", "North")] == 2 and ("R2", "", None, None) not in per
    # R1 has no trips (one row per route row); R3 has none either.
    assert per[("R1", None, None, None)] == 4 and per[("R3", None, None, None)] == 1
    assert ("R2", "T9", "P1", "North") not in per


def test_trips_per_line_merges_lines_and_counts_distinct_trips(feeds):
    got = sorted((r.route_type, r.route_short_name, r.trip_count)
                 for r in timetable.trips_per_line(feeds["routes"], feeds["trips"]).collect())
    assert got == [("Bus", "1", 2), ("Métro", "2", 0)]
