"""Service, change, quality and reach reports against plain Python versions of their rules."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from transitlake.operators import changes, reach
from transitlake.plans import reports
from transitlake.schemas import CURATED_SCHEMAS

FOLDERS = ["sf0.001", "odd"]
D = "ingest_date"
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request, spark):
    folder = data_dir(request.param)
    rows = {t: [r.asDict() for r in df.collect()] for t, df in reports.curated(spark, folder).items()}
    return folder, rows


def same(df, expected):
    found = collections.Counter(tuple(r) for r in df.collect())
    expected = collections.Counter(expected)
    assert found == expected, (list((found - expected).items())[:3], list((expected - found).items())[:3])


def covers(row, day):
    return bool(row["start_date"] and row["end_date"] and row["start_date"] <= day <= row["end_date"] and row[WEEKDAYS[day.weekday()]] == 1)


def services(rows):
    found = collections.defaultdict(list)
    for r in rows["calendar"]:
        found[r[D], r["service_id"]].append(r)
    return found


def lines(rows):
    found = collections.defaultdict(set)
    for r in rows["routes"]:
        found[r[D], r["route_id"]].add((r["route_type"], r["route_short_name"]))
    return found


def seconds(text):
    if text is None or not re.fullmatch("[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]", text):
        return None
    h, m, s = map(int, text.split(":"))
    return h * 3600 + m * 60 + s


def test_calls_that_differ_by_the_place_of_a_null_are_changes(spark):
    """Made-up trips whose calls hold the same values in other columns."""
    days = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    trips = spark.createDataFrame([("T", "R", "S", "", "", "", d) for d in days], CURATED_SCHEMAS["trips"])
    calls = [("T", "A", "x", None, 1, days[0]), ("T", "A", None, "x", 1, days[1])]
    found = changes.timetable_changes(trips, spark.createDataFrame(calls, CURATED_SCHEMAS["stop_times"])).collect()
    assert [(r.trips_changed, r.trips_unchanged) for r in found] == [(1, 0)]


def plain_arrivals(rows, start, second):
    """A shortest-path search that tries every ride and walk again until nothing improves."""
    calendar, out = services(rows), []
    for day in {r[D] for t in ("trips", "calendar", "stop_times", "transfers") for r in rows[t]}:
        usable = {t["trip_id"] for t in rows["trips"] if t[D] == day and any(covers(r, day) for r in calendar[day, t["service_id"]])}
        trips = collections.defaultdict(set)
        for c in rows["stop_times"]:
            if c[D] == day and c["trip_id"] in usable - {""} and c["stop_id"] and c["stop_sequence"] is not None:
                trips[c["trip_id"]].add((c["stop_sequence"], c["stop_id"], seconds(c["arrival_time"]), seconds(c["departure_time"])))
        walks = [r for r in rows["transfers"] if r[D] == day and r["transfer_type"] != 3 and r["from_stop_id"] and r["to_stop_id"]]
        best, improved = {start: second}, True
        while improved:
            improved = False
            found = [(w["to_stop_id"], best[w["from_stop_id"]] + max(w["min_transfer_time"] or 0, 0)) for w in walks if w["from_stop_id"] in best]
            for calls in trips.values():
                boarded = [(n, leaves) for n, stop, _, leaves in calls if leaves is not None and stop in best and leaves >= best[stop]]
                found += [(stop, at) for n, stop, at, _ in calls if at is not None and any(b < n and leaves <= at for b, leaves in boarded)]
            for stop, at in found:
                if at < best.get(stop, 1 << 40):
                    best[stop], improved = at, True
        out += [(day, stop, at) for stop, at in best.items()]
    return out


def test_earliest_arrivals_with_loops_nights_and_walks(spark):
    """A made-up feed: a loop, a trip past midnight, walks that go back, and a trip that doesn't run."""
    day = dt.date(2026, 3, 2)
    rows = {
        "trips": [("L", "", "on"), ("N", "", "on"), ("X", "", "off"), ("", "", "on")],
        "calendar": [("on", 1, day), ("off", 0, day)],
        "stop_times": [
            ("L", "A", "08:00:00", "08:00:00", 1), ("L", "B", "08:10:00", "08:10:00", 2), ("L", "A", "08:20:00", "08:20:00", 3),
            ("L", "C", "8:30:00", "8:30:00", 4), ("N", "C", "", "23:50:00", 9), ("N", "D", "25:10:00", "", 10), ("N", "E", "23:00:00", "", 11),
            ("X", "A", "08:00:00", "08:00:00", 1), ("X", "F", "08:01:00", "08:01:00", 2), ("", "A", "08:00:00", "08:00:00", 1), ("", "G", "08:01:00", "08:01:00", 2),
        ],
        "transfers": [("D", "H", 2, 60), ("H", "D", None, None), ("D", "I", 3, 0), ("B", "C", 2, -5), ("A", "", 0, 0)],
    }
    frames = {
        "trips": [(t, r, s, "", "", "", day) for t, r, s in rows["trips"]],
        "calendar": [(s, *[on] * 7, d, d, day) for s, on, d in rows["calendar"]],
        "stop_times": [(*r, day) for r in rows["stop_times"]],
        "transfers": [(*r, day) for r in rows["transfers"]],
    }
    frames = {t: spark.createDataFrame(r, CURATED_SCHEMAS[t]) for t, r in frames.items()}
    found = reach.earliest_arrivals(*frames.values(), "A", 8 * 3600)
    clock = {"A": 28800, "B": 29400, "C": 29400, "D": 90600, "H": 90660}
    same(found, [(day, stop, at) for stop, at in clock.items()])
    same(found, plain_arrivals({t: [r.asDict() for r in f.collect()] for t, f in frames.items()}, "A", 8 * 3600))


def test_rounds_leave_stored_calls_where_they_are(spark):
    calls = spark.sql(
        "SELECT DATE '2026-03-02' AS ingest_date, 'T' AS trip_id, * FROM VALUES ('A', 1, NULL, 10), ('B', 2, 20, 21), ('C', 3, 30, NULL)"
        " AS c(stop_id, stop_sequence, arrives, departs)"
    )
    reached = spark.createDataFrame([(dt.date(2026, 3, 2), "B", 5)], "ingest_date date, stop_id string, arrival long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = reach.dealt_calls(calls)
    try:
        rides = reach.rides_from(reached, *(spark.table(t) for t in tables))
        plan = rides._jdf.queryExecution().executedPlan().toString()
        assert [(r.stop_id, r.arrival) for r in rides.collect()] == [("C", 30)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for t in tables:
            spark.sql(f"DROP TABLE {t}")
    # Only the reached stops and the boarded trips move.
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 2
