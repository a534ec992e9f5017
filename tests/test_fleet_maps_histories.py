"""Fleet, map, transfer and history jobs against plain Python versions of their rules."""

import collections
import datetime as dt
import math

import pytest

from oracle import data_dir
from test_service_reports import covers, same, seconds, services
from transitlake.operators import maps
from transitlake.plans import histories, reports
from transitlake.schemas import CURATED_SCHEMAS
from transitlake.sinks.history import read_history, rows_of_date, store_history, take_load_date

D = "ingest_date"
DAYS = [dt.date(2026, 1, 5) + dt.timedelta(7 * i) for i in range(5)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark):
    folder = data_dir(request.param)
    return folder, {t: [r.asDict() for r in df.collect()] for t, df in reports.curated(spark, folder).items()}


def plain_fleet(rows):
    """Sweeps over the starts and ends of every trip on every day it runs."""
    calendar, owners, times = services(rows), collections.defaultdict(set), collections.defaultdict(lambda: (set(), set()))
    for r in rows["routes"]:
        owners[r[D], r["route_id"]].add((r["agency_name"], r["route_type"]))
    for c in rows["stop_times"]:
        for found, column in zip(times[c[D], c["trip_id"]], ("departure_time", "arrival_time")):
            found |= {seconds(c[column])} - {None}
    running = collections.defaultdict(set)
    for t in rows["trips"]:
        departs, arrives = times[t[D], t["trip_id"]]
        if t["trip_id"] and departs and arrives and min(departs) < max(arrives):
            for r in calendar[t[D], t["service_id"]]:
                for i in range((r["end_date"] - r["start_date"]).days + 1 if r["start_date"] and r["end_date"] else 0):
                    day = r["start_date"] + dt.timedelta(i)
                    if covers(r, day):
                        for owner in owners[t[D], t["route_id"]]:
                            running[t[D], *owner].add((t["trip_id"], day.toordinal() * 86400 + min(departs), day.toordinal() * 86400 + max(arrives)))
    out = []
    for key, found in running.items():
        changes = collections.Counter()
        for _, start, stop in found:
            changes[start] += 1
            changes[stop] -= 1
        now = most = first = 0
        for moment in sorted(changes):
            now += changes[moment]
            if now > most:
                most, first = now, moment
        out.append((*key, most, dt.date.fromordinal(first // 86400), first % 86400))
    return out


def metres(a, b):
    """Great-circle distance by the angle between two vectors."""
    u, v = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in ((math.radians(x), math.radians(y)) for x, y in (a, b)))
    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(u, v) / 2))


def check_missing_transfers(found, rows):
    """Compares pairs and distances with all pairs of stops."""
    linked = {(t[D], *sorted((t["from_stop_id"], t["to_stop_id"]))) for t in rows["transfers"]}
    stops, expected = collections.defaultdict(lambda: collections.defaultdict(set)), {}
    for s in rows["stops"]:
        if s["stop_lat"] is not None and s["stop_lon"] is not None and abs(s["stop_lat"]) <= 90 and abs(s["stop_lon"]) <= 180:
            stops[s[D]][s["stop_id"]].add((float(s["stop_lat"]), float(s["stop_lon"])))
    for day, places in stops.items():
        for a in places:
            for b in places:
                if a < b and (day, a, b) not in linked and (m := min(metres(p, q) for p in places[a] for q in places[b])) <= 500:
                    expected[day, a, b] = m
    found = {(r[D], r.stop_id_a, r.stop_id_b): r.distance_m for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - m) < 1e-5 for k, m in expected.items())
    return found


def test_missing_transfers_at_the_poles_and_the_180th_meridian(spark):
    """Made-up stops at the seams of the map, some at the same place, some with impossible positions."""
    from decimal import Decimal

    places = [
        ("a", "0", "179.999"), ("b", "0", "-179.999"), ("c", "89.999", "0"), ("d", "89.999", "180"), ("e", "-90", "5"), ("f", "-90", "-100"),
        ("g", "10", "10"), ("G", "10", "10"), ("g ", "10.0044", "10"), ("h", "91", "10"), ("i", None, "10"), ("a", "10", "10.001"), ("a", "10", "10.001"),
    ]
    stops = [(i, "", lat and Decimal(lat), Decimal(lon), "", DAYS[0]) for i, lat, lon in places]
    transfers = [("g", "G", 3, None, DAYS[0]), ("f", "e", None, None, DAYS[1])]
    frames = {"stops": stops, "transfers": transfers}
    frames = {t: spark.createDataFrame(r, CURATED_SCHEMAS[t]) for t, r in frames.items()}
    found = check_missing_transfers(maps.missing_transfers(*frames.values()), {t: [r.asDict() for r in f.collect()] for t, f in frames.items()})
    assert {k[1:] for k in found} == {("a", "b"), ("c", "d"), ("e", "f"), ("G", "a"), ("a", "g"), ("G", "g "), ("g", "g ")}


def plain_periods(rows, dates):
    """(row, copies, first date, last date) of every longest run of dates."""
    counts = collections.defaultdict(dict)
    for day, row in rows:
        counts[row][day] = counts[row].get(day, 0) + 1
    out = []
    for row, found in counts.items():
        run = None
        for day in dates:
            if run and found.get(day) == run[1]:
                run[3] = day
            else:
                out += [tuple(run)] if run else []
                run = [row, found[day], day, day] if day in found else None
        out += [tuple(run)] if run else []
    return out


def test_snapshot_history(spark, feed, scratch):
    folder, rows = feed
    found = histories.snapshot_history(spark, folder, scratch)
    dates, expected = sorted({r[D] for t in rows.values() for r in t}), []
    for table, schema in CURATED_SCHEMAS.items():
        columns = [c for c in schema.names if c != D]
        totals = collections.defaultdict(lambda: [0, 0])
        for _, copies, first, last in plain_periods([(r[D], tuple(r[c] for c in columns)) for r in rows[table]], dates):
            totals[first, last][0] += 1
            totals[first, last][1] += copies
        expected += [(table, *k, *v) for k, v in totals.items()]
    same(found, expected)
    for day in dates:
        same(rows_of_date(spark, f"{scratch}/stops", CURATED_SCHEMAS["stops"], day), [tuple(r.values()) for r in rows["stops"] if r[D] == day])


def transfer_rows(spark, days):
    """Made-up transfers: rows that vanish, return, change their copies, and hold NULL."""
    copies = {"a": (1, 1, 0, 1, 1), "b": (2, 2, 1, 0, 0), None: (1, 1, 0, 1, 3), "c": (0, 0, 0, 0, 1)}
    rows = [(i, "z", None, 1, DAYS[d]) for i, n in copies.items() for d in days for _ in range(n[d])]
    return spark.createDataFrame(rows, CURATED_SCHEMAS["transfers"])


@pytest.mark.parametrize("at_once", [0, 1, 3, 5])
def test_histories_are_the_same_however_dates_are_taken(spark, scratch, at_once):
    schema, path = CURATED_SCHEMAS["transfers"], f"{scratch}/transfers"
    store_history(transfer_rows(spark, range(at_once)), path, DAYS[:at_once])
    for d in range(at_once, 5):
        for _ in range(2):  # the second time changes nothing
            take_load_date(transfer_rows(spark, [d]), path, DAYS[d])
    rows = [tuple(r) for r in transfer_rows(spark, range(5)).collect()]
    expected = plain_periods([(r[-1], r[:-1]) for r in rows], DAYS)
    same(read_history(spark, path, schema).drop("stands"), [(*row, *rest) for row, *rest in expected])
    for day in DAYS:
        same(rows_of_date(spark, path, schema, day), [r for r in rows if r[-1] == day])
    with pytest.raises(ValueError):
        take_load_date(transfer_rows(spark, [0]), path, DAYS[0])


def test_a_date_without_rows_ends_all_periods(spark, scratch):
    schema, path = CURATED_SCHEMAS["transfers"], f"{scratch}/transfers"
    store_history(transfer_rows(spark, [0]), path, DAYS[:1])
    take_load_date(transfer_rows(spark, []), path, DAYS[1])
    assert rows_of_date(spark, path, schema, DAYS[1]).isEmpty()
    take_load_date(transfer_rows(spark, [3]), path, DAYS[3])
    found = {(r.from_stop_id, r.valid_from, r.valid_to) for r in read_history(spark, path, schema).collect()}
    assert found == {("a", DAYS[0], DAYS[0]), ("b", DAYS[0], DAYS[0]), (None, DAYS[0], DAYS[0]), ("a", DAYS[3], DAYS[3]), (None, DAYS[3], DAYS[3])}
