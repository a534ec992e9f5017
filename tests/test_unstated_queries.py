"""Queries whose result plain SQL cannot state exactly, checked against exact or brute-force versions."""

import collections

import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from transitlake.plans import reports
from transitlake.schemas import RAW_COLUMN_KINDS


def _bounded(exact, approx, small_exact):
    assert set(exact) == set(approx)
    within5 = 0
    for k, e in exact.items():
        a = approx[k]
        if e <= small_exact:
            assert a == e, (k, e, a)
        assert abs(a - e) <= 0.15 * max(e, 1), (k, e, a)
        within5 += abs(a - e) <= 0.05 * max(e, 1)
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_approx_counts_stay_within_bounds(spark, sf):
    d = data_dir(sf)
    keys = ["stop_id", "stop_name", "hour_of_day", "ingest_date"]
    ex = {tuple(r[k] for k in keys): r.trip_count for r in reports.hourly_stop_frequency(spark, d).collect()}
    ap = {tuple(r[k] for k in keys): r.trip_count for r in reports.approx_hourly_stop_frequency(spark, d).collect()}
    _bounded(ex, ap, 10)
    keys = ["ingest_date", "route_type", "route_short_name"]
    ex = {tuple(r[k] for k in keys): r.trip_count for r in reports.trips_per_line(spark, d).collect()}
    ap = {tuple(r[k] for k in keys): r.trip_count for r in reports.approx_trips_per_line(spark, d).collect()}
    _bounded(ex, ap, 10)


def test_preview_is_a_sub_multiset(spark):
    d = data_dir("sf0.001")
    preview = collections.Counter(map(tuple, reports.table_preview(spark, d).collect()))
    full = collections.Counter(map(tuple, reports.clean_stop_times(spark, d).collect()))
    assert sum(preview.values()) == min(500, sum(full.values()))
    assert all(full[k] >= n for k, n in preview.items())


def _varchar(table):
    return {c for c, k in RAW_COLUMN_KINDS[table].items() if k == "varchar"}
