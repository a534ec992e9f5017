"""Cleaning and reports give the same rows whether ANSI SQL mode is on or off."""

import collections

import pytest

from oracle import data_dir
from transitlake.plans import reports


@pytest.mark.parametrize("name", [
    "clean_routes", "clean_trips", "clean_stops", "clean_stop_times", "clean_calendar", "clean_transfers",
    "raw_stops", "raw_routes", "trips_per_line", "stop_geo_coverage",
])
def test_same_rows_with_ansi_on_and_off(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(collections.Counter(map(tuple, getattr(reports, name)(spark, folder).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
