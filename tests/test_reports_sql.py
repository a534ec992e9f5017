"""Reports and cleaning against their reference SQL, on the small tables and on the odd-rows copy."""

import os

import pytest

from oracle import assert_same_rows, data_dir
from transitlake.plans import reports

CHECKED = [
    "clean_routes", "clean_trips", "clean_stops", "clean_stops_double", "clean_stop_times", "clean_calendar",
    "clean_transfers", "raw_stop_times", "raw_trips", "raw_routes", "raw_stops", "consolidated_timetable",
    "trips_per_line", "hourly_stop_frequency", "busiest_stops_by_mode", "stop_geo_coverage", "latest_snapshot",
    "single_line", "dated_timetable", "single_line_timetable", "busiest_stops_top10",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.exists(os.path.join(path, "stop_times.parquet")):
        pytest.skip(f"no feed tables in {folder}")
    assert_same_rows(getattr(reports, name)(spark, path), getattr(reports, name.upper() + "_SQL"), path) >= 0
