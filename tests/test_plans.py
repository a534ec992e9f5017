"""Plan properties: no Python in the reports, date filters reach the scan, no unbounded broadcast."""

import datetime as dt
import re

import pytest

from oracle import data_dir
from transitlake.plans import reports, views


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "consolidated_timetable", "trips_per_line", "hourly_stop_frequency", "busiest_stops_by_mode",
    "stop_geo_coverage", "latest_snapshot", "single_line", "dated_timetable", "busiest_stops_top10",
    "clean_stop_times", "raw_stops",
])
def test_reports_run_without_python(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_dated_timetable_pushes_the_date_into_the_scans(spark):
    df = reports.dated_timetable(spark, data_dir("sf0.001"), dt.date(2026, 3, 16))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("EqualTo(feed_date,2026-03-16)") >= 4


def test_fact_table_is_never_a_broadcast_build_side(spark):
    text = plan_text(reports.consolidated_timetable(spark, data_dir("sf0.001")))
    for block in text.split("BroadcastExchange")[1:]:
        head = block.split("Exchange")[0]
        assert "stop_times" not in head


def test_views_work_inside_with_clauses(spark):
    counts = {r.view_name: r.row_count for r in views.sql_views(spark, data_dir("sf0.001")).collect()}
    assert set(counts) == {"routes", "trips", "stops", "stop_times", "calendar", "transfers",
                           "consolidated_timetable", "trips_per_line", "hourly_stop_frequency",
                           "busiest_stops_by_mode", "stop_geo_coverage"}
    n = spark.sql("WITH b AS (SELECT * FROM busiest_stops_by_mode WHERE rank <= :k) SELECT COUNT(*) FROM b",
                  args={"k": 3}).first()[0]
    assert 0 < n <= counts["busiest_stops_by_mode"]


def test_views_start_no_job_and_pass_on_date_filters(spark):
    tables, context = reports.curated(spark, data_dir("sf0.001")), spark.sparkContext
    context.setJobGroup("views", "registering views")
    views.register_views(tables)
    assert not context.statusTracker().getJobIdsForGroup("views")
    context.setJobGroup("others", "")
    found = spark.sql("SELECT * FROM busiest_stops_by_mode WHERE ingest_date = DATE '2026-03-16'")
    text = found._jdf.queryExecution().sparkPlan().toString()
    scans = [s for s in text.split("FileScan")[1:] if "struct<trip_id:string,stop_id:string" in s.split("\n")[0]]
    assert scans and all("EqualTo(feed_date,2026-03-16)" in s for s in scans)


def shuffle_keys(df):
    """The columns that each shuffle by hash deals rows by."""
    found = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(df))
    return [set(re.findall(r"(\w+)#", keys)) for keys in found]
