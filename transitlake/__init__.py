"""Spark-native processing of public-transport timetables published as GTFS feeds.

A feed is a set of comma-separated files (agency, routes, trips, stops,
stop_times, calendar, transfers).  The library scans feeds, cleans them into
typed tables stamped with a load date, stores one replaceable snapshot per
date, and computes the timetable analytics on top: the consolidated
timetable, trips per line, hourly stop frequency, busiest stops per mode and
stop locations for maps.

Every function takes DataFrames (or a SparkSession plus paths) and returns
DataFrames; importing the package starts nothing.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sinks", "sources", "streaming"]
