"""The warehouse's curated tables as row histories."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.reports import curated
from transitlake.plans.workspace import new_workspace
from transitlake.schemas import CURATED_SCHEMAS
from transitlake.schemas import LOAD_DATE as D
from transitlake.sinks.history import read_history, store_history, take_load_date


def load_dates(tables: dict[str, DataFrame]) -> list[dt.date]:
    """The load dates found in any of the tables, in order."""
    found = reduce(DataFrame.union, [t.select(D).distinct() for t in tables.values()]).distinct()
    return sorted(r[D] for r in found.collect())


def history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, valid_from, valid_to, versions, row_count) of the histories in ``folder``."""
    counts = []
    for table, schema in CURATED_SCHEMAS.items():
        periods = read_history(spark, f"{folder}/{table}", schema).groupBy("valid_from", "valid_to")
        counts.append(periods.agg(F.count("*").alias("versions"), F.sum("copies").alias("row_count")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.union, counts)


def snapshot_history(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Store every landed feed in row histories and report how long rows stand.

    The feeds up to the last but one are stored at once; the newest is then taken in as
    a weekly load does it.
    """
    folder = folder or f"{new_workspace(spark, 'histories')}/curated"
    tables = curated(spark, feed_dir)
    dates = load_dates(tables)
    for table, rows in tables.items():
        store_history(rows.where(F.col(D).isin(dates[:-1])), f"{folder}/{table}", dates[:-1])
        for day in dates[-1:]:
            take_load_date(rows.where(F.col(D) == F.lit(day)), f"{folder}/{table}", day)
    return history_periods(spark, folder)
