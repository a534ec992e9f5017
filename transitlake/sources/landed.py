"""Feed files as landed tables.

A landing area holds one Parquet table per feed file (agency, routes, trips,
stops, stop_times, calendar, transfers).  Each row is a line of that file, all
values as nullable text, plus ``feed_date``: the publication date of the feed
it came from.  The rows of all seven tables sharing a feed_date form one feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import FEED_DATE, FEED_FILES


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landed rows of one feed file, every feed date included."""
    if table not in FEED_FILES and table != "notifications":
        raise ValueError(f"unknown feed table {table!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def landed_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven landed feed tables, keyed by file name."""
    return {t: read_landed(spark, folder, t) for t in FEED_FILES}


def feed_of_date(feeds: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The one feed published on ``day``, without its feed_date column, as a scan would give it.

    The date filter is pushed into the Parquet scan.
    """
    lit = F.lit(day).cast("date")
    return {t: df.where(F.col(FEED_DATE) == lit).drop(FEED_DATE) for t, df in feeds.items()}


def feed_dates(feeds: dict[str, DataFrame]) -> list[dt.date]:
    """The publication dates present in the landed tables, oldest first.

    Only the partition-like date column is read and de-duplicated by Spark; the
    driver receives one value per feed.
    """
    dates = None
    for df in feeds.values():
        d = df.select(FEED_DATE).distinct()
        dates = d if dates is None else dates.union(d)
    return [r[0] for r in dates.distinct().orderBy(FEED_DATE).collect()]
