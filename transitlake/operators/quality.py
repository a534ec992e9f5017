"""How sound the ids of a feed are: blank, repeated, or pointing at nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.schemas import FEED_DATE

#: (table, column, table whose key the column holds); a table's own key comes first.
ID_COLUMNS = (
    ("agency", "agency_id", "agency"),
    ("routes", "route_id", "routes"),
    ("trips", "trip_id", "trips"),
    ("stops", "stop_id", "stops"),
    ("calendar", "service_id", "calendar"),
    ("routes", "agency_id", "agency"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar"),
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
    ("transfers", "from_stop_id", "stops"),
    ("transfers", "to_stop_id", "stops"),
)
KEYS = {table: i for i, (table, _, target) in enumerate(ID_COLUMNS) if table == target}


def id_mentions(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed_date, place, target, id) of every id column of every row; ``place`` is its number in ``ID_COLUMNS``.

    Each table is scanned once.  A blank id is NULL.
    """
    parts = []
    for table in dict.fromkeys(t for t, *_ in ID_COLUMNS):
        own = [(i, column, target) for i, (t, column, target) in enumerate(ID_COLUMNS) if t == table]
        mentions = [
            F.struct(F.lit(i).alias("place"), F.lit(target).alias("target"), F.nullif(F.col(c), F.lit("")).alias("id"))
            for i, c, target in own
        ]
        parts.append(feeds[table].select(FEED_DATE, F.inline(F.array(*mentions))))
    return reduce(DataFrame.union, parts)


def feed_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows with blank, repeated and unknown ids, per feed date and id column.

    All tables are counted together by id, so one aggregation tells for each id which
    columns mention it, how often, and whether its own table has it.  Rows of a hot or blank
    id are counted inside the tasks that read them.
    """
    times = [F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(len(ID_COLUMNS))]
    ids = id_mentions(feeds).groupBy(FEED_DATE, "target", "id").agg(*times)
    filled, nothing = F.col("id").isNotNull(), F.lit(0).cast("long")
    totals = []
    for i, (table, column, target) in enumerate(ID_COLUMNS):
        n, key = F.col(f"n{i}"), table == target
        repeated = F.coalesce(F.sum(F.when(filled & (n > 1), n)), nothing) if key else F.lit(None).cast("long")
        unknown = F.lit(None).cast("long") if key else F.coalesce(F.sum(F.when(filled & (F.col(f"n{KEYS[target]}") == 0), n)), nothing)
        totals.append(F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.sum(n).alias("row_count"),
            F.coalesce(F.sum(F.when(~filled, n)), nothing).alias("blank_rows"),
            repeated.alias("repeated_rows"),
            unknown.alias("unknown_rows"),
        ))
    return ids.groupBy(FEED_DATE).agg(F.array(*totals).alias("found")).select(FEED_DATE, F.inline("found"))
