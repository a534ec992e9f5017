"""Row histories: tables that store each distinct row once for as long as it stands.

Full copies of a table, one for each load date, mostly repeat each other.  A history keeps
one row per period instead: a longest run of load dates on which a row stands with the same number of copies.
Periods that end with the newest load date lie apart from the closed ones (partition column
``stands``), so taking in a new date reads and writes only them and what has ended; closed periods are never touched again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.schemas import LOAD_DATE

PARTITIONS = ("stands", "valid_to")
#: Copies of a row are written out in blocks of this many.
BLOCK = 65_536


def _columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name != LOAD_DATE]


def history_schema(schema: T.StructType) -> T.StructType:
    """Schema of the history of a table with ``schema``."""
    kept = T.StructType([f for f in schema.fields if f.name != LOAD_DATE])
    return kept.add("copies", "long").add("valid_from", "date").add("stands", "boolean").add("valid_to", "date")


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The periods of every row of the table with ``schema`` whose history lies at ``path``."""
    return spark.read.schema(history_schema(schema)).parquet(path)


def _write(periods: DataFrame, path: str, mode: str) -> None:
    periods.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*PARTITIONS).parquet(path)


def store_history(rows: DataFrame, path: str, load_dates: list[dt.date]) -> None:
    """Store the history of a table of full copies over ``load_dates``, which must be in order.

    Replaces what is at ``path``.  Dates on which other tables of the warehouse were loaded and this one had no
    rows belong into the list too: they end the periods before them.
    """
    columns = _columns(rows.schema)
    # One row for each load date.
    dates = rows.sparkSession.createDataFrame(list(enumerate(load_dates)), f"number long, {LOAD_DATE} date")
    counted = rows.groupBy(*columns, LOAD_DATE).agg(F.count("*").alias("copies")).join(F.broadcast(dates), LOAD_DATE)
    # Neighbouring dates have the same distance to their place among the dates of the row.
    place = F.row_number().over(Window.partitionBy(*columns, "copies").orderBy("number"))
    periods = counted.withColumn("run", F.col("number") - place).groupBy(*columns, "copies", "run").agg(
        F.min(LOAD_DATE).alias("valid_from"), F.max(LOAD_DATE).alias("valid_to")
    )
    newest = F.lit(load_dates[-1] if load_dates else None).cast("date")
    _write(periods.drop("run").withColumn("stands", F.col("valid_to") == newest), path, "static")


def take_load_date(rows: DataFrame, path: str, day: dt.date) -> None:
    """Take the full copy of a newer load date, ``rows``, into the history at ``path``.

    May be run again after a failure at any point: the periods that stood before stay until all others are written.
    A date that was taken completely is left as it is; an older one is refused.
    """
    spark, columns = rows.sparkSession, _columns(rows.schema)
    standing = read_history(spark, path, rows.schema).where("stands")
    # One date, or two after a failure.
    dates = [r.valid_to for r in standing.select("valid_to").distinct().collect()]
    if any(d > day for d in dates):
        raise ValueError(f"the history holds a newer load date than {day}")
    previous = max((d for d in dates if d < day), default=None)
    if day in dates and previous is None:
        return
    before, today = F.lit(previous).cast("date"), F.lit(day)
    old = standing.where(F.col("valid_to") == before).select(*columns, "copies", "valid_from", F.lit(None).cast("long").alias("now"))
    new = rows.select(*columns, F.lit(None).cast("long").alias("copies"), F.lit(None).cast("date").alias("valid_from"), F.lit(1).cast("long").alias("now"))
    met = old.unionByName(new).groupBy(*columns).agg(*[f(c).alias(c) for f, c in ((F.max, "copies"), (F.max, "valid_from"), (F.sum, "now"))])
    same = F.col("copies").eqNullSafe(F.col("now"))
    kept = F.struct("copies", "valid_from", same.alias("stands"), F.when(same, today).otherwise(before).alias("valid_to"))
    begun = F.struct(F.col("now").alias("copies"), today.alias("valid_from"), F.lit(True).alias("stands"), today.alias("valid_to"))
    periods = F.array_compact(F.array(F.when(F.col("copies").isNotNull(), kept), F.when(F.col("now").isNotNull() & ~same, begun)))
    _write(met.select(*columns, F.inline(periods)), path, "dynamic")
    if previous is not None:
        stored = [f for f in history_schema(rows.schema).fields if f.name not in PARTITIONS]
        empty = spark.createDataFrame([], T.StructType(stored))
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/stands=true/valid_to={previous.isoformat()}")


def rows_of_date(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """The full copy of one load date, rebuilt from the history with every duplicate."""
    found = read_history(spark, path, schema).where(F.lit(day).between(F.col("valid_from"), F.col("valid_to")))
    blocks = found.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(BLOCK).cast("long"))))
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.col("first"), F.least(F.col("first") + BLOCK, F.col("copies")) - 1)))
    return copies.withColumn(LOAD_DATE, F.lit(day)).select(*schema.names)
