"""How soon each stop can be reached from one stop, by trips and on foot."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.times import service_seconds
from transitlake.operators.service import services_of_load_date
from transitlake.plans.workspace import checkpoint_root, new_workspace
from transitlake.schemas import LOAD_DATE as D

#: A transfer of this type can't be made.
NO_TRANSFER = 3
LATEST = (1 << 31) - 1
#: The calls at one stop are dealt into this many parts.
SLICES = 16


def usable_calls(trips: DataFrame, calendar: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct calls (stop, place in the trip, arrival and departure second) of the trips that run on the load date."""
    running = trips.join(services_of_load_date(calendar), [D, "service_id"], "left_semi").select(D, "trip_id").distinct()
    calls = stop_times.where("trip_id != '' AND stop_id != '' AND stop_sequence IS NOT NULL").select(
        D, "trip_id", "stop_id", "stop_sequence",
        service_seconds("arrival_time").alias("arrives"), service_seconds("departure_time").alias("departs"),
    )
    return calls.where("arrives IS NOT NULL OR departs IS NOT NULL").join(running, [D, "trip_id"], "left_semi").distinct()


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` in one part for each shuffle partition, by ``columns``."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def store_dealt(rows: DataFrame, *columns: str) -> str:
    """Store rows dealt by ``columns`` as a table and return its name; a join on these moves only the other side."""
    spark, name = rows.sparkSession, f"dealt_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), *columns)
    writer.option("path", new_workspace(spark, name)).saveAsTable(name)
    return name


def dealt_calls(calls: DataFrame) -> tuple[str, str]:
    """Tables of the calls dealt by stop, to be boarded, and by trip, as one row with all that can be left.

    A busy stop's calls are dealt into slices.
    """
    boarded = calls.where("departs IS NOT NULL").select(D, "stop_id", trip_slice("trip_id"), "trip_id", "stop_sequence", "departs")
    left = F.struct("stop_sequence", "stop_id", "arrives", F.lit(None).cast("int").alias("departs"))
    trips = dealt(calls.where("arrives IS NOT NULL"), D, "trip_id").groupBy(D, "trip_id").agg(F.collect_list(left).alias("calls"))
    by_stop = D, "stop_id", "slice"
    return store_dealt(dealt(boarded, *by_stop), *by_stop), store_dealt(trips, D, "trip_id")


def trip_slice(trip: str) -> Column:
    """The slice of its stops' calls that a trip belongs to."""
    return F.pmod(F.hash(trip), F.lit(SLICES)).alias("slice")


def rides_from(reached: DataFrame, boarded: DataFrame, trips: DataFrame) -> DataFrame:
    """(ingest_date, stop_id, arrival) of every call that a trip boarded at a ``reached`` stop makes after that."""
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    met = boarded.join(reached.select(D, "stop_id", "arrival", slices), [D, "stop_id", "slice"]).where("departs >= arrival")
    boards = F.struct("stop_sequence", F.lit(None).cast("string").alias("stop_id"), F.lit(None).cast("int").alias("arrives"), "departs")
    boards = met.groupBy(D, "trip_id").agg(F.collect_list(boards).alias("boards"))
    calls = trips.join(boards, [D, "trip_id"]).select(D, "trip_id", F.inline(F.concat("calls", "boards")))
    before = Window.partitionBy(D, "trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    calls = calls.withColumn("boards", F.min("departs").over(before)).where("boards <= arrives")
    return calls.select(D, "stop_id", F.col("arrives").cast("long").alias("arrival"))


def earliest_arrivals(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, transfers: DataFrame, start: str, second: int
) -> DataFrame:
    """(ingest_date, stop_id, arrival): the least second at which each stop can be reached.

    The journey begins at ``start`` at ``second`` of the load date.  Changes take no time; a
    transfer takes its minimum time.  Each round rides and walks on from the stops that the round before
    reached or improved, until nothing improves, so there are about as many rounds as the longest best journey has legs.
    A trip is looked at as a whole: a call can be reached if the earliest departure among the
    boarded calls before it isn't later than its arrival, hence no pairs of calls are made.  All calls are moved
    once, before the first round; a round moves only what it boards and reaches.
    """
    spark = stop_times.sparkSession
    checkpoint_root(spark)
    tables = dealt_calls(usable_calls(trips, calendar, stop_times).checkpoint())
    boarded, whole = (spark.table(name) for name in tables)
    seconds = F.greatest(F.coalesce("min_transfer_time", F.lit(0)), F.lit(0)).cast("long")
    walks = transfers.where((F.coalesce("transfer_type", F.lit(0)) != NO_TRANSFER) & F.expr("from_stop_id != '' AND to_stop_id != ''"))
    walks = walks.groupBy(D, F.col("from_stop_id").alias("stop_id"), "to_stop_id").agg(F.min(seconds).alias("seconds")).checkpoint()
    dates = reduce(DataFrame.union, [t.select(D) for t in (trips, calendar, stop_times, transfers)]).distinct()
    best = dates.select(D, F.lit(start).alias("stop_id"), F.lit(second).cast("long").alias("arrival")).checkpoint()
    reached = best
    try:
        while not reached.isEmpty():
            rides = rides_from(reached, boarded, whole)
            walked = walks.join(reached, [D, "stop_id"]).select(D, F.col("to_stop_id").alias("stop_id"), (F.col("arrival") + F.col("seconds")).alias("arrival"))
            now = rides.union(walked.where(F.col("arrival") <= LATEST)).groupBy(D, "stop_id").agg(F.min("arrival").alias("arrival"))
            known = best.withColumnRenamed("arrival", "known")
            reached = now.join(known, [D, "stop_id"], "left").where("known IS NULL OR arrival < known").drop("known").checkpoint()
            best = best.union(reached).groupBy(D, "stop_id").agg(F.min("arrival").alias("arrival")).checkpoint()
    finally:
        for name in tables:
            spark.sql(f"DROP TABLE {name}")
    return best.withColumn("arrival", F.col("arrival").cast("int"))
