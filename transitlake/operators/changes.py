"""What changed between one feed and the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.schemas import LOAD_DATE as D

CALL = ("stop_sequence", "stop_id", "arrival_time", "departure_time")
#: Tasks that share the calls without a trip id.
BLANK_SHARES = 64


def call_digests(stop_times: DataFrame) -> DataFrame:
    """(ingest_date, trip_id, calls): a digest of each trip's distinct calls, whatever their order.

    The calls of a trip travel to one task once, and only their digest goes on from there; those without a
    trip id, which may be many, are dealt over several tasks.  Hashes of the calls are combined by exclusive or.  With two
    64-bit hashes and the number of calls, different calls practically never agree.
    """
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    values = [*CALL, *(F.col(c).isNull() for c in CALL)]
    share = F.when(F.col("trip_id") == "", F.pmod(F.xxhash64(*CALL), F.lit(BLANK_SHARES))).otherwise(0)
    calls = stop_times.select(D, "trip_id", share.alias("share"), *CALL).repartition(D, "trip_id", "share").distinct()
    shares = calls.groupBy(D, "trip_id", "share").agg(
        F.count("*").alias("calls"),
        F.bit_xor(F.xxhash64(*values)).alias("one"),
        F.bit_xor(F.xxhash64(F.lit("calls"), *values)).alias("other"),
    )
    digest = F.struct(F.sum("calls").alias("calls"), F.bit_xor("one").alias("one"), F.bit_xor("other").alias("other"))
    return shares.groupBy(D, "trip_id").agg(digest.alias("calls"))


def timetable_changes(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips added, removed, changed and unchanged per line, each load date against the one before it.

    A trip that moved to another line is removed from one and added to the other.  The
    oldest load date has nothing to be compared with and gives no rows.
    """
    # One row for each load date.
    dates = trips.select(D).distinct()
    in_order = Window.orderBy(D)
    dates = dates.select(D, F.lag(D).over(in_order).alias("previous_date"), F.lead(D).over(in_order).alias("next_date"))
    known = trips.select(D, "route_id", "trip_id").distinct().join(call_digests(stop_times), [D, "trip_id"], "left")
    # Every trip counts on its own date and as the past of the next one; both meet in one aggregation.
    known = known.join(F.broadcast(dates.select(D, "next_date")), D)
    seen = known.select(
        "route_id", "trip_id", "calls", F.inline(F.array(
            F.struct(F.col(D).alias("day"), F.lit(True).alias("now")),
            F.struct(F.col("next_date").alias("day"), F.lit(False).alias("now")),
        ))
    )
    now, calls = F.col("now"), F.struct("calls")
    compared = seen.where("day IS NOT NULL").groupBy("day", "route_id", "trip_id").agg(
        F.max(F.when(now, calls)).alias("new"), F.max(F.when(~now, calls)).alias("old")
    )
    old, new = F.col("old"), F.col("new")
    same = new["calls"].eqNullSafe(old["calls"])
    both = old.isNotNull() & new.isNotNull()
    counts = compared.groupBy(F.col("day").alias(D), "route_id").agg(
        F.count_if(old.isNull()).alias("trips_added"),
        F.count_if(new.isNull()).alias("trips_removed"),
        F.count_if(both & ~same).alias("trips_changed"),
        F.count_if(both & same).alias("trips_unchanged"),
    )
    past = F.broadcast(dates.where("previous_date IS NOT NULL").select(D, "previous_date"))
    return counts.join(past, D).select(
        D, "previous_date", "route_id", "trips_added", "trips_removed", "trips_changed", "trips_unchanged"
    )
