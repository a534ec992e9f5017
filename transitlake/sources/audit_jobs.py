"""The ingest audit over a landing area of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans.loads import load_landed_feeds
from transitlake.schemas import FEED_DATE
from transitlake.sources.audit import AUDIT_SCHEMA, ingest_audit as count_files
from transitlake.sources.landed import landed_feeds


def ingest_audit(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed feed; returns the rows and columns read of each feed file and date.

    The rows are counted by the jobs that read them for the load.  Only a file whose
    load had to be repeated date by date is counted anew.
    """
    feeds, reads = landed_feeds(spark, landing_dir), {}
    load_landed_feeds(spark, landing_dir, warehouse, reads=reads)
    rows = [
        (table, day, n, len([c for c in feeds[table].columns if c != FEED_DATE]))
        for table, counts in reads.items() for day, n in counts.items() if n
    ]
    found = spark.createDataFrame(rows, AUDIT_SCHEMA)
    missed = {t: df for t, df in feeds.items() if t not in reads}
    return found.union(count_files(missed)) if missed else found
