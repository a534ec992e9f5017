"""Row and column counts of feed files as they are read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.schemas import FEED_COLUMNS, FEED_DATE


AUDIT_SCHEMA = "table_name string, feed_date date, rows_read bigint, columns_read int"


def file_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows per feed date of one scanned table, with its column count (feed_date excluded).

    Duplicate rows and rows with NULL or '' keys all count.  The count is a
    partial-then-final aggregate on the date, so only one row per date and
    task crosses the shuffle.
    """
    columns = len([c for c in df.columns if c != FEED_DATE])
    return df.groupBy(FEED_DATE).agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit(table).alias("table_name"),
        FEED_DATE,
        F.col("rows_read").cast("long"),
        F.lit(columns).cast("int").alias("columns_read"),
    )


def ingest_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, feed date) present: rows read and columns read."""
    return reduce(DataFrame.unionByName, [file_counts(df, t) for t, df in feeds.items()])


def _audit_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, feed_date, COUNT(*) AS rows_read, CAST({len(cols)} AS INTEGER) AS columns_read "
        f"FROM {t} GROUP BY feed_date"
        for t, cols in FEED_COLUMNS.items()
    )


# Reference SQL of the audit over the landed tables (one view per feed file).
INGEST_AUDIT_SQL = _audit_sql()
