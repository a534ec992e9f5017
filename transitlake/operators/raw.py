"""Typing of feed files for the raw tables.

The raw load keeps every column of stop_times, trips, routes and stops, typed
by the raw schema (:data:`transitlake.schemas.RAW_COLUMN_KINDS`): nothing is
trimmed, dropped or deduplicated and NULL stays NULL.  A load date in which
some VARCHAR(200) value is longer than 200 characters is rejected as a whole,
as a database with that DDL would refuse the insert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import lenient_integer, raw_decimal
from transitlake.operators.curate import load_date_column
from transitlake.schemas import LOAD_DATE, RAW_COLUMN_KINDS, VARCHAR_LIMIT


def _typed(c: str, kind: str, present: bool) -> Column:
    if not present:
        src = F.lit(None).cast("string")
    else:
        src = F.col(c)
    if kind in ("varchar", "text"):
        return src.cast("string")
    if kind == "smallint":
        return lenient_integer(src, "smallint")
    if kind == "int":
        return lenient_integer(src, "int")
    if kind == "numeric":
        return raw_decimal(src)
    raise ValueError(f"unknown raw column kind {kind!r}")


def raw_typed(df: DataFrame, table: str, load_date: dt.date | None = None) -> DataFrame:
    """Every file column of ``table`` typed by the raw schema, plus the load date.

    Columns absent from the file become NULL.  Over-long values are not
    checked here; see :func:`raw_table`.
    """
    kinds = RAW_COLUMN_KINDS[table]
    cols = [_typed(c, k, c in df.columns).alias(c) for c, k in kinds.items()]
    return df.select(*cols, load_date_column(df, load_date).alias(LOAD_DATE))


def varchar_columns(table: str) -> list[str]:
    """The VARCHAR(200) columns of a raw table."""
    return [c for c, k in RAW_COLUMN_KINDS[table].items() if k == "varchar"]


def overlong_dates(typed: DataFrame, table: str) -> DataFrame:
    """Load dates of ``typed`` holding a VARCHAR value longer than the column allows.

    One row per rejected date with the offending column count, computed as a
    partial-then-final aggregate, so its size is bounded by the number of dates.
    """
    lengths = [F.coalesce(F.length(c), F.lit(0)) for c in varchar_columns(table)]
    longest = F.greatest(*lengths) if len(lengths) > 1 else lengths[0]
    return (
        typed.select(LOAD_DATE, longest.alias("_longest"))
        .where(F.col("_longest") > VARCHAR_LIMIT)
        .groupBy(LOAD_DATE)
        .agg(F.max("_longest").alias("longest_value"))
    )


def raw_table(df: DataFrame, table: str, load_date: dt.date | None = None) -> DataFrame:
    """Raw rows of ``table`` for the load dates that a VARCHAR(200) table would accept.

    Dates with an over-long value contribute no rows.  The rejected-date list
    holds at most one row per load date, a bound independent of the data
    volume, so it is broadcast to filter the typed rows without a shuffle.
    """
    typed = raw_typed(df, table, load_date)
    rejected = overlong_dates(typed, table).select(LOAD_DATE)
    return typed.join(F.broadcast(rejected), LOAD_DATE, "left_anti").select(*typed.columns)
