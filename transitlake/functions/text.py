"""Small text helpers shared by the cleaning and analytical steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_if_null(c: Column | str) -> Column:
    """NULL text becomes ''; any other value is kept as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def hour_bucket(c: Column | str) -> Column:
    """The first two characters of a time text: '25:10:00' gives '25', '8:05:00' gives '8:'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, 2)
