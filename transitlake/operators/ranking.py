"""Row numbering within groups that does not gather a group in one task.

``row_number() OVER (PARTITION BY g ORDER BY v DESC, o)`` makes Spark shuffle every
row of a group to one task and sort it there.  When one group holds a large
share of the rows that task becomes the bottleneck.  Here only rows of one group with the same
leading value ``v`` are put in order together.  How many rows stand before them follows from the
number of rows for each value, which is aggregated first and is all that is summed per group.
Everything stays one lazy plan, so a filter on the group reaches the scans, and the
shuffles that both uses of the rows have in common run once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(
    df: DataFrame, group_cols: list[str], value: str, order: list[Column], name: str, filled: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``group_cols``, by falling ``value``, then in ``order``.

    Rows with equal sort keys get distinct numbers in an unspecified order, as with
    ``row_number``.  NULL groups are groups too, and a NULL value comes last.  ``filled`` names
    columns that are never NULL: a filter on these also limits the counting.
    """
    keys = [*group_cols, value]
    # Renamed first, so that a filter on a group passes the window.
    sizes = df.select([F.col(c).alias(f"_size_{c}") for c in keys]).groupBy([f"_size_{c}" for c in keys]).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy([f"_size_{c}" for c in group_cols]).orderBy(F.desc(f"_size_{value}"))
    before = F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_before", F.coalesce(before, F.lit(0)))
    alike = Window.partitionBy(*keys).orderBy(*(order or [F.desc(value)]))
    numbered = df.withColumn("_place", F.row_number().over(alike))
    same = reduce(lambda a, b: a & b, [
        F.col(c) == F.col(f"_size_{c}") if c in filled else F.col(c).eqNullSafe(F.col(f"_size_{c}")) for c in keys
    ])
    number = (F.col("_place") + F.col("_before")).cast("long")
    return numbered.join(sizes, same).select(*df.columns, number.alias(name))
