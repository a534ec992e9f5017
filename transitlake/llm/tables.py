"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.plans.workspace import new_workspace


#: Whether Spark removes what a query shuffled as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_shuffle_leftovers(spark: SparkSession) -> Iterator[None]:
    """Queries that run within leave no shuffle files behind; the session's setting comes back afterwards.

    Otherwise these files stay until the driver happens to collect garbage, which may be many steps later.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once below ``spark.checkpoint.dir`` and read from there.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    path = new_workspace(frame.sparkSession, name)
    with without_shuffle_leftovers(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``frame`` has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(frame: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``frame``, stored, with a column that is unique for each row, and that column's name.

    The column holds the row's key and a number, in the order of the keys.  Decisions on rows go by it where
    keys may repeat or be null.
    """
    row = F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    name = free_name(frame, "row")
    return stored(frame.withColumn(name, row), "numbered"), name


def without_rows(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows``, as from ``numbered``, without those whose ``row`` is in ``dropped``, and without that column."""
    number = free_name(rows, "number")
    dropped = dropped.select(F.col(f"{row}.number").alias(number))
    return rows.withColumn(number, F.col(f"{row}.number")).join(dropped, number, "left_anti").drop(number, row)


def whole_text(text: str | Column) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold(key: str, folds: int) -> Column:
    """A stable fold from 0 for each row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def schema_with(frame: DataFrame, more: str) -> StructType:
    """The schema of ``frame`` with further columns, given as DDL text."""
    return StructType([*frame.schema, *StructType.fromDDL(more)])


#: Marks of an id filter; each takes one bit's worth of a 64-bit hash's range.
MARK_BITS = 22


def mark_words(hashes: DataFrame) -> DataFrame:
    """(word, bits): the marks of the first column's 64-bit hashes, 64 to a word; empty words are left out."""
    mark = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - MARK_BITS).alias("mark")
    words = hashes.select(mark).groupBy(F.expr("mark div 64").alias("word"))
    return words.agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))").alias("bits"))


def marks(hashes: DataFrame) -> np.ndarray:
    """Marks of a table of 64-bit hashes (its first column), to test others against.

    A hash that is in the table always finds its mark set; one that isn't rarely
    does, as long as the table is short.  The marks have the same size for any
    table, so they may go to every task; the driver gets them in 65,536 rows at most.
    """
    found = np.zeros(1 << (MARK_BITS - 6), "<i8")
    for word, bits in mark_words(hashes).collect():
        found[word] = bits
    return np.unpackbits(found.view(np.uint8), bitorder="little").view(bool)


def marked(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the table that ``found`` was made from."""
    return found[hashes.astype(np.uint64) >> np.uint64(64 - MARK_BITS)]
