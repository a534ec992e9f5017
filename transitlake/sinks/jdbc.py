"""Relational database tables holding one snapshot per load date.

Replacing a load date is done in two steps:

1. Spark writes the new rows into a fresh staging table through its JDBC
   writer, in parallel (``num_partitions`` connections, ``batch_size`` rows per
   batch).  The target table is not touched, so a failure here changes nothing.
2. One transaction on one connection deletes the date from the target and
   copies the staged rows in.  If any statement fails the transaction is rolled
   back and the old rows of that date stay.  A missing target table makes the
   delete fail, so nothing is written.

The staging table is created by this run and dropped by it afterwards.
Statements run through the JVM's JDBC driver manager, with the driver that
Spark itself uses for the URL.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import LOAD_DATE, RAW_COLUMN_KINDS, VARCHAR_LIMIT
from transitlake.sinks.snapshot import check_load_date

# Column types of the raw tables in portable SQL; ``text`` maps to the
# database's unbounded text type, which varies by product.
RAW_SQL_TYPES = {
    "varchar": f"VARCHAR({VARCHAR_LIMIT})",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "numeric": "NUMERIC(38,18)",
}


def quote(name: str, q: str = '"') -> str:
    """An identifier quoted with ``q``, inner quotes doubled."""
    return q + name.replace(q, q + q) + q


def delete_date_sql(table: str, date_column: str = LOAD_DATE, q: str = '"') -> str:
    """``DELETE`` of one load date, with a parameter for the date and the column name quoted."""
    return f"DELETE FROM {table} WHERE {quote(date_column, q)} = ?"


def copy_staged_sql(table: str, staging: str, columns: list[str], q: str = '"') -> str:
    """``INSERT … SELECT`` of every staged row into the target, columns named and quoted."""
    cols = ", ".join(quote(c, q) for c in columns)
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"


def create_raw_table_sql(raw_table: str, name: str | None = None, text_type: str = "TEXT", q: str = '"') -> str:
    """``CREATE TABLE`` of raw table ``raw_table`` (named ``name``) by the raw schema, plus the load date."""
    cols = [
        f"{quote(c, q)} {text_type if k == 'text' else RAW_SQL_TYPES[k]}"
        for c, k in RAW_COLUMN_KINDS[raw_table].items()
    ]
    cols.append(f"{quote(LOAD_DATE, q)} DATE")
    return f"CREATE TABLE {name or raw_table} ({', '.join(cols)})"


def create_date_index_sql(table: str, q: str = '"') -> str:
    """An index on the load date, used by the per-date delete."""
    return f"CREATE INDEX {table.replace('.', '_')}_{LOAD_DATE}_idx ON {table} ({quote(LOAD_DATE, q)})"


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, sql: str) -> None:
    stmt = conn.createStatement()
    try:
        stmt.execute(sql)
    finally:
        stmt.close()


def reset_raw_tables(
    spark: SparkSession, url: str, tables: list[str], properties: dict[str, str] | None = None,
    schema: str | None = None, text_type: str = "TEXT", drop_first: bool = True,
) -> None:
    """Drop (if asked), create and index the raw tables in the database."""
    conn = _connect(spark, url, properties or {})
    try:
        q = conn.getMetaData().getIdentifierQuoteString().strip() or '"'
        for t in tables:
            name = f"{schema}.{t}" if schema else t
            if drop_first:
                try:
                    _execute(conn, f"DROP TABLE {name}")
                except Exception:  # the table may not exist yet
                    pass
            _execute(conn, create_raw_table_sql(t, name, text_type, q))
            _execute(conn, create_date_index_sql(name, q))
    finally:
        conn.close()


def replace_jdbc_snapshot(
    df: DataFrame,
    url: str,
    table: str,
    load_date: dt.date | str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10000,
    date_column: str = LOAD_DATE,
) -> int:
    """Replace one load date of a database table with the rows of ``df``; returns rows written.

    ``df`` must hold only that date and the target's columns.  The write is
    parallel; the swap is one transaction.  Raises when the target table is
    missing or any statement fails, leaving the table as it was.
    """
    day = check_load_date(load_date)
    spark = df.sparkSession
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    counted = Observation("jdbc_rows")
    staged = df.observe(counted, F.count(F.lit(1)).alias("rows"))
    writer_props = dict(props, batchsize=str(batch_size))
    if num_partitions:
        writer_props["numPartitions"] = str(num_partitions)
    staged.write.jdbc(url, staging, mode="overwrite", properties=writer_props)
    rows = int(counted.get["rows"])
    conn = _connect(spark, url, props)
    try:
        sql_date = spark.sparkContext._jvm.java.sql.Date.valueOf(day.isoformat())
        swap_staged(conn, table, staging, df.columns, sql_date, date_column)
    finally:
        conn.close()
    return rows


def swap_staged(conn, table: str, staging: str, columns: list[str], sql_date, date_column: str = LOAD_DATE) -> None:
    """On an open JDBC connection: delete one date from ``table`` and copy ``staging`` in, in one transaction.

    Any failure rolls the transaction back, so the old rows of the date stay.
    The staging table is dropped either way.
    """
    q = conn.getMetaData().getIdentifierQuoteString().strip() or '"'
    conn.setAutoCommit(False)
    try:
        delete = conn.prepareStatement(delete_date_sql(table, date_column, q))
        try:
            delete.setDate(1, sql_date)
            delete.executeUpdate()
        finally:
            delete.close()
        _execute(conn, copy_staged_sql(table, staging, columns, q))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.setAutoCommit(True)
        _execute(conn, f"DROP TABLE {staging}")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read back through Spark's JDBC source."""
    return spark.read.jdbc(url, table, properties=properties or {})
