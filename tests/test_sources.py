"""CSV scans by header name, zip unpacking and the ingest audit."""

import os
import zipfile

import pytest
from transitlake.sources.audit import ingest_audit


def test_ingest_audit_counts_every_row(spark):
    agency = spark.createDataFrame([("A", "x", "2026-03-02"), ("A", "x", "2026-03-02"), (None, "", "2026-03-09")],
                                   "agency_id string, agency_name string, feed_date string") \
        .selectExpr("agency_id", "agency_name", "CAST(feed_date AS DATE) AS feed_date")
    got = sorted((r.table_name, r.feed_date.isoformat(), r.rows_read, r.columns_read)
                 for r in ingest_audit({"agency": agency}).collect())
    assert got == [("agency", "2026-03-02", 2, 2), ("agency", "2026-03-09", 1, 2)]
