"""Writers of curated and raw tables: date-partitioned Parquet snapshots and relational databases."""
