"""Column lists and Spark schemas of feed files, raw tables and curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_DATE = "ingest_date"
"""Name of the snapshot column of every stored table."""

FEED_DATE = "feed_date"
"""Name of the publication-date column of landed feed tables."""

# Columns of each feed file, in file order.
FEED_COLUMNS: dict[str, list[str]] = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang", "agency_phone"],
    "routes": [
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
        "route_url", "route_color", "route_text_color", "route_sort_order",
    ],
    "trips": [
        "route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name", "direction_id",
        "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed",
    ],
    "stops": [
        "stop_id", "stop_code", "stop_name", "stop_desc", "stop_lon", "stop_lat", "zone_id", "stop_url",
        "location_type", "parent_station", "stop_timezone", "level_id", "wheelchair_boarding", "platform_code",
    ],
    "stop_times": [
        "trip_id", "arrival_time", "departure_time", "start_pickup_drop_off_window",
        "end_pickup_drop_off_window", "stop_id", "stop_sequence", "pickup_type", "drop_off_type",
        "local_zone_id", "stop_headsign", "timepoint", "pickup_booking_rule_id", "drop_off_booking_rule_id",
    ],
    "calendar": [
        "service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
        "start_date", "end_date",
    ],
    "transfers": ["from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time"],
}

FEED_FILES = tuple(FEED_COLUMNS)
"""The seven files of a feed, in the order they are scanned."""

# Columns the cleaning step needs from each file; the others may be absent.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "agency": ["agency_id", "agency_name"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name", "direction_id"],
    "stops": ["stop_id", "stop_name", "stop_lon", "stop_lat", "zone_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
    "calendar": FEED_COLUMNS["calendar"],
    "transfers": FEED_COLUMNS["transfers"],
}

CURATED_TABLES = ("routes", "trips", "stops", "stop_times", "calendar", "transfers")
"""The six cleaned tables, in load order."""

RAW_TABLES = ("stop_times", "trips", "routes", "stops")
"""The four tables of the raw load, in load order."""


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _struct(ddl: str) -> T.StructType:
    """Schema of a flat ``name type, ...`` list; every field nullable.

    Parsed here rather than by Spark so that importing needs no session.
    """
    fields = []
    for part in ddl.replace("decimal(9,6)", "decimal(9;6)").replace("decimal(38,18)", "decimal(38;18)").split(","):
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(typ.replace(";", ",")), True))
    return T.StructType(fields)


CURATED_SCHEMAS: dict[str, T.StructType] = {
    "routes": _struct(
        "route_id string, agency_name string, route_short_name string, route_long_name string, "
        "route_type string, ingest_date date"
    ),
    "trips": _struct(
        "trip_id string, route_id string, service_id string, trip_short_name string, "
        "trip_headsign string, direction_label string, ingest_date date"
    ),
    "stops": _struct(
        "stop_id string, stop_name string, stop_lat decimal(9,6), stop_lon decimal(9,6), "
        "zone_id string, ingest_date date"
    ),
    "stop_times": _struct(
        "trip_id string, stop_id string, arrival_time string, departure_time string, "
        "stop_sequence int, ingest_date date"
    ),
    "calendar": _struct(
        "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
        "saturday int, sunday int, start_date date, end_date date, ingest_date date"
    ),
    "transfers": _struct(
        "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time int, ingest_date date"
    ),
}

# Raw tables keep every file column.  Types follow the raw DDL: "varchar" is
# VARCHAR(200), "text" is unbounded text, "smallint"/"int" are lenient integer
# parses, "numeric" a decimal(38,18) parse.
RAW_COLUMN_KINDS: dict[str, dict[str, str]] = {
    "stop_times": {
        "trip_id": "varchar", "arrival_time": "varchar", "departure_time": "varchar",
        "start_pickup_drop_off_window": "varchar", "end_pickup_drop_off_window": "varchar",
        "stop_id": "varchar", "stop_sequence": "smallint", "pickup_type": "smallint",
        "drop_off_type": "smallint", "local_zone_id": "varchar", "stop_headsign": "text",
        "timepoint": "smallint", "pickup_booking_rule_id": "varchar", "drop_off_booking_rule_id": "varchar",
    },
    "trips": {
        "route_id": "varchar", "service_id": "varchar", "trip_id": "varchar", "trip_headsign": "varchar",
        "trip_short_name": "varchar", "direction_id": "varchar", "block_id": "varchar", "shape_id": "varchar",
        "wheelchair_accessible": "smallint", "bikes_allowed": "smallint",
    },
    "routes": {
        "route_id": "varchar", "agency_id": "varchar", "route_short_name": "varchar",
        "route_long_name": "varchar", "route_desc": "text", "route_type": "int", "route_url": "varchar",
        "route_color": "varchar", "route_text_color": "varchar", "route_sort_order": "int",
    },
    "stops": {
        "stop_id": "varchar", "stop_code": "varchar", "stop_name": "varchar", "stop_desc": "text",
        "stop_lon": "numeric", "stop_lat": "numeric", "zone_id": "varchar", "stop_url": "varchar",
        "location_type": "smallint", "parent_station": "varchar", "stop_timezone": "varchar",
        "level_id": "varchar", "wheelchair_boarding": "smallint", "platform_code": "text",
    },
}

VARCHAR_LIMIT = 200
"""Longest text a raw VARCHAR column accepts."""

_KIND_TYPES = {
    "varchar": T.StringType(),
    "text": T.StringType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "numeric": T.DecimalType(38, 18),
}


def raw_schema(table: str) -> T.StructType:
    """Spark schema of a raw table: file columns typed by the raw DDL, then the load date."""
    fields = [T.StructField(c, _KIND_TYPES[k], True) for c, k in RAW_COLUMN_KINDS[table].items()]
    fields.append(T.StructField(LOAD_DATE, T.DateType(), True))
    return T.StructType(fields)


def raw_jdbc_types(table: str) -> str:
    """Column types for a relational raw table, in Spark's createTableColumnTypes syntax."""
    sql = {"varchar": "VARCHAR(200)", "text": "STRING", "smallint": "SMALLINT", "int": "INT",
           "numeric": "DECIMAL(38,18)"}
    return ", ".join(f"{c} {sql[k]}" for c, k in RAW_COLUMN_KINDS[table].items())


def feed_schema(table: str, with_feed_date: bool = False) -> T.StructType:
    """All-text schema of a feed file, as a CSV scan produces it."""
    fields = [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[table]]
    if with_feed_date:
        fields.append(T.StructField(FEED_DATE, T.DateType(), True))
    return T.StructType(fields)
